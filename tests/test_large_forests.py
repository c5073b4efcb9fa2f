"""Tests for random forests too large to build on the driver. All data is synthetic."""

import json
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from tests.support import timestamp_at, collect_records, table
from tickwright.functions.direction import CHALLENGER, CHAMPION
from tickwright.models import splits
from tickwright.models.forest_growth import SUBTREE_ROWS_SETTING
from tickwright.models.learners import Forest
from tickwright.models.registry import ModelRegistry
from tickwright.models.scoring import PROBABILITY_COLUMNS, score
from tickwright.models.training import TrainingSet, fit

DEEP_FOREST = Forest(trees=6)
FEATURES = ["signal", "noise", "flag", "constant"]


@pytest.fixture(scope="module")
def data(spark):
    rng, rows = random.Random(3), []
    for seq in range(3000):
        signal = rng.gauss(0, 1)
        flag = float(seq % 50 > 0)
        change = signal + rng.gauss(0, 1)
        rows.append(
            (
                seq,
                timestamp_at(),
                signal,
                rng.random(),
                flag,
                7.0,
                (change > 0.8) - (change < -0.4),
            )
        )
    schema = f"seq bigint, ts timestamp, {', '.join(f'{n} double' for n in FEATURES)}, target int"
    return TrainingSet.of(table(spark, schema, rows), ["seq"], FEATURES)


@pytest.fixture(scope="module")
def model(data):
    return fit(data, DEEP_FOREST)


def predict_probabilities(df, model):
    return [
        [row[name] for name in PROBABILITY_COLUMNS]
        for row in collect_records(score(df, model), "seq")
    ]


def collect_tree_nodes(model):
    return (
        model.stages[0]
        .nodes.select("treeID", "nodeData.*")
        .orderBy("treeID", "id")
        .collect()
    )


def test_deep_forest_is_fitted_saved_and_loaded_without_collecting_to_driver(
    spark, data, tmp_path, no_forest_in_the_driver
):
    registry = ModelRegistry(spark, str(tmp_path))
    fitted_model = fit(data, DEEP_FOREST)
    registry.register(fitted_model, CHAMPION)
    assert predict_probabilities(
        data.rows, registry.load(CHAMPION)
    ) == predict_probabilities(data.rows, fitted_model)

    nodes = collect_tree_nodes(fitted_model)
    depths = {}
    for node in nodes:
        depth = depths.setdefault((node.treeID, node.id), 0)
        if node.leftChild >= 0:
            depths[node.treeID, node.leftChild] = depths[
                node.treeID, node.rightChild
            ] = (depth + 1)
    assert len(depths) == len(nodes) and list(depths.values()).count(0) == 6
    assert max(depths.values()) == 15 and min(node.rawCount for node in nodes) == 5
    for root in (node for node in nodes if node.id == 0):
        assert root.impurityStats == pytest.approx([1000] * 3, rel=0.15)


def test_saved_forest_loads_in_mllib_with_same_probabilities_and_importances(
    spark, data, model, tmp_path
):
    model.save(spark, str(tmp_path / "model"))
    mllib_model = PipelineModel.load(str(tmp_path / "model"))
    scored_rows = mllib_model.transform(data.rows).orderBy("seq").collect()
    expected = [row.probability.toArray() for row in scored_rows]
    np.testing.assert_allclose(
        predict_probabilities(data.rows, model), expected, rtol=0, atol=1e-12
    )
    importances = dict(
        zip(FEATURES, mllib_model.stages[-1].featureImportances.toArray())
    )
    assert dict(model.importances()) == pytest.approx(importances)
    assert importances["signal"] > importances["noise"] > importances["flag"] > 0
    assert importances["constant"] == 0


def test_histogram_splits_for_large_nodes_match_single_task_splits(spark, data, model):
    spark.conf.set(SUBTREE_ROWS_SETTING, "400")
    try:
        hist_model = fit(data, DEEP_FOREST)
    finally:
        spark.conf.unset(SUBTREE_ROWS_SETTING)
    assert collect_tree_nodes(hist_model) == collect_tree_nodes(model)


def test_each_split_minimizes_impurity_among_candidates():
    rng = np.random.default_rng(1)
    class_weights = np.array([1.0, 0.5, 2.0])
    rows = np.column_stack(
        [rng.integers(0, 32, (200, 5)), rng.integers(0, 3, 200)]
    ).astype("u1")
    bootstrap_counts = rng.integers(0, 3, 200, "u1")
    splitter = splits.Splitter(5, class_weights, 4, 5, 9)
    nodes = {
        node["place"]: node
        for node in splitter.subtree(1, splits.Sample.of(rows, bootstrap_counts))
    }

    def weighted_gini(subset):
        weighted_counts = np.bincount(subset[:, -1], minlength=3) * class_weights
        return (
            weighted_counts.sum() - (weighted_counts**2).sum() / weighted_counts.sum()
        )

    def check_subtree(node_index, subset):
        node = nodes.pop(node_index)
        assert (
            node["counts"].tolist() == np.bincount(subset[:, -1], minlength=3).tolist()
        )
        features = (
            splitter.candidates(np.array([node_index]))[:, 0] if node_index < 16 else ()
        )
        candidates = ((f, threshold) for f in features for threshold in range(32))
        partitions = {
            (f, threshold): (
                subset[subset[:, f] <= threshold],
                subset[subset[:, f] > threshold],
            )
            for f, threshold in candidates
        }
        impurities = {
            split: sum(map(weighted_gini, children))
            for split, children in partitions.items()
            if min(map(len, children)) >= 5
        }
        chosen_split = node["feature"], node["cut"]
        min_impurity = min([weighted_gini(subset), *impurities.values()])
        assert impurities.get(chosen_split, weighted_gini(subset)) == pytest.approx(
            min_impurity
        )
        for child_offset, child_rows in enumerate(partitions.get(chosen_split, ())):
            check_subtree(2 * node_index + child_offset, child_rows)

    check_subtree(1, np.repeat(rows, bootstrap_counts, axis=0))
    assert not nodes


def test_probabilities_are_zero_for_absent_classes_and_null_for_incomplete_rows(data):
    single_row_data = data.where(
        col("seq") == data.rows.where("target = 1").first().seq
    )
    single_class_model = fit(single_row_data, DEEP_FOREST)
    df = data.rows.where("seq < 3").withColumn("noise", when(col("seq") != 1, 0.5))
    assert predict_probabilities(df, single_class_model) == [
        [0, 0, 1],
        [None] * 3,
        [0, 0, 1],
    ]
    assert predict_probabilities(df.where("seq = 1"), single_class_model) == [
        [None] * 3
    ]
    assert {importance for _, importance in single_class_model.importances()} == {0}


def test_falls_back_to_champion_when_challenger_trees_are_corrupt(
    spark, model, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.register(model, CHAMPION)
    challenger_dir = Path(registry.version_path(registry.register(model, CHALLENGER)))
    # Truncate the largest data file to simulate corruption.
    max(
        challenger_dir.glob("stages/*/data/part-*"),
        key=lambda file: file.stat().st_size,
    ).write_bytes(b"")
    serving_models = registry.contenders()
    assert serving_models.champion and serving_models.challenger is None
