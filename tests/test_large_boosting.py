"""Tests for boosting on datasets too large for MLlib to fit efficiently. All data is synthetic."""

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col, explode, expr, sequence

from tests.support import timestamp_at, collect_records, table
from tickwright.models import boosting, learners
from tickwright.models.learners import Boosting
from tickwright.models.scoring import PROBABILITY_COLUMNS, score
from tickwright.models.training import TrainingSet, fit, fit_with_hold_out

FEATURES = ["signal", "other", "constant"]


@pytest.fixture(scope="module")
def data(spark):
    """Build low-cardinality features so each value gets its own bin, including in MLlib."""
    rng, rows = random.Random(5), []
    for seq in range(3000):
        signal = float(rng.randrange(20))
        other = float(rng.randrange(9))
        change = (signal - 10) / 6 + other % 3 - 1 + rng.gauss(0, 1)
        rows.append(
            (seq, timestamp_at(), signal, other, 7.0, (change > 0.8) - (change < -0.4))
        )
    schema = f"seq bigint, ts timestamp, {', '.join(f'{n} double' for n in FEATURES)}, target int"
    return TrainingSet.of(table(spark, schema, rows), ["seq"], FEATURES)


def predict_probabilities(df, model):
    return [
        [row[name] for name in PROBABILITY_COLUMNS]
        for row in collect_records(score(df, model), "seq")
    ]


def get_root_node_stats(spark, model, path):
    model.stages[1].save(path)
    roots = (
        spark.read.parquet(f"{path}/data")
        .where("nodeData.id = 0")
        .orderBy("treeID")
        .collect()
    )
    return [
        [root.impurity, root.gain, root.rawCount, *root.impurityStats]
        for _, root in roots
    ]


@pytest.mark.parametrize(
    ("learner", "condition"),
    [
        (Boosting(4, 4), "true"),
        (Boosting(2, 2), "target >= 0"),
        (Boosting(2, 0), "true"),
    ],
    ids=["three classes", "an absent class", "no splits"],
)
def test_histogram_boosting_matches_mllib(
    spark, data, tmp_path, monkeypatch, learner, condition
):
    subset = data.where(expr(condition))
    mllib_model = fit(subset, learner)
    monkeypatch.setattr(learners, "_MAX_MLLIB_BOOSTED_ROWS", 0)
    monkeypatch.setattr(boosting, "_ROWS_PER_CHUNK", 300)
    monkeypatch.setattr(boosting, "_NODES_PER_TASK", 5)
    monkeypatch.setattr(boosting, "_ROUNDS_PER_CHECKPOINT", 2)
    hist_model = fit(subset, learner)

    np.testing.assert_allclose(
        *(predict_probabilities(data.rows, m) for m in (hist_model, mllib_model)),
        atol=1e-7,
    )
    for label, hist_stage, mllib_stage in zip(
        (-1, 0, 1), hist_model.stages, mllib_model.stages
    ):
        # For an absent class, MLlib finds spurious splits caused only by rounding errors.
        expected = (
            mllib_stage.featureImportances.toArray()
            if label in subset.class_sizes
            else 0
        )
        np.testing.assert_allclose(
            hist_stage.featureImportances.toArray(), expected, rtol=1e-6
        )
    root_stats = (
        get_root_node_stats(spark, m, str(tmp_path / str(i)))
        for i, m in enumerate((hist_model, mllib_model))
    )
    np.testing.assert_allclose(*root_stats, rtol=1e-6, atol=1e-4)


def test_large_dataset_uses_histogram_boosting_with_calibration(
    spark, data, tmp_path, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("MLlib would visit every row as an object for each level")

    monkeypatch.setattr(GBTClassifier, "fit", fail_if_called)
    exploded_seq = explode(sequence(col("seq") * 140, col("seq") * 140 + 139))
    large_data = TrainingSet.of(
        data.rows.withColumn("seq", exploded_seq), data.ids, data.features
    )
    run = fit_with_hold_out(
        large_data, Boosting(iterations=2, max_depth=3), calibrate=True
    )
    evaluation = run.evaluate()
    assert evaluation.accuracy > evaluation.majority_share
    assert evaluation.log_loss < evaluation.raw_log_loss
    root_stats = get_root_node_stats(spark, run.model, str(tmp_path / "trees"))
    assert [n_rows for _, _, n_rows, *_ in root_stats] == [268_800] * 2

    run.model.save(spark, str(tmp_path / "model"))
    mllib_scored_df = (
        PipelineModel.load(str(tmp_path / "model")).transform(data.rows).orderBy("seq")
    )
    expected = [row.probability.toArray().tolist() for row in mllib_scored_df.collect()]
    assert predict_probabilities(data.rows, run.model) == expected
