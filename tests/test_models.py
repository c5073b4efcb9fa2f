"""Tests for training on a synthetic signal, scoring, and the model registry."""

import math
import random
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, sequence, when

from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_column,
    collect_records,
    table,
)
from tickwright.functions.direction import CHALLENGER, CHAMPION
from tickwright.models.direction_model import DirectionModel
from tickwright.models.learners import Boosting, Forest
from tickwright.models.registry import ModelRegistry
from tickwright.models.scoring import (
    PROBABILITY_COLUMNS,
    ServingModels,
    assign_variant,
    score,
)
from tickwright.models.training import TrainingSet, fit, fit_with_hold_out
from tickwright.operators.training_sets import NoTrainingRowsError
from tickwright.sources.schemas import SCORED_POINTS

SMALL_FOREST = Forest(trees=8, max_depth=4)
SMALL_BOOSTING = Boosting(iterations=3, max_depth=2)
SCHEMA = "seq bigint, ts timestamp, signal double, noise double, target double"


@pytest.fixture(scope="module")
def rows(spark):
    """Build rows whose target depends only on ``signal``; the last three are incomplete."""
    rng = random.Random(6)
    signals = [rng.uniform(-3, 3) for _ in range(600)]
    values = [(1000 + s, rng.random(), float((s > 1) - (s < -1))) for s in signals]
    values += [(None, 0.5, 0.0), (math.nan, 0.5, 0.0), (1000.0, math.inf, 0.0)]
    return table(
        spark,
        SCHEMA,
        [(seq, timestamp_at(hours=seq), *row) for seq, row in enumerate(values)],
    )


@pytest.fixture(scope="module")
def data(rows):
    return TrainingSet.of(rows, ["seq"], ["signal", "noise", "absent"])


@pytest.fixture(scope="module")
def right(data):
    return fit(data, SMALL_FOREST)


@pytest.fixture(scope="module")
def contrary(data):
    """Fit a model on inverted labels, with its own feature list and scaler."""
    inverted_df = data.rows.where("seq < 400").withColumn("target", -col("target"))
    return fit(replace(data, rows=inverted_df, features=("signal",)), SMALL_FOREST)


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, str(tmp_path))


@pytest.mark.parametrize(
    "learner", [SMALL_FOREST, SMALL_BOOSTING], ids=["forest", "boosting"]
)
def test_model_learns_signal_and_round_trips_through_registry(data, registry, learner):
    run = fit_with_hold_out(data, learner)
    evaluation = run.evaluate()
    assert (evaluation.n_train_samples, evaluation.n_test_samples) == (480, 120)
    assert evaluation.accuracy > 0.9 > evaluation.majority_share
    assert evaluation.top_features[0][0] == "signal"
    for row in collect_records(run.predictions()):
        probabilities = [row[name] for name in PROBABILITY_COLUMNS]
        assert sum(probabilities) == pytest.approx(1)
        assert (
            probabilities[row["prediction"] + 1]
            == row["confidence"]
            == max(probabilities)
        )

    registry.register(run.model, CHAMPION, evaluation)
    assert_same_rows(score(run.data.rows, registry.load(CHAMPION)), run.predictions())
    assert registry.runs().first().evaluation.accuracy == evaluation.accuracy


TWO_CORE_TRAINING_SCRIPT = """
import sys
from tickwright.models.learners import Forest
from tickwright.models.training import TrainingSet, fit
from tickwright.session import build_session

spark = build_session(master="local[2]", settings={"spark.sql.shuffle.partitions": "3"})
data = TrainingSet.of(spark.read.parquet(sys.argv[1]), ["seq"], ["signal", "noise"])
fit(data, Forest(trees=50, max_depth=3)).save(spark, sys.argv[2])
"""


def test_forest_is_deterministic_across_core_counts(spark, data, tmp_path):
    paths = [str(tmp_path / name) for name in ("rows", "model")]
    exploded_seq = explode(sequence(col("seq") * 8, col("seq") * 8 + 7))
    data.rows.withColumn("seq", exploded_seq).write.parquet(paths[0])
    command = [sys.executable, "-c", TWO_CORE_TRAINING_SCRIPT, *paths]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)

    in_process_model = fit(
        replace(data, rows=spark.read.parquet(paths[0])), Forest(trees=50, max_depth=3)
    )
    assert [forest.getNumTrees for forest in in_process_model.stages] == [50]
    assert_same_rows(
        score(data.rows, in_process_model),
        score(data.rows, DirectionModel.load(spark, paths[1])),
    )


def test_holdout_rows_do_not_leak_into_scaler_or_model(data):
    baseline_run = fit_with_hold_out(data, SMALL_FOREST, by_time=True)
    perturbed_signal = when(col("seq") >= 480, -1e9).otherwise(col("signal"))
    perturbed_data = replace(
        data, rows=data.rows.withColumn("signal", perturbed_signal)
    )
    perturbed_run = fit_with_hold_out(perturbed_data, SMALL_FOREST, by_time=True)
    assert baseline_run.model.scaler.means == pytest.approx(
        perturbed_run.model.scaler.means
    )
    assert_same_rows(
        score(data.rows, baseline_run.model), score(data.rows, perturbed_run.model)
    )


@pytest.mark.parametrize(
    "learner", [SMALL_FOREST, SMALL_BOOSTING], ids=["forest", "boosting"]
)
@pytest.mark.parametrize("absent", [-1, 1])
def test_missing_training_class_does_not_shift_other_labels(data, learner, absent):
    subset = data.where(col("target") != absent)
    scored_rows = collect_records(score(subset.rows, fit(subset, learner)))
    assert sum(row["prediction"] == row["target"] for row in scored_rows) > 0.9 * len(
        scored_rows
    )
    assert absent not in {row["prediction"] for row in scored_rows}
    if learner is SMALL_FOREST:
        assert {row[PROBABILITY_COLUMNS[absent + 1]] for row in scored_rows} == {0}


def test_training_raises_without_complete_rows(data):
    with pytest.raises(NoTrainingRowsError):
        fit_with_hold_out(data.where(col("seq") >= 600), SMALL_FOREST)


def test_scoring_skips_incomplete_rows_and_requires_champion(rows, right):
    variants = collect_column(
        ServingModels(right, right).score(rows), "model_variant", "seq"
    )
    assert [variant is None for variant in variants] == [False] * 600 + [True] * 3
    assert set(
        collect_column(ServingModels(None, right).score(rows), "prediction")
    ) == {None}


def test_each_tick_is_scored_only_by_assigned_variant(data, right, contrary):
    scored_rows = collect_records(
        ServingModels(right, contrary, champion_ratio=0.5).score(data.rows), "seq"
    )
    expected_by_variant = {
        CHAMPION: collect_column(score(data.rows, right), "prob_up", "seq"),
        CHALLENGER: collect_column(score(data.rows, contrary), "prob_up", "seq"),
    }
    assert 240 < sum(row["model_variant"] == CHAMPION for row in scored_rows) < 360
    assert all(
        row["prob_up"] == expected_by_variant[row["model_variant"]][row["seq"]]
        for row in scored_rows
    )


def test_variant_assignment_edge_cases(rows):
    def collect_variants(*args):
        return set(
            collect_column(
                rows.select(assign_variant(col("seq"), *args).alias("v")), "v"
            )
        )

    assert collect_variants(0.0) == {CHALLENGER}
    assert collect_variants(1.0) == collect_variants(0.0, False) == {CHAMPION}
    with pytest.raises(ValueError):
        collect_variants(80)


def test_falls_back_to_champion_when_challenger_or_roles_file_is_corrupt(
    registry, rows, right
):
    registry.register(right, CHAMPION)
    version = registry.register(right, CHALLENGER)
    # Write truncated JSON to both files to simulate corruption.
    Path(registry.version_path(version), "scaler.json").write_text("{")
    Path(registry.path, "roles", "00000003.json").write_text('{"champion": "')
    assert set(collect_column(registry.contenders().score(rows), "model_variant")) == {
        CHAMPION,
        None,
    }


def create_rising_points_df(spark, champion_prediction, challenger_prediction):
    predictions = [
        (CHAMPION, champion_prediction),
        (CHALLENGER, challenger_prediction),
        (None, None),
    ]
    points = [
        {"seq": i, "ts": timestamp_at(hours=i), "crypto_id": "a", "price": 2.0**i}
        | {"model_variant": variant, "prediction": prediction}
        for i, (variant, prediction) in enumerate(predictions)
    ]
    return table(spark, SCORED_POINTS, points)


def test_boosting_limits_training_partition_count(data, monkeypatch):
    fit_calls = []

    def fake_fit(_, train_df):
        fit_calls.append((train_df.count(), train_df.rdd.getNumPartitions()))
        return []

    monkeypatch.setattr(Boosting, "fit", fake_fit)
    exploded_seq = explode(sequence(col("seq") * 100, col("seq") * 100 + 99))
    fit(replace(data, rows=data.rows.withColumn("seq", exploded_seq)), Boosting())
    assert fit_calls == [(60_000, 4)]
