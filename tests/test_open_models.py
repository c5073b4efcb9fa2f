"""Tests for MLlib pipeline compatibility, custom classifiers and probability calibration."""

import json
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    OneVsRest,
)
from pyspark.ml.feature import PolynomialExpansion
from pyspark.sql.functions import col, explode, lit, sequence, when

from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_column,
    collect_records,
    table,
)
from tickwright.functions.direction import CHAMPION
from tickwright.jobs.trial import run_challenger_trial
from tickwright.models.learners import Boosting, Forest
from tickwright.models.registry import BACKUP, ModelRegistry
from tickwright.models.scoring import (
    PROBABILITY_COLUMNS,
    RAW_PROBABILITY_COLUMNS,
    score,
)
from tickwright.models.training import TrainingSet, fit, fit_with_hold_out
from tickwright.sources.schemas import TICK_MESSAGES
from tickwright.sources.tables import stream_parquet


def log_loss(rows, probability_cols):
    return np.mean(
        [
            -math.log(max(row[probability_cols[row["target"] + 1]], 1e-15))
            for row in rows
        ]
    )


def compute_calibration_error(rows, probability_cols):
    """Return the maximum per-class expected calibration error, using ten probability bins."""
    bin_errors = np.zeros((3, 10))
    for row in rows:
        for class_index, column in enumerate(probability_cols):
            bin_errors[class_index, min(9, int(row[column] * 10))] += row[column] - (
                row["target"] == class_index - 1
            )
    return np.abs(bin_errors).sum(axis=1).max() / len(rows)


@pytest.fixture(scope="module")
def data(spark):
    """Build a training set with noisy labels based on ``signal``, so deep models become overconfident."""
    rng, rows = random.Random(9), []
    for seq in range(4000):
        signal = rng.gauss(0, 1)
        noisy_signal = signal + rng.gauss(0, 1)
        rows.append(
            (
                seq,
                timestamp_at(),
                1e3 + signal,
                rng.random(),
                7.0,
                (noisy_signal > 0.6) - (noisy_signal < -0.6),
            )
        )
    schema = "seq bigint, ts timestamp, signal double, noise double, constant double, target int"
    return TrainingSet.of(
        table(spark, schema, rows), ["seq"], ["signal", "noise", "constant"]
    )


def curved_regression():
    poly_expansion = PolynomialExpansion(inputCol="features", outputCol="terms")
    return Pipeline(
        stages=[poly_expansion, LogisticRegression(featuresCol="terms", maxIter=5)]
    )


@pytest.mark.parametrize(
    ("learner", "calibrate"),
    [
        (lambda: Forest(trees=5, max_depth=3), False),
        (lambda: Boosting(iterations=2, max_depth=2), True),
        (
            lambda: NaiveBayes(modelType="gaussian", featuresCol="x", labelCol="y"),
            False,
        ),
        (curved_regression, False),
    ],
    ids=["forest", "calibrated boosting", "naive bayes", "pipeline"],
)
def test_saved_model_returns_same_probabilities_in_plain_mllib(
    spark, data, tmp_path, learner, calibrate
):
    run = fit_with_hold_out(data, learner(), calibrate=calibrate)
    registry = ModelRegistry(spark, str(tmp_path))
    evaluation = run.evaluate()
    assert evaluation.accuracy > evaluation.majority_share + 0.1
    model_path = registry.version_path(
        registry.register(run.model, CHAMPION, evaluation)
    )

    stages = [
        json.loads(file.read_text())
        for file in Path(model_path).glob("**/metadata/part-*")
    ]
    assert stages and all(
        stage["class"].startswith("org.apache.spark.ml.") for stage in stages
    )
    mllib_probabilities = dict(
        PipelineModel.load(model_path)
        .transform(data.rows)["seq", "probability"]
        .collect()
    )
    for row in collect_records(run.predictions()):
        assert [row[column] for column in PROBABILITY_COLUMNS] == mllib_probabilities[
            row["seq"]
        ].toArray().tolist()
    assert_same_rows(score(run.data.rows, registry.load(CHAMPION)), run.predictions())
    logged_run = registry.runs().first()
    assert logged_run.model_type == run.model.model_type and logged_run.parameters
    assert registry.holdout_accuracy(CHAMPION) == evaluation.accuracy


def test_rejects_classifier_without_three_class_probabilities(data):
    with pytest.raises(ValueError, match="OneVsRest gives no probabilities"):
        fit(data, OneVsRest(classifier=LinearSVC(maxIter=0)))
    with pytest.raises(ValueError, match="NaiveBayes gives no probabilities"):
        fit(data.where(col("target") >= 0), NaiveBayes(modelType="gaussian"))


def test_calibration_corrects_overconfidence_without_holdout_leakage(data):
    deep_forest = Forest(trees=3, max_depth=12, min_leaf_rows=1)
    run = fit_with_hold_out(data, deep_forest, calibrate=True)
    rows = collect_records(run.predictions(), "seq")
    evaluation = run.evaluate()
    split_counts = Counter(row["split_name"] for row in rows)
    assert split_counts == {"train": 2560, "calibration": 640, "test": 800}
    assert all(
        sum(row[column] for column in PROBABILITY_COLUMNS) == pytest.approx(1)
        for row in rows
    )

    holdout_rows = [row for row in rows if row["split_name"] == "test"]
    assert evaluation.log_loss == pytest.approx(
        log_loss(holdout_rows, PROBABILITY_COLUMNS)
    )
    assert evaluation.raw_log_loss == pytest.approx(
        log_loss(holdout_rows, RAW_PROBABILITY_COLUMNS)
    )
    assert evaluation.log_loss < math.log(3) < evaluation.raw_log_loss
    calibration_errors = [
        compute_calibration_error(holdout_rows, columns)
        for columns in (PROBABILITY_COLUMNS, RAW_PROBABILITY_COLUMNS)
    ]
    assert calibration_errors[0] < 0.07 < calibration_errors[1]

    is_holdout = col("seq").isin([row["seq"] for row in holdout_rows])
    corrupted_df = data.rows.withColumn(
        "signal", when(is_holdout, -1e9).otherwise(col("signal"))
    )
    corrupted_data = TrainingSet.of(corrupted_df, data.ids, data.features)
    retrained_model = fit_with_hold_out(
        corrupted_data, deep_forest, calibrate=True
    ).model
    assert_same_rows(score(data.rows, retrained_model), score(data.rows, run.model))


def test_more_accurate_custom_classifier_is_promoted_to_champion(spark, tmp_path):
    # The synthetic price rises 1% per hour, while the champion is trained to predict reversals.
    price_changes = [
        (n, timestamp_at(), (n % 3 - 1) / 100, n % 3 - 1) for n in range(150)
    ]
    examples_df = table(
        spark,
        "seq bigint, ts timestamp, price_change_1h double, target int",
        price_changes,
    )
    trend_df, reversal_df = (
        examples_df.withColumn("target", col("target") * sign) for sign in (1, -1)
    )
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    previous_version = registry.register(
        fit(TrainingSet.of(reversal_df, ["seq"]), Forest(2, 2)), CHAMPION
    )
    ticks = (json.dumps({"crypto_id": "a", "price_usd": 1.01**n}) for n in range(60))
    messages = [(n, timestamp_at(hours=n), "a", tick) for n, tick in enumerate(ticks)]
    table(spark, TICK_MESSAGES, messages).write.parquet(str(tmp_path / "topic"))

    message_stream = stream_parquet(spark, str(tmp_path / "topic"), TICK_MESSAGES)
    challenger = LogisticRegression(maxIter=5)
    data = TrainingSet.of(trend_df, ["seq"])
    trial = run_challenger_trial(
        challenger,
        data,
        message_stream,
        registry,
        str(tmp_path / "job"),
        champion_ratio=0.5,
    )
    assert (trial.promotion.champion_accuracy, trial.promotion.challenger_accuracy) == (
        0,
        1,
    )
    assert trial.holdout_accuracy == {"champion": None, "challenger": 1}
    assert registry.roles()[BACKUP] == previous_version

    points_df = trial.judged_points()
    assert collect_column(points_df, "outcome", "seq") == [1] * 59 + [None]
    assert collect_column(points_df, "ready", "seq") == [False] + [True] * 59
    served_df = points_df.where("model_variant = 'challenger' AND promoted")
    features_df = served_df.select("seq", lit(0.01).alias("price_change_1h"))
    rescored_df = score(features_df, registry.load(CHAMPION))
    assert_same_rows(
        *(df.select("seq", *PROBABILITY_COLUMNS) for df in (rescored_df, served_df))
    )


def test_calibrated_boosting_trains_on_few_partitions(data, monkeypatch):
    def fake_fit(_, train_df):
        raise InterruptedError(
            f"{train_df.count()} rows, {train_df.rdd.getNumPartitions()} tasks"
        )

    monkeypatch.setattr(Boosting, "fit", fake_fit)
    exploded_seq = explode(sequence(col("seq") * 10, col("seq") * 10 + 9))
    replicated_data = TrainingSet.of(
        data.rows.withColumn("seq", exploded_seq), data.ids, data.features
    )
    with pytest.raises(InterruptedError, match="^25600 rows, 4 tasks$"):
        fit_with_hold_out(replicated_data, Boosting(), calibrate=True)
