"""Tests for queries that use a fitted model: exact row counts and holdout performance."""

import math
from collections import Counter
from functools import partial
from statistics import fmean

import pytest

from tests.support import collect_column, run_duckdb_query, collect_records
from tests.test_open_models import compute_calibration_error, log_loss
from tickwright.functions.direction import DIRECTION_NAMES
from tickwright.models.learners import Boosting
from tickwright.models.scoring import (
    PREDICTION_OUTPUT_COLUMNS,
    PROBABILITY_COLUMNS,
    RAW_PROBABILITY_COLUMNS,
)
from tickwright.plans import (
    common_sql,
    hourly_sql,
    live_sql,
    training,
)
from tickwright.sources.schemas import BASIC_FEATURES, MODEL_FEATURES


def class_sizes(sql, features, data_dir):
    valid_filter = f"target IN (-1, 0, 1) AND {common_sql.all_finite(features)}"
    targets = run_duckdb_query(
        f"SELECT target FROM ({sql}) WHERE {valid_filter}", data_dir
    )
    return Counter(targets["target"].to_pylist())


def assert_summary_matches_class_counts(summary, class_counts):
    assert summary["n_test_samples"] == math.ceil(class_counts.total() / 5)
    assert (
        summary["n_train_samples"] + summary["n_test_samples"] == class_counts.total()
    )
    assert (
        summary["majority_share"] == max(class_counts.values()) / class_counts.total()
    )


def assert_scored_if_ready(row):
    if not row["ready"]:
        assert {row[name] for name in PREDICTION_OUTPUT_COLUMNS} == {None}
        return
    probabilities = [row[name] for name in PROBABILITY_COLUMNS]
    assert sum(probabilities) == pytest.approx(1)
    assert (
        probabilities[row["prediction"] + 1] == row["confidence"] == max(probabilities)
    )
    assert row["label"] == DIRECTION_NAMES[row["prediction"]]


@pytest.mark.usefixtures("no_forest_in_the_driver")
def test_champion_beats_majority_class_baseline(spark, data_dir):
    [summary] = collect_records(training.train_champion_job(spark, data_dir))
    assert_summary_matches_class_counts(
        summary, class_sizes("FROM training_rows", MODEL_FEATURES, data_dir)
    )
    assert (summary["model_type"], summary["n_features"]) == ("random_forest", 21)
    assert summary["recall_weighted"] == summary["accuracy"] > summary["majority_share"]


@pytest.mark.parametrize(
    "query", [training.train_random_forest, training.train_gradient_boosting]
)
@pytest.mark.usefixtures("no_forest_in_the_driver")
def test_scores_all_complete_rows_and_beats_baseline_on_holdout(spark, data_dir, query):
    rows = collect_records(query(spark, data_dir), "row_id")
    split_rows = collect_records(training.stratified_split(spark, data_dir), "row_id")
    assert all(
        split_row.items() <= row.items()
        for row, split_row in zip(rows, split_rows, strict=True)
    )
    for row in rows:
        probabilities = [row[name] for name in PROBABILITY_COLUMNS]
        assert sum(probabilities) == pytest.approx(1)
        assert probabilities[row["prediction"] + 1] == max(probabilities)
    holdout_rows = [row for row in rows if row["split_name"] == "test"]
    n_correct = sum(row["prediction"] == row["target"] for row in holdout_rows)
    assert n_correct > max(Counter(row["target"] for row in holdout_rows).values())


@pytest.mark.usefixtures("no_forest_in_the_driver")
def test_ranks_ten_distinct_features_by_importance(spark, large_dir):
    ranked = collect_records(
        training.top_feature_importance(spark, large_dir), "importance_rank"
    )
    assert "price_change_1h" in [row["feature"] for row in ranked[:3]]
    importances = [row["importance"] for row in ranked]
    assert (
        importances == sorted(importances, reverse=True)
        and 10 / 21 <= sum(importances) <= 1
    )
    assert len({row["feature"] for row in ranked} & set(MODEL_FEATURES)) == 10


@pytest.mark.usefixtures("no_forest_in_the_driver")
def test_sparse_fallback_trains_on_basic_features(spark, large_dir):
    [summary] = collect_records(training.train_sparse_fallback(spark, large_dir))
    class_counts = class_sizes(
        hourly_sql.SPARSE_TRAINING_TABLE, BASIC_FEATURES, large_dir
    )
    assert summary["accuracy"] > summary["majority_share"]
    assert_summary_matches_class_counts(summary, class_counts)
    assert (summary["profile"], summary["n_features"]) == ("sparse", 12)


def test_calibration_improves_raw_boosting_probabilities(spark, large_dir, monkeypatch):
    monkeypatch.setattr(training, "Boosting", partial(Boosting, iterations=6))
    rows = collect_records(
        training.calibrated_direction_probabilities(spark, large_dir), "row_id"
    )
    split_names = collect_column(
        training.stratified_split(spark, large_dir), "split_name", "row_id"
    )
    assert [
        row["split_name"].replace("calibration", "train") for row in rows
    ] == split_names
    for row in rows:
        raw, calibrated = (
            [row[n] for n in names]
            for names in (RAW_PROBABILITY_COLUMNS, PROBABILITY_COLUMNS)
        )
        assert sum(raw) == pytest.approx(1) == sum(calibrated)
        assert calibrated[row["prediction"] + 1] == max(calibrated)
    holdout_rows = [row for row in rows if row["split_name"] == "test"]
    class_priors = [
        n / len(holdout_rows)
        for n in Counter(row["target"] for row in holdout_rows).values()
    ]
    baseline_losses = log_loss(holdout_rows, RAW_PROBABILITY_COLUMNS), -sum(
        p * math.log(p) for p in class_priors
    )
    assert log_loss(holdout_rows, PROBABILITY_COLUMNS) < min(baseline_losses)
    assert compute_calibration_error(holdout_rows, PROBABILITY_COLUMNS) <= 0.07


def test_live_profile_labels_use_price_one_hour_ahead(spark, odd_dir):
    sql = f"""
    WITH timed AS (FROM ({common_sql.VALID_TICKS}) WHERE ts IS NOT NULL)
    SELECT f.*, {common_sql.classify_direction("later.price / t.price - 1")} AS target
    FROM ({live_sql.ALL_FEATURES}) f JOIN timed t USING (seq)
    ASOF JOIN (SELECT crypto_id, ts, arg_min(price, seq) AS price FROM timed GROUP BY ALL) later
        ON t.crypto_id = later.crypto_id AND t.ts + INTERVAL 1 HOUR <= later.ts"""
    class_counts = class_sizes(sql, MODEL_FEATURES, odd_dir)
    [summary] = collect_records(training.train_live_profile(spark, odd_dir))
    assert_summary_matches_class_counts(summary, class_counts)
    assert {
        label: summary[f"n_{name.lower()}"] for label, name in DIRECTION_NAMES.items()
    } == class_counts


def test_backtest_uses_last_promoted_challenger_as_champion(spark, data_dir):
    months = collect_records(
        training.champion_challenger_backtest(spark, data_dir), "month_start"
    )
    assert (months[0]["promoted"], months[0]["champion_accuracy"]) == (True, None)
    for previous, current in zip(months, months[1:]):
        assert current["n_train"] == previous["n_train"] + previous["n_test"]
        assert current["promoted"] == (
            current["challenger_accuracy"] > current["champion_accuracy"]
        )
        expected_since = (
            previous["month_start"]
            if previous["promoted"]
            else previous["champion_since"]
        )
        assert current["champion_since"] == expected_since
    n_complete_rows = class_sizes(
        "FROM training_rows", MODEL_FEATURES, data_dir
    ).total()
    assert months[-1]["n_train"] + months[-1]["n_test"] == n_complete_rows
