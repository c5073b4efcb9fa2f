"""Tests comparing drift statistics with NumPy reference computations."""

import json
import math

import numpy as np
import pytest

from tests.support import timestamp_at, run_duckdb_query, collect_records, table
from tickwright.plans import common_sql, drift, live_sql, monitoring
from tickwright.sources.schemas import MODEL_FEATURES, MONITORED_FEATURES

RNG = np.random.default_rng(8)
BASELINE = np.concatenate([RNG.normal(1e6, 3, 400).round(1), np.full(200, 1e6)])
CURRENT_SAMPLES = {
    "equal": BASELINE,
    "shifted": BASELINE + 0.5,
    "below": BASELINE[:37] - 100,
    "above": BASELINE[:11] + 100,
    "wider": RNG.normal(1e6, 9, 1000).round(1),
    "constant": np.full(13, 1e6),
}


def sample(spark, *hourly_values):
    rows = [
        (timestamp_at(hours=hour), float(x))
        for hour, values in enumerate(hourly_values)
        for x in values
    ]
    return table(spark, "ts timestamp, price double", rows)


def compute_cdf_differences(first, second):
    values = np.union1d(first, second)
    cdfs = [
        np.searchsorted(np.sort(x), values, "right") / len(x) for x in (first, second)
    ]
    return values, np.abs(cdfs[0] - cdfs[1])


def assert_rank_is_close(values, estimate, quantile):
    n_below = np.sum(values < estimate)
    n_at_or_below = np.sum(values <= estimate)
    tolerance = 0.001 * len(values) + 1
    assert n_below < n_at_or_below
    assert (
        n_below + 1 - tolerance <= quantile * len(values) <= n_at_or_below + tolerance
    )


def test_approximate_drift_screen_is_within_tolerance(spark, odd_dir):
    finite_filter = common_sql.all_finite(MODEL_FEATURES)
    baseline = run_duckdb_query(
        f"SELECT * FROM training_rows WHERE {finite_filter}", odd_dir
    )
    current = run_duckdb_query(
        f"SELECT * FROM ({live_sql.ALL_FEATURES}) WHERE {finite_filter}", odd_dir
    )
    results = collect_records(drift.drift_screen_approx(spark, odd_dir), "feature")
    assert [row["feature"] for row in results] == sorted(MODEL_FEATURES)
    for row in results:
        _, cdf_diffs = compute_cdf_differences(
            *(x[row["feature"]].to_numpy().round(9) for x in (baseline, current))
        )
        assert row["statistic"] == pytest.approx(cdf_diffs.max(), abs=0.01)
        assert (row["n_baseline"], row["n_current"]) == (
            baseline.num_rows,
            current.num_rows,
        )


def test_sample_profile_is_within_tolerance(spark, odd_dir):
    finite_filter = common_sql.all_finite(MONITORED_FEATURES)
    sources = {
        "baseline": "training_rows",
        "current": f"({common_sql.LAST_HOUR_POINTS})",
    }
    samples = {
        k: run_duckdb_query(f"FROM {v} WHERE {finite_filter}", odd_dir)
        for k, v in sources.items()
    }
    profiles = collect_records(drift.drift_sample_profile(spark, odd_dir))
    assert len(profiles) == 10
    for row in profiles:
        x = samples[row["side"]][row["feature"]].to_numpy()
        exact_stats = [
            row["n_rows"],
            *(row[f"{name}_value"] for name in ("min", "max", "mean", "std")),
        ]
        assert exact_stats == pytest.approx(
            [len(x), x.min(), x.max(), x.mean(), x.std()]
        )
        assert abs(row["n_distinct"] - len(set(x))) <= 0.05 * len(set(x)) + 1
        for percentile in (25, 50, 75):
            assert_rank_is_close(x, row[f"p{percentile}"], percentile / 100)


def test_latency_percentiles_are_within_tolerance(spark, odd_dir):
    sql = """SELECT date_trunc('hour', ts) AS hour, list(latency_seconds) AS latencies
             FROM price_points WHERE latency_seconds IS NOT NULL GROUP BY 1 ORDER BY 1"""
    estimates = collect_records(
        monitoring.latency_percentiles(spark, odd_dir), "hour_start"
    )
    for row, expected in zip(
        estimates, run_duckdb_query(sql, odd_dir).to_pylist(), strict=True
    ):
        assert (row["hour_start"], row["n_messages"]) == (
            expected["hour"],
            len(expected["latencies"]),
        )
        for percentile in (50, 95, 99):
            assert_rank_is_close(
                np.array(expected["latencies"]), row[f"p{percentile}"], percentile / 100
            )
