"""Tests for range bounds, counter resets and late writes, using small hand-checked datasets."""

import math
from datetime import timedelta

import pytest

from tests.support import timestamp_at, collect_column, collect_records, table
from tickwright.jobs.dashboards import operations_panels
from tickwright.operators import latency, points
from tickwright.sources.schemas import METRIC_SAMPLES, PRICE_POINTS


def create_price_points_df(spark, *rows):
    numbered_rows = (
        {"seq": seq, "crypto_id": "a", "ts": timestamp_at()} | row
        for seq, row in enumerate(rows)
    )
    return table(spark, PRICE_POINTS, numbered_rows)


def create_metric_samples_df(spark, *rows):
    columns = ("instance", "ts", "metric", "value")
    return table(
        spark, METRIC_SAMPLES, [dict(zip(columns, row, strict=True)) for row in rows]
    )


def test_absolute_range_includes_start_and_trailing_range_includes_end(spark):
    rows = [{"ts": timestamp_at(minutes=minute), "rsi": 0.0} for minute in (0, 30, 60)]
    df = create_price_points_df(
        spark, *rows, {"ts": timestamp_at(minutes=30), "crypto_id": "b", "price": 1.0}
    )
    fields = ["price", "rsi"]
    assert collect_column(points.select_series(df, fields), "seq", "seq") == [1, 2, 3]
    absolute_range_df = points.select_series(
        df, fields, (timestamp_at(), timestamp_at(hours=1)), assets=["a"]
    )
    assert collect_column(absolute_range_df, "seq", "seq") == [0, 1]


def test_late_write_does_not_overwrite_newer_value(spark):
    newer_row = {"ts": timestamp_at(minutes=2), "rsi": 1.0}
    late_row = {"ts": timestamp_at(), "rsi": 2.0, "prediction": 1}
    [latest] = collect_records(
        points.get_latest_values(
            create_price_points_df(spark, newer_row, late_row), ["rsi", "prediction"]
        )
    )
    assert (latest["rsi"], latest["prediction"], latest["prediction_ts"]) == (
        1,
        1,
        timestamp_at(),
    )


def test_latency_bucket_bound_is_inclusive_and_sample_falls_in_twenty_windows(spark):
    df = create_price_points_df(
        spark, {"latency_seconds": 0.05}, {"latency_seconds": 9.0}, {}
    )
    assert collect_column(latency.compute_latency_histogram(df), "n_at_most") == [
        0,
        0,
        1,
        1,
        1,
        1,
        1,
        2,
    ]
    window_ends = collect_column(
        latency.compute_moving_average(df), "window_end", "window_end"
    )
    assert window_ends == [timestamp_at(seconds=15 * step) for step in range(1, 21)]
    with pytest.raises(ValueError):
        latency.compute_moving_average(df, step=timedelta(seconds=7))
