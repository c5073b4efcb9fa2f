"""Test the hourly, sparse and live feature profiles against pandas and at warm-up boundaries."""

import math
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_column,
    collect_records,
    table,
)
from tickwright.functions.direction import classify_direction
from tickwright.operators.frames import WindowFrames
from tickwright.operators.hourly_features import (
    CHECKPOINT_COLUMNS,
    TICKER_HOURS,
    hourly_features,
)
from tickwright.operators.live_features import has_all_features, live_features
from tickwright.operators.scans import initial_value_column
from tickwright.operators.sparse_features import compute_sparse_features
from tickwright.sources.schemas import CANDLE_HISTORY, MODEL_FEATURES

PRICE_PATTERNS = {
    "flat": [0.37] * 110,
    "rising": [float(price) for price in range(1, 111)],
    "falling": [float(price) for price in range(200, 90, -1)],
    "cancelling": [1.0, -1.0, 2.0, -4.0, 2.0] * 22,
}


def candles(spark, closes_by_symbol):
    rows = [
        (
            symbol,
            timestamp_at(hours=hour),
            close,
            close and close + 1,
            close and close - 1,
            close,
            5.0,
            1.0,
        )
        for symbol, closes in closes_by_symbol.items()
        for hour, close in enumerate(closes)
    ]
    return table(spark, CANDLE_HISTORY, rows)


def collect_by_pattern(df, key_col, order_col):
    """Collect sorted rows for each price pattern, padded for 1-based indexing."""
    rows = collect_records(df, order_col)
    return {
        pattern: [None, *(row for row in rows if row[key_col] == pattern)]
        for pattern in PRICE_PATTERNS
    }


@pytest.fixture(scope="module")
def hourly(spark):
    return collect_by_pattern(
        hourly_features(candles(spark, PRICE_PATTERNS)), "symbol", "ts"
    )


@pytest.fixture(scope="module")
def sparse(spark):
    return collect_by_pattern(
        compute_sparse_features(candles(spark, PRICE_PATTERNS), TICKER_HOURS),
        "symbol",
        "ts",
    )


@pytest.fixture(scope="module")
def live(spark):
    rows = [
        (i, pattern, price)
        for pattern, prices in PRICE_PATTERNS.items()
        for i, price in enumerate(prices)
    ]
    features_df = live_features(
        table(spark, "seq bigint, crypto_id string, price double", rows)
    )
    return collect_by_pattern(
        features_df.withColumn("ready", has_all_features()), "crypto_id", "seq"
    )


def test_sliced_series_resumes_from_checkpoint_row(spark, request):
    rng = np.random.default_rng(5)
    closes = (50 + np.cumsum(rng.normal(0, 1, 900))).tolist()
    closes[180:420] = [None] * 240
    candles_df = candles(
        spark, {"moving": closes, "flat": [0.37] * 900, "empty": [None] * 900}
    )
    expected = hourly_features(candles_df).toArrow()

    request.getfixturevalue("short_slices")
    expected = spark.createDataFrame(expected)
    state_cols = (
        col(name).alias(initial_value_column(name)) for name in CHECKPOINT_COLUMNS
    )
    checkpoint_df = expected.where("n_candles = 200").select("symbol", *state_cols)
    resumed = hourly_features(
        candles_df.where(col("ts") >= timestamp_at(hours=200)).join(
            checkpoint_df, "symbol"
        )
    )
    resumed = resumed.select(*expected.columns).where("n_candles >= 250").toArrow()
    assert_same_rows(resumed, expected.where("n_candles >= 250"))
    assert {
        row["macd_signal"] for row in resumed.to_pylist() if row["symbol"] == "flat"
    } == {0}


def test_window_features_match_pandas_with_null_prices(spark):
    prices = pd.Series(50 + np.cumsum(np.random.default_rng(4).normal(0, 1, 200)))
    prices[[0, 70, 71, 150]] = np.nan
    closes = [None if np.isnan(price) else price for price in prices]
    actual = pd.DataFrame(
        collect_records(hourly_features(candles(spark, {"A": closes})), "ts")
    )
    expected = {
        "sma_50": prices.rolling(50).mean(),
        "bb_std": prices.rolling(20).std(),
        "price_change_24h": prices.ffill().pct_change(24),
        "volatility_5": prices.ffill().pct_change().rolling(5).std(),
        "momentum_12": prices.diff(12),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(actual[name], values, rtol=1e-8, err_msg=name)


def test_flat_series_rsi_differs_by_profile(hourly, sparse, live):
    assert [profile["flat"][60]["rsi"] for profile in (hourly, sparse, live)] == [
        None,
        50,
        100,
    ]


def test_rsi_starts_after_warm_up_and_reaches_exact_bounds(hourly, sparse, live):
    assert [hourly["rising"][i]["rsi"] for i in (13, 14)] == [None, 100]
    assert [live["falling"][i]["rsi"] for i in (14, 15)] == [None, 0]
    assert [sparse["falling"][i]["rsi"] for i in (2, 3)] == [50, 0]


def test_flat_series_has_exactly_zero_volatility_and_trend(hourly, live):
    zero_features = (
        "macd",
        "macd_signal",
        "macd_histogram",
        "volatility_24",
        "roc_5",
        "momentum_24",
    )
    for profile in (hourly, live):
        assert {profile["flat"][100][name] for name in zero_features} == {0}
    assert (hourly["flat"][100]["bb_std"], hourly["flat"][100]["bb_position"]) == (
        0,
        None,
    )
    assert live["flat"][100]["bb_position"] == 0.5


def test_live_warm_up(live):
    rising = live["rising"]
    assert [rising[i]["momentum_24"] for i in (12, 23, 24, 25)] == [None, 12, None, 24]
    assert [rising[i]["sma_50"] for i in (23, 49, 50)] == [None, 37.5, 25.5]
    assert [rising[i]["atr"] for i in (13, 14)] == [0, 1]
    assert [rising[i]["macd"] > 0 for i in (25, 26)] == [False, True]
    assert [rising[i]["data_points"] for i in (99, 100, 101)] == [99, 100, 100]
    assert [rising[i]["ready"] for i in (24, 25)] == [False, True]


def test_live_roc_lookback_is_one_row_shorter_than_hourly(hourly, live):
    assert (hourly["rising"][6]["roc_5"], live["rising"][6]["roc_5"]) == (500, 200)


def test_ready_flag_requires_all_features_non_null(live):
    assert not any(row["ready"] for row in live["cancelling"][1:])
    for rows in live.values():
        for row in rows[1:]:
            assert row["ready"] == all(row[name] is not None for name in MODEL_FEATURES)


def test_sparse_features_allow_partial_windows_and_fill_defaults(sparse):
    rising = sparse["rising"]
    assert [rising[i]["sma_5"] for i in (1, 2, 3, 4)] == [None, 1.5, 2, 3]
    assert [rising[i]["sma_24"] for i in (3, 4, 8)] == [None, 2.5, 5]
    assert [rising[i]["momentum_12"] for i in (4, 5)] == [0, 4]
    assert [rising[i]["volatility_5"] for i in (2, 3)] == pytest.approx(
        [0.01, 0.5 / 2**0.5]
    )


def test_direction_class_upper_bounds_are_inclusive(spark):
    changes = [-0.005, -0.0049, 0.005, 0.0051, None]
    changes_df = table(spark, "id int, change double", enumerate(changes))
    labeled_df = changes_df.withColumn("target", classify_direction(col("change")))
    assert collect_column(labeled_df, "target", "id") == [-1, 0, 0, 1, None]


@pytest.mark.parametrize("rows", [2, 5, 6, 13, 24])
def test_window_frames_preserve_precision_for_large_prices(spark, rows):
    prices = (1e9 + np.random.default_rng(rows).normal(0, 1e-3, 60)).tolist()
    frames = WindowFrames(TICKER_HOURS.window)
    columns = {
        "mean": frames.mean("close", rows),
        "deviation": frames.deviation("close", rows, sample=True),
        "offset": frames.fading_mean_offset("close", rows),
    }
    actual = collect_records(frames.add(candles(spark, {"A": prices}), columns), "ts")
    assert {row[name] for row in actual[: rows - 1] for name in columns} == {None}
    weights = [math.e ** (i / (rows - 1)) for i in range(rows)]
    for start, row in enumerate(actual[rows - 1 :]):
        frame = prices[start : start + rows]
        assert row["mean"] == pytest.approx(statistics.fmean(frame), rel=1e-14)
        assert row["deviation"] == pytest.approx(statistics.stdev(frame), rel=1e-12)
        offsets = [price - frame[-1] for price in frame]
        assert row["offset"] == pytest.approx(
            statistics.fmean(offsets, weights), abs=1e-15
        )
