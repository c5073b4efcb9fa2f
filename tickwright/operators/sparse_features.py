"""Sparse feature profile: the hourly feature names, with windows sized for about 24 candles.

Windows are short, allow partial data and fall back to neutral defaults, so that a history of
four-day candles still yields training rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lead,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from tickwright.functions import indicators as ind
from tickwright.functions.direction import SPARSE_THRESHOLD, classify_direction
from tickwright.operators.series import apply_window_transform
from tickwright.operators.slicing import Series

SPARSE_INDICATORS = (
    "price_change",
    "price_change_1h",
    "price_change_4h",
    "price_change_24h",
    "sma_5",
    "sma_15",
    "sma_24",
    "sma_ratio_5_15",
    "sma_ratio_5_24",
    "price_to_sma_5",
    "rsi",
    "volatility_5",
    "volatility_24",
    "volume_ratio",
    "momentum_5",
    "momentum_12",
)

# Lags are row offsets; windows are (size in rows, minimum non-null values).
_CHANGE_LAGS = {"price_change": 1, "price_change_4h": 2, "price_change_24h": 3}
_MOMENTUM_LAGS = {"momentum_5": 2, "momentum_12": 4}
_SMA_WINDOWS = {"sma_5": (3, 2), "sma_15": (5, 3), "sma_24": (7, 4)}
_VOLATILITY_WINDOWS = {"volatility_5": (3, 2), "volatility_24": (5, 3)}
_MAX_WINDOW_ROWS = 7

# Fill values for indicators that cannot be computed.
_DEFAULTS = {
    "rsi": 50.0,
    "volatility_5": 0.01,
    "volatility_24": 0.01,
    "momentum_5": 0.0,
    "momentum_12": 0.0,
}


def compute_sparse_features(candles: DataFrame, series: Series) -> DataFrame:
    """Add ``price``, ``SPARSE_INDICATORS`` and ``target`` to candle series of any length."""
    has_close = col("close").isNotNull()
    return apply_window_transform(
        candles,
        series,
        with_sparse_features,
        before=_MAX_WINDOW_ROWS,
        after=1,
        counted=has_close,
    )


def with_sparse_features(candles: DataFrame, series: Series) -> DataFrame:
    """Add the ``compute_sparse_features`` columns without slicing; use only for short series."""
    window, close = series.window, col("close")
    delta = col("_step")
    filled_close = col("_filled")
    temp_columns = {
        "_row": row_number().over(window),
        "_step": close - F.lag(close).over(window),
        "_filled": ind.forward_fill(close, window),
    }
    change_columns = {
        name: ind.relative_change(filled_close, F.lag(filled_close, lag).over(window))
        for name, lag in _CHANGE_LAGS.items()
    }
    gain_sum, abs_delta_sum = (
        F.sum(x).over(ind.trailing_window(window, 5))
        for x in (ind.gain(delta), F.abs(delta))
    )
    window_columns = {
        **{
            name: ind.rolling(avg, close, window, *size)
            for name, size in _SMA_WINDOWS.items()
        },
        **{
            name: ind.rolling(stddev_samp, col("price_change"), window, *size)
            for name, size in _VOLATILITY_WINDOWS.items()
        },
        **{
            name: close - F.lag(close, lag).over(window)
            for name, lag in _MOMENTUM_LAGS.items()
        },
        "rsi": when(col("_row") >= 3, ind.relative_strength(gain_sum, abs_delta_sum)),
        "future_change": ind.relative_change(lead(close).over(window), close),
    }
    derived_columns = {
        "price": close,
        "price_change_1h": col("price_change"),
        **{f"sma_ratio_5_{n}": try_divide("sma_5", f"sma_{n}") for n in (15, 24)},
        "price_to_sma_5": try_divide(close, "sma_5"),
        "volume_ratio": lit(1.0),
        "target": classify_direction(col("future_change"), SPARSE_THRESHOLD),
    }
    features = (
        candles.withColumns(temp_columns)
        .withColumns(change_columns)
        .withColumns(window_columns)
    )
    return features.withColumns(derived_columns).fillna(_DEFAULTS).drop(*temp_columns)
