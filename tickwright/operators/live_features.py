"""The live feature profile: model features computed only from an asset's latest prices.

It replaces the hourly profile when candles are unavailable, and differs from it intentionally: it
uses population standard deviations, MACD looks back only 26 prices, rates of change use lags of 4
and 11, and ATR comes from tick-to-tick price changes. ``skew.compute_training_serving_skew``
measures the resulting skew. Batch replays run this code; the streaming equivalent is in
``live_arrays``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    nullifzero,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from tickwright.functions import indicators as ind
from tickwright.functions.numeric import all_finite
from tickwright.operators.frames import WindowFrames
from tickwright.operators.series import get_last_n_rows, apply_window_transform
from tickwright.operators.slicing import Series
from tickwright.sources.schemas import MODEL_FEATURES

LIVE_FEATURES = (
    "data_points",
    "current_price",
    "sma_5",
    "sma_15",
    "sma_24",
    "sma_50",
    *MODEL_FEATURES,
)

TICK_SERIES = Series(("crypto_id",), ("seq",))

# Prices buffered per asset, and the number of ticks needed for every feature to have a value.
HISTORY_LENGTH = 100
WARM_UP_TICKS = 25

RSI_STEPS = 14
MACD_SIGNAL_RATIO = 0.8

_SMA_RATIOS = ("sma_ratio_5_15", "sma_ratio_5_24", "price_to_sma_5", "price_to_sma_50")


def live_features(ticks: DataFrame, series: Series = TICK_SERIES) -> DataFrame:
    """Add ``LIVE_FEATURES`` to valid ticks, whose ``price`` is neither null nor 0.

    Spark prunes any columns that are not selected downstream.
    """
    return apply_window_transform(
        ticks, series, with_live_features, before=HISTORY_LENGTH - 1
    )


def with_live_features(ticks: DataFrame, series: Series) -> DataFrame:
    """Add ``LIVE_FEATURES`` without slicing, for series that are known to be short."""
    window = series.window
    frames = WindowFrames(series.window)
    price = col("price")
    prev_price = col("_previous")
    macd = col("macd")

    def momentum(lag: int) -> Column:
        return price - frames.earlier("price", lag)

    window_cols = {
        "data_points": least(row_number().over(window), lit(HISTORY_LENGTH)),
        "_previous": F.lag(price).over(window),
    }
    change_cols = {
        "_gain": ind.gain(price - prev_price),
        "_move": F.abs(price - prev_price),
        "price_change_1h": (price - prev_price) / prev_price,
    }
    fast, slow = (frames.fading_mean_offset("price", n) for n in (12, 26))
    rolling_cols = {
        **{f"sma_{n}": frames.mean("price", n) for n in (5, 15, 24, 50)},
        **{
            f"price_change_{k}h": momentum(k) / frames.earlier("price", k)
            for k in (4, 24)
        },
        **{f"momentum_{k}": momentum(k) for k in (5, 12)},
        "momentum_24": when(col("data_points") < 24, momentum(12)).otherwise(
            momentum(24)
        ),
        **{
            f"roc_{n}": ind.relative_change(price, frames.earlier("price", n - 1)) * 100
            for n in (5, 12)
        },
        "volatility_5": frames.deviation("price_change_1h", 5, sample=False),
        "volatility_24": frames.deviation("price_change_1h", 24, sample=False),
        "macd": zeroifnull(fast - slow),
        "atr": zeroifnull(frames.mean("_move", 13)),
        "_gains": frames.sum("_gain", RSI_STEPS),
        "_moves": frames.sum("_move", RSI_STEPS),
        "_middle": frames.mean("price", 20),
        "_spread": frames.deviation("price", 20, sample=False),
    }
    long_sma = coalesce("sma_50", "sma_24")
    total_abs_change = col("_moves")
    bb_position = ind.bollinger_band_position(price, col("_middle"), col("_spread"))
    derived_cols = {
        "current_price": price,
        "sma_50": long_sma,
        **{
            f"sma_ratio_5_{n}": try_divide(nullifzero("sma_5"), f"sma_{n}")
            for n in (15, 24)
        },
        "price_to_sma_5": try_divide(price, "sma_5"),
        "price_to_sma_50": try_divide(price, long_sma),
        "rsi": when(total_abs_change == 0, 100.0).otherwise(
            ind.relative_strength(col("_gains"), total_abs_change)
        ),
        "macd_signal": macd * MACD_SIGNAL_RATIO,
        "macd_histogram": macd - macd * MACD_SIGNAL_RATIO,
        "bb_position": coalesce(bb_position, lit(0.5)),
        "volume_ratio": lit(1.0),
    }
    features = frames.add(
        ticks.withColumns(window_cols).withColumns(change_cols), rolling_cols
    )
    temp_cols = (
        name
        for name in (*window_cols, *change_cols, *rolling_cols)
        if name.startswith("_")
    )
    return features.withColumns(derived_cols).drop(*temp_cols)


def has_all_features() -> Column:
    """Check whether a row from ``live_features`` has a value for every model feature.

    After warm-up, only ratios involving a zero SMA can be null, so the rest need not be computed.
    """
    return (col("data_points") >= WARM_UP_TICKS) & all_finite(_SMA_RATIOS)


def compute_scoring_readiness(ticks: DataFrame) -> DataFrame:
    """Count, per asset, the valid ticks that can be scored and the remaining warm-up ticks."""
    is_ready = has_all_features()
    return (
        live_features(ticks)
        .groupBy("crypto_id")
        .agg(
            count("*").alias("n_ticks"),
            count_if(is_ready).alias("n_ready"),
            F.min(when(is_ready, col("seq"))).alias("first_ready_seq"),
            greatest(WARM_UP_TICKS - count("*"), lit(0)).alias("ticks_to_go"),
        )
    )


def compute_asset_gauges(ticks: DataFrame) -> DataFrame:
    """Return the valid tick count, buffer size, and latest price and RSI for each asset."""
    recent = with_live_features(
        get_last_n_rows(ticks, TICK_SERIES, RSI_STEPS + 1), TICK_SERIES
    )
    latest = recent.groupBy("crypto_id").agg(
        max_by("price", "seq").alias("current_price"), max_by("rsi", "seq").alias("rsi")
    )
    counts = ticks.groupBy("crypto_id").agg(
        count("*").alias("n_messages"), buffer_size(count("*")).alias("buffer_size")
    )
    return counts.join(latest, "crypto_id")


def buffer_size(n_ticks: Column) -> Column:
    """Return the number of buffered prices after ``n_ticks`` ticks."""
    return least(n_ticks, lit(HISTORY_LENGTH)).cast("int")
