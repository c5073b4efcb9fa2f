"""The hourly feature profile: the 34 indicators and the label that models are trained on."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lead,
    max_by,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from tickwright.functions import indicators as ind
from tickwright.functions.direction import classify_direction
from tickwright.operators.ewma import MACD_STATE, macd_before_slices, with_macd
from tickwright.operators.frames import WindowFrames
from tickwright.operators.scans import Stretches, PartialAggregate, earlier
from tickwright.operators.series import (
    SliceStateFn,
    WindowTransform,
    WindowFrame,
    apply_window_transform,
)
from tickwright.operators.slicing import Series

HOURLY_INDICATORS = (
    "price_change",
    "price_change_1h",
    "price_change_4h",
    "price_change_24h",
    "sma_5",
    "sma_15",
    "sma_24",
    "sma_50",
    "ema_12",
    "ema_26",
    "macd",
    "macd_signal",
    "macd_histogram",
    "sma_ratio_5_15",
    "sma_ratio_5_24",
    "price_to_sma_5",
    "price_to_sma_50",
    "rsi",
    "bb_middle",
    "bb_std",
    "bb_upper",
    "bb_lower",
    "bb_position",
    "volatility_5",
    "volatility_24",
    "volume_sma_5",
    "volume_ratio",
    "volume_change",
    "momentum_5",
    "momentum_12",
    "momentum_24",
    "roc_5",
    "roc_12",
    "atr",
)

TICKER_HOURS = Series(("symbol",), ("ts",))
ASSET_HOURS = Series(("crypto_id",), ("ts",))

LONGEST_FRAME = 50

# Nulls are forward-filled from the last non-null value, with no lookback limit.
LAST_VALUES = {"last_close": "close", "last_volume": "volume"}
CHECKPOINT_COLUMNS = ("n_candles", *LAST_VALUES, *MACD_STATE)


def hourly_features(candles: DataFrame, series: Series = TICKER_HOURS) -> DataFrame:
    """Add ``price``, ``HOURLY_INDICATORS`` and ``target`` to candle series of any length.

    Also adds ``true_range``, the ``next_ts`` and ``future_change`` of the candle that the label
    refers to, and ``CHECKPOINT_COLUMNS``. If the input has the preceding row's checkpoint in
    ``earlier_*`` columns, the series resumes from it and is exact from ``LONGEST_FRAME`` rows on.
    """
    state_fns = [
        _compute_slice_initial_state,
        partial(macd_before_slices, price="close"),
    ]
    return _apply_candle_windows(candles, series, with_hourly_features, state_fns)


def frame_indicators(candles: DataFrame, series: Series = TICKER_HOURS) -> DataFrame:
    """Compute ``hourly_features`` without the exponential moving averages.

    Spark prunes any columns that are not selected downstream.
    """
    return _apply_candle_windows(
        candles, series, _with_frame_indicators, [_compute_slice_initial_state]
    )


def with_hourly_features(candles: DataFrame, series: Series) -> DataFrame:
    """Compute ``hourly_features`` without slicing, for series that are known to be short."""
    return _with_frame_indicators(with_macd(candles, series, "close"), series)


def _apply_candle_windows(
    candles: DataFrame,
    series: Series,
    transform: WindowTransform,
    state_fns: list[SliceStateFn],
) -> DataFrame:
    return apply_window_transform(
        candles, series, transform, before=LONGEST_FRAME - 1, after=1, carry=state_fns
    )


def _compute_slice_initial_state(segments: Stretches) -> DataFrame:
    df = segments.rows
    position = segments.series.position

    def last_non_null(name: str, measure: str) -> Column:
        segment_last = max_by(measure, when(col(measure).isNotNull(), position))
        return coalesce(segment_last, F.max(earlier(df, name).cast("double")))

    def merge_states(
        left: PartialAggregate, right: PartialAggregate
    ) -> PartialAggregate:
        latest = {name: coalesce(right[name], left[name]) for name in LAST_VALUES}
        return latest | {
            "n_candles": zeroifnull(left["n_candles"]) + right["n_candles"]
        }

    last_values = {
        name: last_non_null(name, measure) for name, measure in LAST_VALUES.items()
    }
    n_candles = count("*") + zeroifnull(F.max(earlier(df, "n_candles").cast("bigint")))
    return segments.scan(df, last_values | {"n_candles": n_candles}, merge_states)


def _with_frame_indicators(candles: DataFrame, series: Series) -> DataFrame:
    window = series.window
    frames = WindowFrames(series.window)
    close = col("close")
    volume = col("volume")
    prev_close = col("_previous")
    bb_middle = col("bb_middle")
    bb_std = col("bb_std")

    def pct_change(column: str, lag: int) -> Column:
        return ind.relative_change(col(column), frames.earlier(column, lag))

    prev_filled_close = last(close, ignorenulls=True).over(
        window.rowsBetween(*WindowFrame.BEFORE.value)
    )
    filled_volume = ind.forward_fill(volume, window)
    initial_count = zeroifnull(earlier(candles, "n_candles").cast("bigint"))
    window_cols = {
        "_previous": F.lag(close).over(window),
        "_last_given": coalesce(prev_filled_close, earlier(candles, "last_close")),
        "last_volume": coalesce(filled_volume, earlier(candles, "last_volume")),
        "n_candles": initial_count + row_number().over(window),
    }
    filled_close = coalesce(close, "_last_given")
    change_cols = {
        "last_close": filled_close,
        "_gain": ind.gain(close - prev_close),
        "_move": zeroifnull(F.abs(close - prev_close)),
        "price_change": ind.relative_change(filled_close, col("_last_given")),
        "true_range": ind.true_range(col("high"), col("low"), prev_close),
    }
    rolling_cols = {
        **{f"price_change_{k}h": pct_change("last_close", k) for k in (4, 24)},
        **{f"sma_{n}": frames.mean("close", n) for n in (5, 15, 24, 50)},
        "rsi": ind.relative_strength(frames.sum("_gain", 14), frames.sum("_move", 14)),
        "bb_middle": frames.mean("close", 20),
        "bb_std": frames.deviation("close", 20, sample=True),
        **{
            f"volatility_{n}": frames.deviation("price_change", n, sample=True)
            for n in (5, 24)
        },
        "volume_sma_5": frames.mean("volume", 5),
        "volume_change": pct_change("last_volume", 1),
        **{f"momentum_{k}": close - frames.earlier("close", k) for k in (5, 12, 24)},
        **{f"roc_{k}": pct_change("close", k) * 100 for k in (5, 12)},
        "atr": frames.mean("true_range", 14),
        "future_change": ind.relative_change(lead(close).over(window), close),
        "next_ts": lead("ts").over(window),
    }
    derived_cols = {
        "price": close,
        "price_change_1h": col("price_change"),
        **{f"sma_ratio_5_{n}": try_divide("sma_5", f"sma_{n}") for n in (15, 24)},
        **{f"price_to_sma_{n}": try_divide(close, f"sma_{n}") for n in (5, 50)},
        "bb_upper": bb_middle + bb_std * 2,
        "bb_lower": bb_middle - bb_std * 2,
        "bb_position": ind.bollinger_band_position(close, bb_middle, bb_std),
        "volume_ratio": try_divide(volume, "volume_sma_5"),
        "target": classify_direction(col("future_change")),
    }
    features = frames.add(
        candles.withColumns(window_cols).withColumns(change_cols), rolling_cols
    )
    temp_cols = (name for name in (*window_cols, *change_cols) if name.startswith("_"))
    return features.withColumns(derived_cols).drop(*temp_cols)
