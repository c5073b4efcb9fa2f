"""Building blocks for technical indicators. Null operands and division by zero yield null."""

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, last, lit, try_divide, when


def trailing_window(window: WindowSpec, window_size: int) -> WindowSpec:
    """Return a window frame over the last ``window_size`` rows, including the current row."""
    return window.rowsBetween(1 - window_size, Window.currentRow)


def rolling(
    agg_func: Callable[[Column], Column],
    value: Column,
    window: WindowSpec,
    window_size: int,
    min_periods: int,
) -> Column:
    """Aggregate the last ``window_size`` rows; null if fewer than ``min_periods`` are non-null."""
    frame = trailing_window(window, window_size)
    return when(count(value).over(frame) >= min_periods, agg_func(value).over(frame))


def forward_fill(value: Column, window: WindowSpec) -> Column:
    """Fill nulls with the most recent non-null value."""
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return last(value, ignorenulls=True).over(frame)


def relative_change(value: Column, base: Column) -> Column:
    """Return the relative change from ``base`` to ``value``."""
    return try_divide(value, base) - 1


def gain(price_change: Column) -> Column:
    """Return the price change if it is positive, otherwise 0."""
    return greatest(price_change, lit(0.0))


def relative_strength(total_gain: Column, total_abs_change: Column) -> Column:
    """Compute the RSI: total gain as a percentage of total absolute price change."""
    return try_divide(total_gain, total_abs_change) * 100


def true_range(high: Column, low: Column, previous_close: Column) -> Column:
    """Return the high-low range extended to the previous close, ignoring null terms."""
    return greatest(
        high - low, F.abs(high - previous_close), F.abs(low - previous_close)
    )


def bollinger_band_position(
    value: Column, middle_band: Column, stddev: Column
) -> Column:
    """Compute Bollinger %B at two standard deviations: 0 at the lower band, 1 at the upper."""
    return try_divide(value - middle_band, stddev * 4) + 0.5
