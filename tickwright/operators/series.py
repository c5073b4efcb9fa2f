"""Window operations over ordered series that stay parallel when partition keys are skewed."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode_outer,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    struct,
)

from tickwright.functions.numeric import without_whole_stage_codegen
from tickwright.operators.scans import Stretches, join_slice_values
from tickwright.operators.slicing import (
    TARGET_SLICE,
    SLICE,
    RowCountEstimate,
    Series,
    slice_long_series,
)

WindowTransform = Callable[[DataFrame, Series], DataFrame]
SliceStateFn = Callable[[Stretches], DataFrame]


def apply_window_transform(
    df: DataFrame,
    series: Series,
    transform: WindowTransform,
    *,
    before: int,
    after: int = 0,
    counted: Column | None = None,
    carry: Sequence[SliceStateFn] = (),
) -> DataFrame:
    """Apply ``transform``, which adds window columns over the series it is given.

    A row may depend on ``before`` preceding rows and ``after`` following rows, counting only rows
    that satisfy ``counted``. Long series are processed in slices that overlap by that much, so row
    numbers are exact up to ``before + 1`` and no smaller than that afterwards. Older history is
    passed to each slice in the ``earlier_*`` state columns computed by the ``carry`` functions.
    """
    layout = slice_long_series(df, series, before, after, counted)
    if not layout.is_sliced:
        return transform(layout.spread(df, series), series)

    exploded = layout.rows.withColumn("_serves", explode_outer(TARGET_SLICE))
    slices = series.split_by("_serves")
    input_cols = exploded.columns
    for state_fn in carry:
        initial_states = state_fn(Stretches.of(layout, series))
        exploded = join_slice_values(exploded, slices, initial_states, layout.n_cuts)
    state_cols = set(exploded.columns) - set(input_cols)
    transformed = transform(layout.spread(exploded, slices), slices).drop(*state_cols)
    return transformed.where(
        without_whole_stage_codegen(col("_serves") == col(SLICE))
    ).drop("_serves", SLICE)


class WindowFrame(Enum):
    """The frame bounds of a running aggregate, relative to the current row."""

    BEFORE = (Window.unboundedPreceding, -1)
    THROUGH = (Window.unboundedPreceding, Window.currentRow)
    WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results over two parts of a series can be merged."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str
    reach: WindowFrame


def total(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Define a running sum, which is 0 if the frame has no values."""
    return RunningAggregate(
        F.sum, lambda a, b: coalesce(a + b, a, b, lit(0)), value, frame
    )


def lowest(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Define a running minimum, which is null if the frame has no values."""
    return RunningAggregate(F.min, least, value, frame)


def running_max(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Define a running maximum, which is null if the frame has no values."""
    return RunningAggregate(F.max, greatest, value, frame)


def with_running_aggregates(
    df: DataFrame,
    series: Series,
    aggregates: Mapping[str, RunningAggregate],
    lengths: RowCountEstimate | None = None,
) -> DataFrame:
    """Add aggregates whose frames begin at the start of each series.

    A long series is aggregated slice by slice, and each slice is then merged with the partial
    aggregates of the other slices: a table of one row per slice, small enough to broadcast.
    """
    layout = slice_long_series(df, series, lengths=lengths)
    if not layout.is_sliced:
        local_aggs = _with_local_aggregates(
            layout.spread(df, series), series, aggregates
        )
        null = lit(None)
        return local_aggs.withColumns(
            {name: agg.combine(col(name), null) for name, agg in aggregates.items()}
        )

    slices = series.split_by(SLICE)
    local_aggs = _with_local_aggregates(
        layout.spread(layout.rows, slices), slices, aggregates
    )

    def merge_partials(name: str, agg: RunningAggregate) -> Column:
        combine = coalesce if agg.reach is WindowFrame.WHOLE else agg.combine
        return combine(col("_carried")[name], col(name))

    cross_slice_aggs = _compute_cross_slice_aggregates(
        layout.cut_rows, series, aggregates
    )
    cross_slice_aggs = cross_slice_aggs.select(
        *slices.keys, struct(*aggregates).alias("_carried")
    )
    return (
        join_slice_values(local_aggs, slices, cross_slice_aggs, layout.n_cuts)
        .withColumns(
            {name: merge_partials(name, agg) for name, agg in aggregates.items()}
        )
        .drop("_carried", SLICE)
    )


def _with_local_aggregates(
    df: DataFrame, series: Series, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    window = series.window
    return df.withColumns(
        {
            name: agg.aggregate(agg.value).over(window.rowsBetween(*agg.reach.value))
            for name, agg in aggregates.items()
        }
    )


def _compute_cross_slice_aggregates(
    sliced: DataFrame, series: Series, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each slice, compute the aggregates over the preceding slices or the whole series."""
    per_slice = sliced.groupBy(*series.keys, SLICE).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    cross_slice_specs = {
        name: replace(
            agg,
            value=name,
            reach=(
                WindowFrame.WHOLE
                if agg.reach is WindowFrame.WHOLE
                else WindowFrame.BEFORE
            ),
        )
        for name, agg in aggregates.items()
    }
    return _with_local_aggregates(
        per_slice, Series(series.keys, (SLICE,)), cross_slice_specs
    )


def repartition_series(df: DataFrame, series: Series) -> DataFrame:
    """Repartition by series, splitting long series into contiguous slices across tasks."""
    layout = slice_long_series(df, series)
    partitioning = series.split_by(SLICE) if layout.is_sliced else series
    return layout.spread(layout.rows, partitioning).drop(SLICE)


def get_last_n_rows(df: DataFrame, series: Series, n: int) -> DataFrame:
    """Return the last ``n`` rows of each series."""
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > threshold:
        # Above this threshold Spark does not limit groups before the shuffle, so limit per slice first.
        layout = slice_long_series(df, series)
        slices = series.split_by(SLICE)
        if layout.is_sliced:
            df = _get_last_n_rows(layout.spread(layout.rows, slices), slices, n).drop(
                SLICE
            )
    return _get_last_n_rows(df, series, n)


def _get_last_n_rows(df: DataFrame, series: Series, n: int) -> DataFrame:
    desc_window = Window.partitionBy(*series.keys).orderBy(*map(desc, series.order))
    ranked = df.withColumn("_age", row_number().over(desc_window))
    return ranked.where(col("_age") <= n).drop("_age")


def deduplicate_by_version(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the highest version and dropping ``version_cols``."""
    version = Series(tuple(keys), tuple(version_cols)).position
    value_cols = (name for name in df.columns if name not in (*keys, *version_cols))
    return df.groupBy(*keys).agg(
        *(max_by(name, version).alias(name) for name in value_cols)
    )
