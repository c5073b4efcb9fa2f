"""Split long series into slices to mitigate key skew in window operations.

A small sample first checks whether any series is much longer than the target slice size. Usually
none is, and callers use plain windows. Otherwise, slice boundaries (cuts) come from a second sample.
Slice size grows with the data, so the boundary count scales with shuffle partitions, not row count.
Sampling only affects the boundaries: every row is processed, and results do not depend on it.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    get,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

MIN_SLICE_ROWS_SETTING = "spark.tickwright.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000

SLICE = "_slice"
FIRST_SLICE = "_first_slice"
TARGET_SLICE = "_needed_by"

_MIN_ROWS_PER_TASK = 5_000
# Slices are hash-partitioned, so each task needs several to balance the load.
_SLICES_PER_PARTITION = 16
_MAX_SLICES = 20_000
_MAX_BROADCAST_CUTS = 100_000
# Enough samples to size slices within about 7% and limit overlap to an eighth of their rows.
_SAMPLES_PER_SLICE = 200
_SLICE_TO_OVERLAP_RATIO = 8
_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class Series:
    """Partition keys and sort order that divide a table into ordered series.

    Key comparison is null-safe. The ``order`` columns are non-null and jointly unique within a
    series. If no series is sliced, ``placed`` may repartition the rows by a subset of the keys.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    placed: Callable[[DataFrame], DataFrame] | None = None

    @property
    def window(self) -> WindowSpec:
        """The window over one series, oldest row first."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def position(self) -> Column:
        """A row's sort key within its series, as a single comparable column."""
        return struct(*self.order) if len(self.order) > 1 else col(self.order[0])

    def split_by(self, column: str) -> "Series":
        """Return a series definition with ``column`` as an additional partition key."""
        return Series((*self.keys, column), self.order)


class RowCountEstimate(NamedTuple):
    """Estimated row counts of the longest series and of the whole table."""

    longest: float
    total: float


@dataclass(frozen=True)
class SliceLayout:
    """A DataFrame prepared for window operations, with a task count based on its size.

    If ``is_sliced``, rows have three extra columns: ``FIRST_SLICE`` of their series (null if it is
    unsliced), their own ``SLICE``, and ``TARGET_SLICE``, all slices that need them, including their own.
    """

    rows: DataFrame
    tasks: int
    n_cuts: int = 0

    @property
    def is_sliced(self) -> bool:
        """Whether any series was sliced."""
        return self.n_cuts > 0

    @property
    def cut_rows(self) -> DataFrame:
        """The rows that belong to sliced series."""
        return self.rows.where(col(FIRST_SLICE).isNotNull())

    def spread(self, rows: DataFrame, series: Series) -> DataFrame:
        """Repartition ``rows`` for window operations over ``series``.

        By default, Spark would reuse an earlier shuffle on the unsliced key, and would size tasks
        by their narrow input rather than by the cost of the window functions.
        """
        rows = rows.drop(FIRST_SLICE, TARGET_SLICE)
        return (
            series.placed(rows)
            if series.placed
            else rows.repartition(self.tasks, *series.keys)
        )


def slice_long_series(
    rows: DataFrame,
    series: Series,
    before: int = 0,
    after: int = 0,
    counted: Column | None = None,
    lengths: RowCountEstimate | None = None,
) -> SliceLayout:
    """Split any long series in ``rows`` into slices.

    Slices overlap by at least ``before`` preceding and ``after`` following rows that satisfy
    ``counted``. Pass ``lengths``, if known, to skip the scan that estimates row counts.
    """
    conf = rows.sparkSession.conf
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    sample_rate = min(1.0, _SAMPLES_PER_SLICE / min_slice_rows)
    max_series_rows, n_rows = lengths or _estimate_row_counts(rows, series, sample_rate)
    n_tasks = min(n_partitions, max(2, math.ceil(n_rows / _MIN_ROWS_PER_TASK)))
    slice_rows = max(
        min_slice_rows, n_rows / min(_SLICES_PER_PARTITION * n_partitions, _MAX_SLICES)
    )
    if max_series_rows < 2 * slice_rows:
        return SliceLayout(rows, n_tasks)

    candidates = rows if counted is None else rows.where(counted)
    # Safe to collect: there are at most about _MAX_SLICES boundaries, regardless of data size.
    cuts = _compute_slice_boundaries(
        candidates, series, slice_rows, before, after
    ).toArrow()
    if cuts.num_rows == 0:
        return SliceLayout(rows, n_tasks)
    return SliceLayout(
        _assign_slices(rows, series, cuts), n_tasks, len(pc.list_flatten(cuts["cuts"]))
    )


def broadcast_if_small(table: DataFrame, n_cuts: int) -> DataFrame:
    """Add a broadcast hint to a per-boundary or per-slice table if ``n_cuts`` is small enough."""
    return broadcast(table) if n_cuts <= _MAX_BROADCAST_CUTS else table


def _estimate_row_counts(
    rows: DataFrame, series: Series, sample_rate: float
) -> RowCountEstimate:
    sample_counts = (
        _sample_positions(rows, series, sample_rate).groupBy(*series.keys).count()
    )
    max_count, total_count = sample_counts.agg(F.max("count"), F.sum("count")).first()
    return RowCountEstimate(
        (max_count or 0) / sample_rate, (total_count or 0) / sample_rate
    )


def _sample_positions(rows: DataFrame, series: Series, sample_rate: float) -> DataFrame:
    """Sample positions deterministically; Spark pushes the filter below an upstream aggregation."""
    columns = (*series.keys, *series.order)
    row_hash = pmod(xxhash64(*columns), lit(_HASH_RANGE))
    return rows.select(*columns).where(row_hash < int(sample_rate * _HASH_RANGE))


def _compute_slice_boundaries(
    rows: DataFrame, series: Series, slice_rows: float, before: int, after: int
) -> DataFrame:
    """Return one row per long series with its sorted slice boundaries.

    Each boundary has three positions: ``at``, where a slice starts; ``lead_in``, where its lookback
    into the previous slice starts; and ``lead_out``, where the previous slice's lookahead ends.
    The sample is a subset of the table, so an offset of n sampled rows spans at least n table rows.
    """
    overlap = before + after
    sample_rate = min(
        1.0, max(_SAMPLES_PER_SLICE, _SLICE_TO_OVERLAP_RATIO * overlap) / slice_rows
    )
    stride = max(int(slice_rows * sample_rate), overlap + 1)
    position, window = series.position, series.window
    candidates = _sample_positions(rows, series, sample_rate).select(
        struct(*series.keys).alias("series"),
        (row_number().over(window) - 1).alias("passed"),
        position.alias("at"),
        lag(position, before).over(window).alias("lead_in"),
        lead(position, after - 1).over(window).alias("lead_out"),
    )
    is_boundary = (col("passed") > 0) & (col("passed") % stride == 0)
    return (
        candidates.where(is_boundary & col("lead_out").isNotNull())
        .groupBy("series")
        .agg(
            sort_array(collect_list(struct("at", "lead_in", "lead_out"))).alias("cuts")
        )
    )


def _assign_slices(rows: DataFrame, series: Series, cuts: pa.Table) -> DataFrame:
    """Assign each row to a slice by binary search over its series' boundaries.

    All boundaries share one constant array; each row is joined only to its series' index range.
    """
    spark = rows.sparkSession
    boundaries = pc.list_flatten(cuts["cuts"]).combine_chunks()

    def build_boundary_array(field: str) -> Column:
        values = pa.ListArray.from_arrays([0, len(boundaries)], boundaries.field(field))
        return spark.createDataFrame(pa.table({field: values})).scalar()

    counts = pc.list_value_length(cuts["cuts"])
    ends = pc.cumulative_sum(counts)
    index_ranges = {
        "_series": cuts["series"],
        "_start": pc.subtract(ends, counts),
        "_end": ends,
    }
    lookup = broadcast_if_small(
        spark.createDataFrame(pa.table(index_ranges)), len(boundaries)
    )
    rows = rows.join(lookup, struct(*series.keys) == col("_series"), "left")

    slice_id = col(SLICE)
    start = col("_start")
    end = col("_end")
    position = series.position

    def advance_index(index: Column, step: Column) -> Column:
        next_index = index + step
        can_advance = (next_index <= end) & (
            get("_beginnings", next_index - 1) <= position
        )
        return when(can_advance, next_index).otherwise(index)

    steps = lit(
        [1 << bit for bit in reversed(range(pc.max(counts).as_py().bit_length()))]
    )
    binary_search = when(
        end.isNotNull(), aggregate(steps, start, advance_index)
    ).otherwise(0)
    # Lambdas cannot contain subqueries, so pass the array through a column that Spark inlines.
    rows = rows.withColumn("_beginnings", build_boundary_array("at")).withColumn(
        SLICE, binary_search
    )
    rows = rows.drop("_beginnings")

    in_prev_overlap = (slice_id > start) & (
        position <= get(build_boundary_array("lead_out"), slice_id - 1)
    )
    in_next_overlap = (slice_id < end) & (
        position >= get(build_boundary_array("lead_in"), slice_id)
    )
    target_slices = sequence(
        when(in_prev_overlap, slice_id - 1).otherwise(slice_id),
        when(in_next_overlap, slice_id + 1).otherwise(slice_id),
    )
    return rows.withColumns({FIRST_SLICE: start, TARGET_SLICE: target_slices}).drop(
        *index_ranges
    )
