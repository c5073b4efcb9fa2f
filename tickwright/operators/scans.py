"""Prefix scans that compute each slice's initial state from the preceding rows of its series.

A resumable computation reads its initial state from ``earlier_*`` columns. Here they come from an
associative scan over the preceding slices; a refresh populates them from a stored row instead.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, lag, lit, row_number, struct, when

from tickwright.operators.slicing import (
    FIRST_SLICE,
    TARGET_SLICE,
    SLICE,
    SliceLayout,
    Series,
    broadcast_if_small,
)

PartialAggregate = Mapping[str, Column]
CombineFn = Callable[[PartialAggregate, PartialAggregate], PartialAggregate]


def initial_value_column(name: str) -> str:
    """Return the name of the column holding the value of ``name`` before the first input row."""
    return f"earlier_{name}"


def earlier(df: DataFrame, name: str) -> Column:
    """Return the initial value of ``name``, or null if ``df`` holds the series from its start."""
    return (
        col(initial_value_column(name))
        if initial_value_column(name) in df.columns
        else lit(None)
    )


def join_slice_values(
    df: DataFrame, slices: Series, slice_values: DataFrame, n_cuts: int
) -> DataFrame:
    """Set the non-key columns of ``slice_values`` (one row per series and ``SLICE``) on ``df``.

    The last key of ``slices`` identifies a row's slice. Unmatched rows keep their existing values.
    """
    *keys, slice_key = slices.keys
    value_cols = [name for name in slice_values.columns if name not in (*keys, SLICE)]
    lookup = slice_values.select(struct(*keys, SLICE), struct(*value_cols)).toDF(
        "_slice_id", "_values"
    )
    join_condition = struct(*keys, col(slice_key).alias(SLICE)) == col("_slice_id")
    joined = df.join(broadcast_if_small(lookup, n_cuts), join_condition, "left")
    existing_cols = df.columns

    def resolve_value(name: str) -> Column:
        matched_value = when(col("_values").isNotNull(), col("_values")[name])
        return (
            matched_value.otherwise(col(name))
            if name in existing_cols
            else matched_value
        )

    return joined.withColumns({name: resolve_value(name) for name in value_cols}).drop(
        *lookup.columns
    )


@dataclass(frozen=True)
class Stretches:
    """The ``rows`` of the sliced series, split into segments where each slice's lookback begins.

    The segments preceding a slice's own therefore cover exactly the history outside its input.
    """

    rows: DataFrame
    series: Series
    n_cuts: int

    @classmethod
    def of(cls, layout: SliceLayout, series: Series) -> "Stretches":
        """Build the segments of a sliced layout."""
        segmented = layout.cut_rows.withColumn(SLICE, array_max(TARGET_SLICE))
        # The initial state of the series itself applies only to its first segment.
        is_first_segment = col(SLICE) == col(FIRST_SLICE)
        state_cols = (
            name
            for name in segmented.columns
            if name.startswith(initial_value_column(""))
        )
        segmented = segmented.withColumns(
            {name: when(is_first_segment, col(name)) for name in state_cols}
        )
        return cls(segmented, series.split_by(SLICE), layout.n_cuts)

    def resumed(self, initial_states: DataFrame) -> DataFrame:
        """Join the initial states from a previous ``scan`` onto the rows."""
        return join_slice_values(self.rows, self.series, initial_states, self.n_cuts)

    def beside(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join the results of two scans into one DataFrame."""
        return join_slice_values(left, self.series, right, self.n_cuts)

    def scan(
        self, df: DataFrame, aggregates: PartialAggregate, combine: CombineFn
    ) -> DataFrame:
        """Compute the ``earlier_*`` initial state of each slice that has preceding segments.

        ``aggregates`` summarize one segment of ``df``. ``combine`` merges two adjacent partial
        aggregates, the first of which may be all null. Each step doubles the number of segments a
        row covers (Hillis and Steele, 1986), in a table whose size is bounded by the number of cuts.
        """
        *keys, _ = self.series.keys
        slice_window = Series(tuple(keys), (SLICE,)).window
        current = {name: col(name) for name in aggregates}
        preceding = {name: col(initial_value_column(name)) for name in aggregates}

        def with_lagged_state(states: DataFrame, offset: int) -> DataFrame:
            return states.withColumns(
                {
                    initial_value_column(n): lag(n, offset).over(slice_window)
                    for n in current
                }
            )

        agg_cols = (value.alias(name) for name, value in aggregates.items())
        partials = df.groupBy(*self.series.keys).agg(*agg_cols)
        for step in range(self.n_cuts.bit_length()):
            partials = with_lagged_state(partials, 1 << step).withColumns(
                dict(combine(preceding, current))
            )
        shifted = with_lagged_state(partials, 1).withColumn(
            "_number", row_number().over(slice_window)
        )
        initial_states = shifted.where("_number > 1").drop("_number", *aggregates)
        return df.sparkSession.createDataFrame(
            initial_states.toArrow(), initial_states.schema
        )
