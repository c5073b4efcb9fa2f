"""Tests that sliced windows match unsliced per-series windows and split up the skewed key."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    last,
    lead,
    least,
    lit,
    row_number,
    spark_partition_id,
)

from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_column,
    collect_records,
    table,
)
from tickwright.operators import slicing
from tickwright.operators.series import (
    WindowFrame,
    running_max,
    deduplicate_by_version,
    lowest,
    get_last_n_rows,
    apply_window_transform,
    total,
    with_running_aggregates,
)
from tickwright.operators.slicing import SLICE, Series, slice_long_series

SERIES = Series(("key",), ("place",))


@pytest.fixture(scope="module")
def rows():
    """Generate three series (one with a null key) with large sort key gaps and a long run of nulls."""
    rng = random.Random(1)
    positions = itertools.accumulate(rng.choice([1, 1, 2, 10**12]) for _ in range(3000))
    return [
        (
            rng.choice(["busy"] * 12 + [None] * 7 + ["quiet"]),
            position - 10**14,
            (
                None
                if 900 < index < 1500 or rng.random() < 0.1
                else rng.randrange(-50, 50)
            ),
        )
        for index, position in enumerate(positions)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return table(spark, "key string, place bigint, value bigint", rows)


def neighbours(rows, series):
    window = series.window
    return rows.withColumns(
        {
            "earlier": lag("value", 7).over(window),
            "later": lead("value", 3).over(window),
            "recent": F.sum("value").over(window.rowsBetween(-7, 0)),
            "filled": last("value", ignorenulls=True).over(window),
            "warmed_up": least(row_number().over(window), lit(8)),
        }
    )


def test_short_series_are_not_sliced(frame):
    assert not slice_long_series(frame, SERIES).is_sliced


def test_skewed_key_is_split_into_small_slices(frame, short_slices):
    slice_sizes_df = slice_long_series(frame, SERIES).rows.groupBy("key", SLICE).count()
    assert max(collect_column(slice_sizes_df, "count")) < 100


def test_slices_are_redistributed_when_input_is_partitioned_by_key(frame, short_slices):
    result_df = apply_window_transform(
        frame.repartition(8, "key"), SERIES, neighbours, before=7, after=3
    )
    partition_ids_df = result_df.withColumn("task", spark_partition_id())
    assert (
        len(
            {
                row["task"]
                for row in collect_records(partition_ids_df)
                if row["key"] == "busy"
            }
        )
        > 1
    )


def test_many_slice_boundaries_are_not_embedded_in_plan_or_rows(
    spark, short_slices, monkeypatch, capsys
):
    monkeypatch.setattr(slicing, "_SLICES_PER_PARTITION", 10**6)
    rows = spark.range(400_000).select(
        lit("only").alias("key"), col("id").alias("place")
    )
    assert slice_long_series(rows, SERIES).n_cuts > 15_000
    running_count_df = with_running_aggregates(
        rows, SERIES, {"passed": total(lit(1), WindowFrame.BEFORE)}
    )
    assert running_count_df.where(col("passed") != col("place")).count() == 0
    running_count_df.explain()
    assert "_beginnings" not in capsys.readouterr().out


def test_sliced_windows_match_unsliced_windows(frame, short_slices):
    has_value = col("value").isNotNull()
    sliced_df = apply_window_transform(
        frame, SERIES, neighbours, before=7, after=3, counted=has_value
    )
    assert_same_rows(sliced_df, neighbours(frame, SERIES))


def test_sliced_running_aggregates_match_python_reference(frame, rows, short_slices):
    aggregates = {
        "through": total("value"),
        "before": total("value", WindowFrame.BEFORE),
        "whole": total("value", WindowFrame.WHOLE),
        "least": lowest("value"),
        "record": running_max("value", WindowFrame.BEFORE),
    }
    values_by_key = {key: [] for key, _, _ in rows}
    totals_by_key = {
        key: sum(value or 0 for row_key, _, value in rows if row_key == key)
        for key in values_by_key
    }
    for row in collect_records(
        with_running_aggregates(frame, SERIES, aggregates), "place"
    ):
        values = values_by_key[row["key"]]
        assert (row["before"], row["record"]) == (
            sum(values),
            max(values, default=None),
        )
        values.extend([] if row["value"] is None else [row["value"]])
        assert (row["through"], row["least"]) == (
            sum(values),
            min(values, default=None),
        )
        assert row["whole"] == totals_by_key[row["key"]]


@pytest.mark.parametrize("count", [3, 1100])
def test_returns_last_n_rows_per_key(frame, rows, short_slices, count):
    expected = [
        position
        for key in ("busy", None, "quiet")
        for position in [position for row_key, position, _ in rows if row_key == key][
            -count:
        ]
    ]
    assert collect_column(
        get_last_n_rows(frame, SERIES, count), "place", "place"
    ) == sorted(expected)


def test_deduplication_keeps_entire_latest_row_including_nulls(spark):
    schema = "key string, version int, a int, b int"
    versions_df = table(spark, schema, [("k", 1, 1, 1), ("k", 2, None, 2)])
    latest_df = deduplicate_by_version(versions_df, ["key"], ["version"])
    assert collect_records(latest_df) == [{"key": "k", "a": None, "b": 2}]
