"""Tests for raw JSON and timestamp strings. All payloads, including malformed ones, are synthetic."""

import json
from datetime import UTC, datetime

from pyspark.sql.functions import col

from tests.support import (
    START_TIME,
    timestamp_at,
    collect_column,
    collect_records,
    table,
)
from tickwright.functions.clock import format_iso_timestamp, parse_iso_timestamp


def responses(spark, schema, response_rows):
    return table(
        spark,
        schema,
        [(i, "A", START_TIME, *response) for i, response in enumerate(response_rows)],
    )


def values(rows, *columns):
    return [tuple(row[column] for column in columns) for row in rows]


def test_parses_only_valid_timestamps_with_timezone(spark):
    noon = datetime(2025, 3, 9, 12, tzinfo=UTC)
    expected = {
        "2025-03-09T12:00:00Z": noon,
        "2025-03-09T14:30:00.25+02:30": noon.replace(microsecond=250_000),
        "2025-03-09T07:00:00.000001999-0500": noon.replace(microsecond=1),
        "2025-03-09T13:00:00+01": noon,
        **dict.fromkeys(
            ["2025-03-09T12:00:00", "2025-03-09", "2025-02-30T12:00:00Z", "now", ""]
        ),
        **dict.fromkeys(["2025-03-09T12:00:00Z\n", " 2025-03-09T12:00:00Z", None]),
    }
    df = table(spark, "id int, text string", enumerate(expected))
    parsed_df = df.withColumn("ts", parse_iso_timestamp(col("text")))
    assert collect_column(parsed_df, "ts", "id") == list(expected.values())


def test_formatted_timestamps_match_python_isoformat(spark):
    timestamps = [
        timestamp_at(),
        timestamp_at(microseconds=1),
        timestamp_at(milliseconds=250),
        timestamp_at(days=8, hours=2, minutes=30),
    ]
    df = table(spark, "ts timestamp", zip(timestamps))
    formatted_df = df.withColumn("text", format_iso_timestamp(col("ts")))
    assert collect_column(formatted_df, "text", "ts") == [
        ts.isoformat() for ts in timestamps
    ]
