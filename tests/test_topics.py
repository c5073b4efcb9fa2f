"""Tests for Kafka records in batch DataFrames and for messages that cannot be decoded."""

import pytest

from tests.support import START_TIME, timestamp_at, collect_column, table
from tickwright.sources.schemas import TICK_MESSAGES
from tickwright.streaming.decoder import TickDecoder

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>"
)


def test_quarantine_distinguishes_parser_limit_errors_from_malformed_json(
    spark, tmp_path
):
    # Both payloads are deliberately unparseable: one is truncated, the other is nested too deeply.
    payloads = [
        '{"price_usd": 1',
        '{"price_usd": 1, "extra": ' + "[" * 1200 + "]" * 1200 + "}",
    ]
    messages_df = table(
        spark,
        TICK_MESSAGES,
        [(n, START_TIME, "a", payload) for n, payload in enumerate(payloads)],
    )
    decoder = TickDecoder(str(tmp_path))
    decoder.process(decoder.prepare(messages_df), 0)
    reasons = collect_column(decoder.quarantine.read(spark), "reason", "seq")
    assert reasons == ["malformed", "beyond_parser_limits"]
