"""Tests for keyed state and state tables: micro-batch updates, bounded backlogs and redelivery."""

import json
import random

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_column,
    run_duckdb_query,
    collect_records,
    table,
)
from tickwright.plans import live_sql
from tickwright.sources import backlog, storage
from tickwright.sources.schemas import TICK_MESSAGES, TICKS
from tickwright.sources.tables import read_table
from tickwright.streaming.features import LiveFeatures, PriceHistories


class FakeGroupState:
    """Test double for the Spark ``GroupState`` of a single asset."""

    getOption = None

    def update(self, value):
        self.getOption = value


def make_tick_message(seq, asset="a", minutes=0):
    """Build a synthetic tick message whose price equals its sequence number."""
    return (
        seq,
        timestamp_at(minutes=minutes),
        asset,
        json.dumps({"crypto_id": asset, "price_usd": seq}),
    )


def test_micro_batch_updates_state_only_for_its_keys(spark, land, tmp_path):
    job = PriceHistories(str(tmp_path / "job"))
    ticks = [
        {"seq": n, "crypto_id": f"a{n % 2000}", "price_usd": n + 1.0}
        for n in range(4040)
    ]
    land(job, "ticks", ticks[:4000])
    land(PriceHistories(job.destination), "ticks", ticks[4000:])
    progress_df = job.progress(spark).select(
        "batch_id", "n_state_rows", "n_state_rows_updated"
    )
    assert sorted(progress_df.collect()) == [(0, 2000, 2000), (1, 2000, 40)]
    assert collect_column(job.result(spark).where("seq = 4001"), "prices") == [
        [2, 2002, 4002]
    ]


def test_unordered_backlog_is_replayed_in_bounded_batches(spark, tiny_dir, tmp_path):
    ticks_df = read_table(spark, tiny_dir, "ticks")
    path = str(tmp_path / "shuffled")
    ticks_df.repartition(2).write.parquet(path)
    spark.conf.set(
        backlog.BATCH_BYTES_SETTING, storage.get_size_bytes(spark, path) * 2 // 3
    )
    try:
        job = LiveFeatures(str(tmp_path / "job"))
        job.run(backlog.replay(spark, path, TICKS, "seq"))
    finally:
        spark.conf.unset(backlog.BATCH_BYTES_SETTING)
    assert max(collect_column(job.progress(spark), "n_rows")) < ticks_df.count() * 2 / 3
    assert_same_rows(
        job.result(spark), run_duckdb_query(live_sql.ALL_FEATURES, tiny_dir)
    )


def test_interrupted_backlog_write_resumes_without_duplicates(
    spark, tmp_path, monkeypatch
):
    move_outcomes = iter([True, True, False])
    original_put_in_place = storage.put_in_place

    def fail_on_third_call(session, targets):
        assert next(move_outcomes), "stopped on purpose"
        original_put_in_place(session, targets)

    with monkeypatch.context() as patch, pytest.raises(
        AssertionError, match="on purpose"
    ):
        patch.setattr(storage, "put_in_place", fail_on_third_call)
        backlog.write_ordered_files(spark.range(100), str(tmp_path), "id", 4)
    backlog.write_ordered_files(spark.range(100), str(tmp_path), "id", 4)
    files = sorted(tmp_path.glob("part-*"), key=lambda file: file.stat().st_mtime_ns)
    assert [n for file in files for n in sorted(pd.read_parquet(file).id)] == list(
        range(100)
    )
