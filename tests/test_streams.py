"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_column,
    run_duckdb_query,
    collect_records,
    rows_written,
    table,
)
from tickwright.plans import common_sql, streams_sql
from tickwright.sources.schemas import TABLES
from tickwright.sources.tables import read_table, stream_parquet, table_path
from tickwright.streaming.cleanup import TickCleanup
from tickwright.streaming.decoder import TickDecoder
from tickwright.streaming.features import PriceHistories
from tickwright.streaming.scoreboard import Scoreboard


def test_cleanup_accounts_for_every_valid_tick(spark, feed, odd_dir, tmp_path):
    job = TickCleanup(str(tmp_path / "job"))
    assert_same_rows(
        feed(job, "ticks", "seq"), run_duckdb_query(streams_sql.IN_ORDER_TICKS, odd_dir)
    )
    total_count = sum(
        sum(row.values()) for row in collect_records(job.counts.read(spark))
    )
    assert total_count == run_duckdb_query(common_sql.VALID_TICKS, odd_dir).num_rows


@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        (TickDecoder, "tick_messages", streams_sql.DECODED_TICKS),
        (PriceHistories, "ticks", streams_sql.PRICE_HISTORIES),
        (Scoreboard, "price_points", streams_sql.SCOREBOARD),
    ],
    ids=["decoder", "histories", "scoreboard"],
)
def test_state_persists_across_empty_micro_batch(
    spark, tiny_dir, tmp_path, job, name, sql
):
    arrow_table = pq.read_table(table_path(tiny_dir, name)).sort_by("seq")
    midpoint = arrow_table.num_rows // 2
    landing_dir = tmp_path / "landing"
    streaming_job = job(str(tmp_path / "job"))
    landing_dir.mkdir()
    for batch_index, batch in enumerate(
        (
            arrow_table.slice(0, midpoint),
            arrow_table.slice(0, 0),
            arrow_table.slice(midpoint),
        )
    ):
        pq.write_table(batch, landing_dir / f"{batch_index}.parquet")
        streaming_job.run(stream_parquet(spark, str(landing_dir), TABLES[name]))
    assert_same_rows(streaming_job.result(spark), run_duckdb_query(sql, tiny_dir))


def make_price_point(seq, asset, minutes, price=1.0):
    values = {"price": price, "model_variant": "champion", "prediction": 0}
    return {
        "seq": seq,
        "crypto_id": asset,
        "ts": timestamp_at(minutes=minutes),
        **values,
    }


def test_small_micro_batch_avoids_one_task_per_state_partition(spark, land, tmp_path):
    job = Scoreboard(str(tmp_path / "job"))
    batch_stats = []
    job.process = lambda batch_df, _: batch_stats.append(
        (batch_df.count(), batch_df.rdd.getNumPartitions())
    )
    land(job, "price_points", [make_price_point(n, "a", n) for n in range(5)])
    [(n_rows, n_partitions)] = batch_stats
    assert n_rows == 5 and n_partitions <= 2


def test_late_point_reevaluates_only_affected_predictions(spark, land, tmp_path):
    job = Scoreboard(str(tmp_path / "job"))
    land(
        job,
        "price_points",
        [make_price_point(n, f"a{n % 10}", 50 * (n // 10)) for n in range(300)],
    )
    late_points = [make_price_point(300, "a3", 170, price=2.0)]
    batch_df = table(spark, TABLES["price_points"], late_points)
    max_event_time = lit(timestamp_at(minutes=1450))
    affected_df = job.reopened(
        job.spans(batch_df.withColumn("reached", max_event_time)), 1
    )
    assert collect_column(affected_df, "seq") == [23]
    with rows_written(tmp_path / "job" / "verdicts") as file_row_counts:
        land(job, "price_points", late_points)
    [scoreboard_row] = collect_records(job.result(spark))
    assert (
        sum(file_row_counts),
        scoreboard_row["n_judged"],
        scoreboard_row["n_correct"],
    ) == (3, 281, 279)
