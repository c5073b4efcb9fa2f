"""Ingestion queries that transform raw payloads and ticks into typed tables and candles."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.jobs import archives
from tickwright.jobs.training_tables import round_trip_csv
from tickwright.operators import candles
from tickwright.operators.gaps import candle_gaps
from tickwright.operators.ticks import filter_valid_ticks
from tickwright.sources import candle_responses
from tickwright.sources.quote_polls import flatten_polls, parse_polls
from tickwright.sources.storage import materialize, new_scratch_path
from tickwright.sources.tables import read_table


def quote_snapshot_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid poll into one tick per asset, for batch backfills that bypass the topic."""
    polls = read_table(spark, data_dir, "quote_polls").distinct()
    return flatten_polls(parse_polls(polls)).drop("fetched_at")


def ohlcv_payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten hourly responses into candles, keeping overlaps and duplicates."""
    return candle_responses.flatten_ohlcv(
        read_table(spark, data_dir, "ohlcv_responses")
    )


def ohlc_array_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten four-day responses into candles, keeping overlaps and duplicates."""
    return candle_responses.flatten_ohlc(read_table(spark, data_dir, "ohlc_responses"))


def fetch_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch outcomes per symbol to detect failing sources before training."""
    return candle_responses.outcome_report(
        read_table(spark, data_dir, "ohlcv_responses")
    )


def tick_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ticks as valid or rejected and return all of them with their validation results."""
    ticks = read_table(spark, data_dir, "ticks")
    return archives.sort_out_ticks(ticks, new_scratch_path(spark, "validated-ticks"))


def candle_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample valid ticks into hourly candles by event time."""
    ticks = filter_valid_ticks(read_table(spark, data_dir, "ticks"))
    return candles.tick_candles(ticks).select(*candles.TICK_CANDLE_COLUMNS)


def candle_rollup_four_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the hourly history into four-day candles for the sparse feature profile."""
    return candles.roll_up(
        candles.latest_loaded_candles(read_table(spark, data_dir, "hourly_candles"))
    )


def candle_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched candles into the history and return every row with its merge action."""
    history = archives.candle_history(spark, new_scratch_path(spark, "candle-history"))
    history.overwrite(
        candles.latest_loaded_candles(read_table(spark, data_dir, "hourly_candles"))
    )
    updates = archives.fresh_candles(read_table(spark, data_dir, "ohlcv_responses"))
    actions = materialize(
        candles.classify_merge_actions(history.read(), updates), "merge-actions"
    )
    history.upsert(updates)
    merged = history.read().join(actions, list(candles.CANDLE_KEY), "left")
    return merged.fillna({"merge_action": "kept"})


def candle_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's ranges of hours that have no usable candle and need refetching."""
    return candle_gaps(read_table(spark, data_dir, "hourly_candles"))


def tracked_trailing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 2,000 hourly candles per tracked asset, numbered in time order."""
    history = candles.latest_loaded_candles(
        read_table(spark, data_dir, "hourly_candles")
    )
    return candles.trailing_history(history, read_table(spark, data_dir, "assets"))


def training_table_csv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training table as per-asset CSV files and read it back."""
    training_rows = read_table(spark, data_dir, "training_rows")
    return round_trip_csv(training_rows, new_scratch_path(spark, "training-csv"))


def scored_point_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scored points and return the store's contents, one row per asset and millisecond."""
    store = archives.point_store(spark, new_scratch_path(spark, "point-store"))
    archives.upsert_points(store, read_table(spark, data_dir, "price_points"))
    return store.read()
