"""Building, merging and trimming candle histories."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, row_number, struct, when

from tickwright.functions.clock import HOUR, bucket_start
from tickwright.operators.hourly_features import TICKER_HOURS
from tickwright.operators.series import deduplicate_by_version, get_last_n_rows
from tickwright.sources.schemas import CANDLE_MEASURES

CANDLE_KEY = ("symbol", "ts")
TICK_CANDLE_COLUMNS = (
    "crypto_id",
    "ts",
    "open",
    "high",
    "low",
    "close",
    "volume_24h",
    "n_ticks",
)

# The maximum number of candles that the provider returns per request.
TRAILING_CANDLES = 2000


def latest_loaded_candles(loaded_df: DataFrame) -> DataFrame:
    """Deduplicate the landed history, keeping the latest load for each ticker and hour."""
    return deduplicate_by_version(loaded_df, CANDLE_KEY, ["load_id"])


def latest_fetched_candles(fetched_df: DataFrame) -> DataFrame:
    """Deduplicate flattened responses, keeping the latest record for each ticker and hour."""
    versions_df = fetched_df.select(
        *CANDLE_KEY, *CANDLE_MEASURES, "fetch_id", "item_index"
    )
    return deduplicate_by_version(versions_df, CANDLE_KEY, ["fetch_id", "item_index"])


def classify_merge_actions(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Label each source candle with its upsert action: inserted, updated or unchanged."""
    before_df = target_df.select(*CANDLE_KEY, struct(*CANDLE_MEASURES).alias("before"))
    action = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == struct(*CANDLE_MEASURES), "unchanged")
        .otherwise("updated")
    )
    joined_df = source_df.join(before_df, list(CANDLE_KEY), "left")
    return joined_df.select(*CANDLE_KEY, action.alias("merge_action"))


def tick_candles(ticks: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Aggregate valid ticks into candles per asset and time bucket, skipping null timestamps.

    Besides ``TICK_CANDLE_COLUMNS``, each candle keeps the timestamp and sequence number of its
    ``opening`` and ``closing`` ticks, so ``combine_tick_candles`` can merge late-arriving ticks.
    """
    sort_key = struct("ts", "seq")
    partial_candles = ticks.select(
        "crypto_id",
        bucket_start("ts", interval).alias("ts"),
        *(col("price").alias(name) for name in ("open", "high", "low", "close")),
        "volume_24h",
        col("ts").isNotNull().cast("bigint").alias("n_ticks"),
        sort_key.alias("opening"),
        sort_key.alias("closing"),
    )
    # Filter on the count rather than the timestamp to avoid parsing every timestamp twice.
    return combine_tick_candles(partial_candles).where(col("n_ticks") > 0)


def combine_tick_candles(partial_candles: DataFrame) -> DataFrame:
    """Merge partial candles into one candle per asset and time bucket."""
    return partial_candles.groupBy("crypto_id", "ts").agg(
        min_by("open", "opening").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "closing").alias("close"),
        max_by("volume_24h", "closing").alias("volume_24h"),
        F.sum("n_ticks").alias("n_ticks"),
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
    )


def roll_up(candles: DataFrame, interval: timedelta = timedelta(days=4)) -> DataFrame:
    """Resample candles to a longer interval, ignoring nulls in each measure independently."""

    def ts_if_not_null(measure: str) -> Column:
        return when(col(measure).isNotNull(), col("ts"))

    return candles.groupBy("symbol", bucket_start("ts", interval).alias("ts")).agg(
        min_by("open", ts_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", ts_if_not_null("close")).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("quote_volume").alias("quote_volume"),
        count("*").alias("n_candles"),
    )


def trailing_history(
    candles: DataFrame, assets: DataFrame, n_candles: int = TRAILING_CANDLES
) -> DataFrame:
    """Return the latest ``n_candles`` candles per tracked asset, numbered oldest first."""
    numbered_df = get_last_n_rows(candles, TICKER_HOURS, n_candles).withColumn(
        "row_no", row_number().over(TICKER_HOURS.window)
    )
    return numbered_df.join(assets, "symbol").select(
        "crypto_id", *CANDLE_KEY, "row_no", *CANDLE_MEASURES
    )
