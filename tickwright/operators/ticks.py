"""Tick validation and message counts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from tickwright.functions.clock import bucket_end, parse_iso_timestamp
from tickwright.operators.series import total, with_running_aggregates
from tickwright.operators.slicing import Series
from tickwright.sources.storage import materialize

VALID = "valid"


def with_validation_status(ticks: DataFrame) -> DataFrame:
    """Normalize all ticks and add a ``verdict`` column with ``VALID`` or the rejection reason."""
    price = col("price_usd")
    status = (
        when(coalesce("crypto_id", lit("")) == "", "missing_id")
        .when(price.isNull(), "missing_price")
        .when(price == 0, "zero_price")
        .otherwise(VALID)
    )
    return _normalize_ticks(ticks.withColumn("verdict", status))


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks with a non-empty asset ID and a non-zero price.

    The result has ``price``, ``ts`` (null if unparseable) and missing market fields filled with 0.
    """
    return _normalize_ticks(
        ticks.where((col("crypto_id") != "") & (col("price_usd") != 0))
    )


def _normalize_ticks(ticks: DataFrame) -> DataFrame:
    return (
        ticks.withColumnsRenamed(
            {"price_usd": "price", "change_24h_percent": "change_24h"}
        )
        .withColumn("ts", parse_iso_timestamp(col("fetch_timestamp")))
        .fillna(0.0, ["market_cap", "volume_24h", "change_24h"])
    )


def compute_cumulative_counts(
    ticks: DataFrame, interval: timedelta = timedelta(seconds=15)
) -> DataFrame:
    """Count valid ticks per asset and non-empty time bucket, with a running total per asset."""
    bucket_counts = (
        ticks.groupBy("crypto_id", bucket_end("ts", interval).alias("bucket_end"))
        .agg(count("ts").alias("n_messages"))
        .where(col("n_messages") > 0)
    )
    # Materialize because running totals rescan their input and timestamp parsing dominates the cost.
    bucket_counts = materialize(bucket_counts, "message-buckets")
    series = Series(("crypto_id",), ("bucket_end",))
    return with_running_aggregates(
        bucket_counts, series, {"messages_total": total("n_messages")}
    )
