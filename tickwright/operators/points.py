"""Queries over stored points: time ranges, long and wide formats, downsampling and merging."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tickwright.functions import bands
from tickwright.functions.clock import (
    EPOCH,
    HOUR,
    MILLISECOND,
    bucket_end,
    bucket_start,
    from_epoch_micros,
)
from tickwright.functions.numeric import all_finite
from tickwright.sources.schemas import (
    MONITORED_FEATURES,
    POINT_INDICATORS,
    POINT_MEASURES,
    POINT_VALUES,
)

PRICE_MEASUREMENT = "crypto_price"
INDICATOR_MEASUREMENT = "crypto_indicators"

CHART_BUCKET = timedelta(minutes=5)

# Monitored features that have a different field name in the time-series store.
_STORE_FIELD_NAMES = {"volatility_5": "volatility", "momentum_5": "momentum"}


def newest_time(df: DataFrame) -> datetime:
    """Return the maximum ``ts``, used as "now" so that results do not depend on the wall clock."""
    max_micros = df.agg(unix_micros(F.max("ts"))).first()[0]
    return EPOCH if max_micros is None else from_epoch_micros(max_micros)


def is_recent(now: datetime, duration: timedelta) -> Column:
    """Check whether ``ts`` is in ``(now - duration, now]``; supports predicate pushdown."""
    return (col("ts") > now - duration) & (col("ts") <= now)


def filter_trailing_window(
    df: DataFrame, duration: timedelta = HOUR, now: datetime | None = None
) -> DataFrame:
    """Return the rows in ``(now - duration, now]``; ``now`` defaults to the maximum ``ts``."""
    return df.where(is_recent(now or newest_time(df), duration))


def select_series(
    points: DataFrame,
    fields: Sequence[str],
    time_range: timedelta | tuple[datetime, datetime] = HOUR,
    assets: Sequence[str] | None = None,
) -> DataFrame:
    """Return the matching points in long format, with one row per point and non-null field.

    ``time_range`` is a trailing duration, or a start (inclusive) and a stop (exclusive).
    """
    if isinstance(time_range, timedelta):
        points = filter_trailing_window(points, time_range)
    else:
        start, stop = time_range
        points = points.where((col("ts") >= start) & (col("ts") < stop))
    if assets is not None:
        points = points.where(col("crypto_id").isin(list(assets)))
    id_cols = ["seq", "ts", lit(PRICE_MEASUREMENT).alias("measurement"), "crypto_id"]
    value_cols = [col(field).cast("double").alias(field) for field in fields]
    return points.unpivot(id_cols, value_cols, "field", "value").where(
        col("value").isNotNull()
    )


def unpivot_fields(points: DataFrame) -> DataFrame:
    """Unpivot points to the store's export format: one row per non-null numeric field."""
    names = (*POINT_MEASURES, *POINT_INDICATORS, "prediction", "prediction_confidence")
    value_cols = [
        col(name).cast("double").alias(_STORE_FIELD_NAMES.get(name, name))
        for name in names
    ]
    is_indicator = col("field").isin(*_STORE_FIELD_NAMES.values())
    measurement = when(is_indicator, INDICATOR_MEASUREMENT).otherwise(PRICE_MEASUREMENT)
    unpivoted = points.unpivot(["seq", "ts", "crypto_id"], value_cols, "field", "value")
    return unpivoted.where(col("value").isNotNull()).withColumn(
        "measurement", measurement
    )


def pivot_fields(
    export: DataFrame, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Pivot the store's long-format export to one row per asset and timestamp (last write wins)."""

    def latest_value(feature: str) -> Column:
        is_field = col("field") == _STORE_FIELD_NAMES.get(feature, feature)
        return max_by("value", when(is_field, col("seq"))).alias(feature)

    return (
        export.where(col("measurement").isin(PRICE_MEASUREMENT, INDICATOR_MEASUREMENT))
        .groupBy(coalesce("crypto_id", lit("")).alias("crypto_id"), "ts")
        .agg(*map(latest_value, features))
        .withColumn("is_complete", all_finite(features))
    )


def downsample(
    points: DataFrame, fields: Sequence[str], interval: timedelta = CHART_BUCKET
) -> DataFrame:
    """Return the point count and each field's mean per asset and non-empty bucket.

    ``n_<field>`` counts the non-null values, so that ``merge_buckets`` can weight the means.
    """
    return points.groupBy(
        "crypto_id", bucket_end("ts", interval).alias("bucket_end")
    ).agg(
        count("*").alias("n_points"),
        *(avg(field).alias(field) for field in fields),
        *(count(field).alias(f"n_{field}") for field in fields),
    )


def merge_buckets(partial_buckets: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Merge partial ``downsample`` results into one row per asset and bucket."""

    def weighted_mean(field: str) -> Column:
        return try_divide(F.sum(col(field) * col(f"n_{field}")), F.sum(f"n_{field}"))

    return partial_buckets.groupBy("crypto_id", "bucket_end").agg(
        F.sum("n_points").alias("n_points"),
        *(weighted_mean(field).alias(field) for field in fields),
        *(F.sum(f"n_{field}").alias(f"n_{field}") for field in fields),
    )


def last_non_null(field: str, order_by: Column) -> Column:
    """Return an aggregate for the last non-null value of ``field``, ordered by ``order_by``."""
    return max_by(field, when(col(field).isNotNull(), order_by))


def get_latest_values(points: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each field's latest non-null value and ``<field>_ts`` per asset, by event time."""
    aggregates = []
    for field in fields:
        value_ts = when(col(field).isNotNull(), col("ts"))
        aggregates.append(last_non_null(field, struct("ts", "seq")).alias(field))
        aggregates.append(F.max(value_ts).alias(f"{field}_ts"))
    return points.groupBy("crypto_id").agg(*aggregates)


def with_color_bands(points: DataFrame) -> DataFrame:
    """Add the dashboard color bands for each point's RSI and latency."""
    return points.withColumns(
        {
            "rsi_signal_band": bands.RSI_SIGNAL.of(col("rsi")),
            "rsi_gauge_band": bands.RSI_GAUGE.of(col("rsi")),
            "latency_band": bands.LATENCY_SECONDS.of(col("latency_seconds")),
        }
    )


def to_point_versions(writes: DataFrame) -> DataFrame:
    """Convert writes to point versions, keyed by asset and millisecond timestamp."""
    key_cols = ["crypto_id", bucket_start("ts", MILLISECOND).alias("ts")]
    return writes.select(*key_cols, col("seq").alias("last_seq"), *POINT_VALUES)


def merge_point_versions(versions: DataFrame) -> DataFrame:
    """Merge each point's versions into one row, keeping the latest non-null value per field."""
    return versions.groupBy("crypto_id", "ts").agg(
        F.max("last_seq").alias("last_seq"),
        *(last_non_null(field, col("last_seq")).alias(field) for field in POINT_VALUES),
    )
