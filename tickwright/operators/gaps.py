"""Gap detection for each ticker's hourly history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickwright.functions.clock import EPOCH, HOUR, bucket_start, to_micros
from tickwright.operators.candles import latest_loaded_candles
from tickwright.operators.points import newest_time
from tickwright.operators.series import (
    WindowFrame,
    running_max,
    with_running_aggregates,
)
from tickwright.operators.slicing import Series
from tickwright.sources.storage import materialize


def candle_gaps(loads: DataFrame) -> DataFrame:
    """Return one row per ticker and run of hours with no usable candle (non-null, non-zero close).

    Gaps are detected from a ticker's first usable candle, which excludes pre-listing zeros, through
    the latest hour in the whole table; ``is_open`` flags a gap that includes that hour.
    ``n_unusable`` counts the hours in the gap that have only unusable candles. The closes on either
    side show the price move that indicators would treat as a one-hour change.
    """
    hour, previous = col("hour"), col("previous")
    usable_ts = when(col("close") != 0, col("ts"))
    epoch_hour = (unix_micros(bucket_start("ts", HOUR)) / to_micros(HOUR)).cast(
        "bigint"
    )
    hourly_closes = (
        latest_loaded_candles(loads.select("load_id", "symbol", "ts", "close"))
        .groupBy("symbol", epoch_hour.alias("hour"))
        .agg(
            min_by("close", usable_ts).alias("first"),
            max_by("close", usable_ts).alias("last"),
        )
    )
    hourly_closes = materialize(hourly_closes, "candle-hours")
    # A sentinel row one hour past the table's latest hour closes each ticker's trailing gap.
    sentinel_hour = (newest_time(loads) - EPOCH) // HOUR + 1
    sentinels = hourly_closes.select(
        "symbol", lit(sentinel_hour).alias("hour")
    ).distinct()
    is_usable = col("last").isNotNull()
    ends_gap = col("last").isNotNull() | (hour == sentinel_hour)
    with_previous = with_running_aggregates(
        hourly_closes.unionByName(sentinels, allowMissingColumns=True),
        Series(("symbol",), ("hour",)),
        {
            "previous": running_max(
                when(is_usable, struct("hour", "last")), WindowFrame.BEFORE
            )
        },
    )
    return (
        with_previous.where(
            previous.isNotNull() & (~ends_gap | (hour > previous.hour + 1))
        )
        .withColumn(
            "gap_start", timestamp_micros((previous.hour + 1) * to_micros(HOUR))
        )
        .groupBy("symbol", "gap_start")
        .agg(
            F.max(hour - previous.hour - 1).alias("n_hours"),
            count_if(~ends_gap).alias("n_unusable"),
            (F.max(hour) == sentinel_hour).alias("is_open"),
            F.max(previous.last).alias("close_before"),
            F.max("first").alias("close_after"),
        )
    )
