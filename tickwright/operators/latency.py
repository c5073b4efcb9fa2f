"""Latency metrics computed from the processing time of each stored point."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from tickwright.functions.clock import HOUR, bucket_end, bucket_start, to_micros

# Upper bounds of the histogram's buckets, in seconds.
HISTOGRAM_BOUNDS = (0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0)

AVERAGING_WINDOW = timedelta(minutes=5)
SCRAPE_INTERVAL = timedelta(seconds=15)


def compute_latency_histogram(
    points: DataFrame, bounds: Sequence[float] = HISTOGRAM_BOUNDS
) -> DataFrame:
    """Return a cumulative latency histogram with inclusive bounds and a final ``+Inf`` bucket."""
    latency = col("latency_seconds")

    def build_bucket(bound: float) -> Column:
        label = "+Inf" if bound == math.inf else str(float(bound))
        count = count_if(latency <= bound)
        return struct(lit(label).alias("upper_bound"), count.alias("n_at_most"))

    return points.agg(
        array(*map(build_bucket, (*bounds, math.inf))).alias("buckets"),
        F.count(latency).alias("n_total"),
        coalesce(F.sum(latency), lit(0.0)).alias("sum_seconds"),
    ).select(inline("buckets"), "n_total", "sum_seconds")


def compute_moving_average(
    points: DataFrame,
    duration: timedelta = AVERAGING_WINDOW,
    step: timedelta = SCRAPE_INTERVAL,
) -> DataFrame:
    """Return the mean latency over windows of ``duration`` that slide by ``step``.

    Points are pre-aggregated per step, so only those totals are exploded into overlapping windows.
    """
    if duration % step:
        raise ValueError(
            f"The window of {duration} must be a whole number of steps of {step}"
        )
    step_totals = (
        _drop_null_latencies(points)
        .groupBy(unix_micros(bucket_end("ts", step)).alias("step_end"))
        .agg(F.count("*").alias("messages"), F.sum("latency_seconds").alias("seconds"))
    )
    first_end = col("step_end")
    window_ends = sequence(
        first_end, first_end + to_micros(duration - step), lit(to_micros(step))
    )
    return (
        step_totals.withColumn("end", explode(window_ends))
        .groupBy(timestamp_micros("end").alias("window_end"))
        .agg(
            F.sum("messages").alias("n_messages"),
            (F.sum("seconds") / F.sum("messages")).alias("mean_latency"),
        )
    )


def compute_hourly_percentiles(
    points: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate hourly latency percentiles using mergeable sketches (rank error of 1 in 10,000)."""
    estimates = percentile_approx(
        "latency_seconds", [p / 100 for p in percentiles], 10_000
    )
    percentile_cols = (
        col("estimates")[i].alias(f"p{p}") for i, p in enumerate(percentiles)
    )
    return (
        _drop_null_latencies(points)
        .groupBy(bucket_start("ts", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("n_messages"), estimates.alias("estimates"))
        .select("hour_start", "n_messages", *percentile_cols)
    )


def _drop_null_latencies(points: DataFrame) -> DataFrame:
    return points.where(col("latency_seconds").isNotNull())
