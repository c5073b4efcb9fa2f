"""Single-pass summary statistics for both drift samples, using two-level sketch aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    least,
    lit,
    percentile_approx,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from tickwright.drift.samples import Samples
from tickwright.functions.numeric import double_array_literal

# Pre-aggregate sketches into this many groups so that no single task has to merge them all.
_NUM_GROUPS = 128
# Quantiles emitted per group. Including the sketch's own error, the rank error is 0.0006.
_NUM_QUANTILES = 1000
_SKETCH_ACCURACY = 10_000
_DISTINCT_SKETCH_BITS = 15
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile(samples: Samples) -> DataFrame:
    """Compute summary statistics per sample and feature.

    Moments, minimum and maximum are exact; quartiles and distinct counts are approximate.
    """
    n = col("n")
    n_rows = col("n_rows")
    mean = col("mean_value")
    partial_stats = (
        samples.stacked()
        .withColumn("group", spark_partition_id() % _NUM_GROUPS)
        .groupBy("side", "group")
        .agg(
            count("*").alias("n"),
            array(*map(_summarize_feature, samples.features)).alias("features"),
        )
        .select("side", n, inline_outer("features"))
    )
    weighted_quantiles = transform(
        "quantiles", lambda value: struct(value.alias("value"), n)
    )
    merged = partial_stats.groupBy("side", "feature").agg(
        F.sum(n).alias("n_rows"),
        F.min("least").alias("min_value"),
        F.max("greatest").alias("max_value"),
        (F.sum(n * col("mean")) / F.sum(n)).alias("mean_value"),
        collect_list(struct(n, "mean", "variance")).alias("moments"),
        sort_array(flatten(collect_list(weighted_quantiles))).alias("quantiles"),
        hll_sketch_estimate(hll_union_agg("distinct")).alias("n_distinct"),
    )
    # Clamp the mean to [min, max] so that it stays exact for a constant feature.
    merged = merged.withColumn(
        "mean_value", least(greatest(mean, "min_value"), "max_value")
    )
    sum_of_squares = aggregate(
        "moments",
        lit(0.0),
        lambda acc, m: acc + m.n * (m.variance + (m.mean - mean) ** 2),
    )
    return merged.select(
        "side",
        "feature",
        n_rows,
        "min_value",
        "max_value",
        mean,
        sqrt(sum_of_squares / n_rows).alias("std_value"),
        *(
            _weighted_quantile(n_rows * _NUM_QUANTILES * q).alias(name)
            for name, q in _QUARTILES.items()
        ),
        "n_distinct",
    )


def _summarize_feature(feature: str) -> Column:
    midpoints = double_array_literal(
        (i + 0.5) / _NUM_QUANTILES for i in range(_NUM_QUANTILES)
    )
    return struct(
        lit(feature).alias("feature"),
        F.min(feature).alias("least"),
        F.max(feature).alias("greatest"),
        avg(feature).alias("mean"),
        var_pop(feature).alias("variance"),
        percentile_approx(feature, midpoints, _SKETCH_ACCURACY).alias("quantiles"),
        hll_sketch_agg(xxhash64(feature), _DISTINCT_SKETCH_BITS).alias("distinct"),
    )


def _weighted_quantile(target_weight: Column) -> Column:
    """Return the first sorted quantile whose cumulative weight reaches ``target_weight``."""

    def accumulate(acc: Column, quantile: Column) -> Column:
        updated = quantile.withField("n", acc.n + quantile.n)
        return when(acc.n < target_weight, updated).otherwise(acc)

    initial = struct(lit(0.0).alias("value"), lit(0).cast("bigint").alias("n"))
    return aggregate("quantiles", initial, accumulate).value
