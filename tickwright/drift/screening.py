"""Single-pass approximation of the Kolmogorov-Smirnov statistic for screening many features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    percentile_approx,
    spark_partition_id,
    when,
)

from tickwright.drift.distances import compare_counts
from tickwright.drift.samples import BASELINE, CURRENT, Samples
from tickwright.functions.numeric import double_array_literal
from tickwright.sources.storage import materialize

_NUM_QUANTILES = 250
_SKETCH_ACCURACY = 1000
# Aggregate sketches into this many groups so that no single task has to merge them all.
_NUM_GROUPS = 128
# Differences beyond this many decimal places are floating-point noise, not drift.
_DECIMALS = 9


def approximate_ks_statistics(samples: Samples) -> DataFrame:
    """Return the exact sample sizes and the KS ``statistic``, accurate to 0.01, for each feature.

    Each group of rows is summarized by evenly spaced, equally weighted quantiles. This shifts each
    sample's CDF by at most half a quantile step plus the sketch error (0.003 in total) and produces
    a table of bounded size that is then compared exactly.
    """
    midpoints = double_array_literal(
        (i + 0.5) / _NUM_QUANTILES for i in range(_NUM_QUANTILES)
    )

    def approximate_quantiles(feature: str) -> Column:
        return percentile_approx(feature, midpoints, _SKETCH_ACCURACY).alias(feature)

    def sum_weights(side: str) -> Column:
        return F.sum(when(col("side") == side, col("n_rows")).otherwise(0))

    quantiles = (
        samples.stacked()
        .withColumn("group", spark_partition_id() % _NUM_GROUPS)
        .groupBy("side", "group")
        .agg(count("*").alias("n_rows"), *map(approximate_quantiles, samples.features))
        .unpivot(["side", "n_rows"], list(samples.features), "feature", "quantiles")
        .withColumn("quantile", explode("quantiles"))
    )
    counts = quantiles.groupBy(
        "feature", F.round("quantile", _DECIMALS).alias("value")
    ).agg(
        sum_weights(BASELINE).alias("baseline_at"),
        sum_weights(CURRENT).alias("current_at"),
    )
    # Each quantile is weighted by its group's full row count so that the weights remain integers.
    sizes = (
        (col(name) / _NUM_QUANTILES).cast("bigint").alias(name)
        for name in ("n_baseline", "n_current")
    )
    metrics = compare_counts(materialize(counts, "drift-quantiles"))
    return metrics.select("feature", *sizes, col("ks").alias("statistic"))
