"""Exact distances between one baseline and many current samples, without replicating the baseline.

Merging the baseline with each sample would cost the baseline size times the number of samples.
Instead, all current values are ranked against the baseline in a single pass, which is sufficient
for the frequency tests.

The Wasserstein distance equals the area between the two quantile functions. A current value x
spanning baseline ranks k0 to k1 contributes A(k1) - A(k0), where A(k) is the signed area between x
and the baseline quantile function, from the ranks where that function equals x to rank k. A(k) is
derived from the sum of the k smallest baseline values, looked up in a second pass in rank order.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickwright.drift.distances import frequency_measures
from tickwright.drift.samples import Samples
from tickwright.operators.series import (
    WindowFrame,
    running_max,
    total,
    with_running_aggregates,
)
from tickwright.operators.slicing import RowCountEstimate, Series
from tickwright.sources.storage import materialize
from tickwright.sources.tables import create_small_dataframe


def compare_periods(samples: Samples, period_start: Column) -> DataFrame:
    """Compute ``distances.compare`` metrics for each current period against the full baseline."""
    counts = materialize(_count_values(samples, period_start), "drift-values")
    moments = _moments(counts)
    # Each per-feature series holds the values of both samples, so no other series is longer.
    sizes = [row.n_values for row in moments]
    row_estimate = RowCountEstimate(max(sizes, default=0), sum(sizes))
    ranked = materialize(
        _with_baseline_cumulative_stats(counts, moments, row_estimate), "drift-placed"
    )
    keys = ["period", "feature"]
    n_values = F.max("baseline_values") + count_if(col("baseline_at") == 0)
    frequency_metrics = (
        ranked.where("is_current")
        .groupBy(*keys, "n_baseline", "n_current", "baseline_std")
        .agg(*frequency_measures(), n_values.alias("n_values"))
    )
    wasserstein = (
        _compute_signed_areas(ranked, row_estimate)
        .groupBy(*keys)
        .agg(F.sum("area").alias("wasserstein"))
    )
    metrics = frequency_metrics.join(wasserstein, keys)
    return metrics.withColumn("period_start", timestamp_micros("period")).drop("period")


def _count_values(samples: Samples, period_start: Column) -> DataFrame:
    def unpivot_sample(df: DataFrame, is_current: bool, period: Column) -> DataFrame:
        id_cols = [lit(is_current).alias("is_current"), period.alias("period")]
        return df.unpivot(id_cols, list(samples.features), "feature", "value")

    current = unpivot_sample(samples.current, True, unix_micros(period_start))
    values = current.unionByName(unpivot_sample(samples.baseline, False, lit(0)))
    return values.groupBy(*values.columns).count()


def _moments(counts: DataFrame) -> list[Row]:
    """Collect the number of value-count rows and the baseline size and mean for each feature."""
    weight = when(~col("is_current"), col("count"))
    feature_stats = counts.groupBy("feature").agg(
        count("*").alias("n_values"),
        F.sum(weight).alias("n_baseline"),
        (F.sum(weight * col("value")) / F.sum(weight)).alias("baseline_mean"),
    )
    return feature_stats.where("n_baseline > 0").collect()


def _with_baseline_cumulative_stats(
    counts: DataFrame, moments: list[Row], row_estimate: RowCountEstimate
) -> DataFrame:
    """Add the count and sum of smaller baseline values to each distinct value of either sample.

    Values are centred on the baseline mean to preserve precision when the sums are subtracted.
    """
    current = with_running_aggregates(
        counts.where("is_current"),
        Series(("period", "feature"), ("value",)),
        {
            "current_below": total("count", WindowFrame.BEFORE),
            "n_current": total("count", WindowFrame.WHOLE),
        },
    )
    current = materialize(current, "drift-current")
    combined = current.unionByName(
        counts.where("NOT is_current"), allowMissingColumns=True
    )
    schema = "feature string, n_baseline bigint, baseline_mean double"
    means = create_small_dataframe(
        counts.sparkSession, schema, *(row.asDict() for row in moments)
    )
    offset = col("value") - col("baseline_mean")
    combined = combined.join(broadcast(means), "feature").withColumn("offset", offset)

    is_baseline = ~col("is_current")
    weight = when(is_baseline, col("count"))
    aggregates = {
        "baseline_through": total(weight),
        "sum_through": total(weight * col("offset")),
        "nearest": running_max(when(is_baseline, struct("value", "count"))),
        "baseline_values": total(is_baseline.cast("bigint"), WindowFrame.WHOLE),
        "squares": total(weight * col("offset") ** 2, WindowFrame.WHOLE),
    }
    series_by_value = Series(("feature",), ("value", "is_current", "period"))
    baseline_at = when(col("nearest.value") == col("value"), col("nearest.count"))
    return (
        with_running_aggregates(combined, series_by_value, aggregates, row_estimate)
        .withColumn("baseline_std", sqrt(col("squares") / col("n_baseline")))
        .withColumn("baseline_at", baseline_at.otherwise(0))
        .withColumn("baseline_below", col("baseline_through") - col("baseline_at"))
        .withColumn(
            "sum_below", col("sum_through") - col("baseline_at") * col("offset")
        )
        .withColumnRenamed("count", "current_at")
        .drop("nearest", "sum_through", "baseline_mean", "squares")
    )


def _compute_signed_areas(
    ranked: DataFrame, row_estimate: RowCountEstimate
) -> DataFrame:
    """Return two rows per current value, -A(k0) and A(k1), normalized by the baseline size."""
    is_current = col("is_current")
    rank = col("rank")
    sign = col("sign")
    cumulative_count = col("current_below") + when(
        sign > 0, col("current_at")
    ).otherwise(0)
    current_rank = (
        cumulative_count.cast("double") * col("n_baseline") / col("n_current")
    )
    signs = when(is_current, lit([-1, 1])).otherwise(lit([0]))
    endpoints = (
        ranked.withColumn("sign", explode(signs))
        .withColumn(
            "rank", when(is_current, current_rank).otherwise(col("baseline_below"))
        )
        .withColumn("own", struct("baseline_below", "sum_below", "offset"))
    )

    def sum_up_to_rank(step: Column) -> Column:
        return step["sum_below"] + (rank - step["baseline_below"]) * step["offset"]

    series_by_rank = Series(("feature",), ("rank", "is_current", "period", "sign"))
    area = sum_up_to_rank(col("at_rank")) - sum_up_to_rank(col("own"))
    area_sign = when(rank > col("baseline_through"), 1).when(
        rank < col("baseline_below"), -1
    )
    aggregates = {"at_rank": running_max(when(~is_current, col("own")))}
    return (
        with_running_aggregates(
            endpoints,
            series_by_rank,
            aggregates,
            RowCountEstimate(*(2 * n for n in row_estimate)),
        )
        .where(is_current)
        .withColumn("area", sign * area_sign.otherwise(0) * area / col("n_baseline"))
    )
