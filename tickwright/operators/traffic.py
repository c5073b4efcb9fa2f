"""Traffic and prediction metrics, aggregated from the processor's stored points."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
)

from tickwright.functions.direction import DIRECTION_NAMES, VARIANTS
from tickwright.functions.numeric import ratio_or_zero
from tickwright.operators.live_features import buffer_size
from tickwright.operators.points import last_non_null


def compute_prediction_distribution(points: DataFrame) -> DataFrame:
    """Return each predicted label's count and share, per asset and overall (``total`` rows)."""
    asset_counts = (
        points.where(col("prediction_label").isNotNull())
        .groupBy("crypto_id", "prediction_label")
        .count()
    )
    grouping_keys = array(
        struct(lit("asset").alias("row_kind"), "crypto_id"),
        struct(lit("total").alias("row_kind"), lit("").alias("crypto_id")),
    )
    group_total = F.sum("n_predictions").over(
        Window.partitionBy("row_kind", "crypto_id")
    )
    return (
        asset_counts.select(inline(grouping_keys), "prediction_label", "count")
        .groupBy("row_kind", "crypto_id", "prediction_label")
        .agg(F.sum("count").alias("n_predictions"))
        .withColumn("share", col("n_predictions") / group_total)
    )


def compute_traffic_split(points: DataFrame) -> DataFrame:
    """Return per-label prediction counts and traffic share for the champion and the challenger."""
    label = col("prediction_label")
    variant = col("model_variant")

    def summarize_variant(name: str) -> Column:
        is_variant = variant == name
        return struct(
            lit(name).alias("model_variant"),
            *_label_counts(is_variant),
            count_if(is_variant).alias("n_predictions"),
            count("*").alias("total_predictions"),
            ratio_or_zero(count_if(is_variant), count("*")).alias("actual_ratio"),
        )

    scored_points = points.where(
        variant.isin(*VARIANTS) & label.isin(*DIRECTION_NAMES.values())
    )
    return scored_points.agg(
        array(*map(summarize_variant, VARIANTS)).alias("rows")
    ).select(inline("rows"))


def compute_asset_counters(points: DataFrame) -> DataFrame:
    """Compute the processor's counters and gauges per asset, from batch or streaming input."""
    return points.groupBy("crypto_id").agg(
        count("*").alias("n_messages"),
        buffer_size(count("*")).alias("buffer_size"),
        max_by("price", "seq").alias("current_price"),
        last_non_null("rsi", col("seq")).alias("rsi"),
        *_prediction_counters(),
    )


def _prediction_counters() -> list[Column]:
    """Return aggregate expressions that count points by predicted label and by model variant."""
    variant_counts = (
        count_if(col("model_variant") == v).alias(f"n_{v}") for v in VARIANTS
    )
    return [*_label_counts(lit(True)), *variant_counts]


def _label_counts(condition: Column) -> list[Column]:
    return [
        count_if(condition & (col("prediction_label") == name)).alias(
            f"n_{name.lower()}"
        )
        for name in DIRECTION_NAMES.values()
    ]
