"""Build both dashboards and the latency histogram from a processor's output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tickwright.jobs import dashboards
from tickwright.operators.latency import compute_latency_histogram
from tickwright.streaming.processor import LiveProcessor

_KEY_COLUMNS = ("panel", "crypto_id", "field", "model_variant", "prediction")
# Panels that depend on the fitted models or wall-clock time, not just on the input messages.
_OBSERVED_PANELS = (
    "prediction",
    "predictions",
    "traffic",
    "variant_predictions",
    "model_ratio",
    "histogram",
    "latency",
)


def build_processor_panels(spark: SparkSession, processor: LiveProcessor) -> DataFrame:
    """Return all panels in one table, which is empty until the processor has written a point.

    Values determined by the input messages go in ``value``, and all others in ``observed``. For
    non-market panels, ``ts`` is the latest point's timestamp. The dashboards read only the most
    recent hourly partitions; the histogram scans one column across all points.
    """
    points = processor.points.read(spark)
    now = processor.points.newest_time(spark)
    fields = processor.fields.recent(spark, dashboards.get_market_lookback(), now)
    samples = processor.metrics.samples.recent(
        spark, dashboards.get_operations_lookback()
    )
    market = dashboards.market_panels(fields, now)
    operations = dashboards.operations_panels(samples)
    histogram = compute_latency_histogram(points).select(
        lit("histogram").alias("panel"),
        col("upper_bound").alias("field"),
        col("n_at_most").alias("value"),
    )
    # Both dashboards have a "prices" panel, so rename one to avoid a collision.
    non_market = operations.replace("prices", "current_prices", "panel").unionByName(
        histogram, True
    )
    panels = market.unionByName(non_market.withColumn("ts", lit(now)), True).fillna(
        "", list(_KEY_COLUMNS)
    )
    is_observed = col("panel").isin(*_OBSERVED_PANELS)
    return panels.where(lit(not points.isEmpty())).select(
        *_KEY_COLUMNS,
        "ts",
        when(~is_observed, col("value")).alias("value"),
        when(is_observed, col("value")).alias("observed"),
        "label",
    )
