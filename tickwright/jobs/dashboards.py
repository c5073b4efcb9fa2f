"""Datasets for the market and operations dashboards, one table each with a ``panel`` column."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tickwright.functions.bands import RSI_SIGNAL
from tickwright.functions.clock import HOUR, MINUTE, bucket_end
from tickwright.functions.direction import direction_name
from tickwright.functions.numeric import is_finite
from tickwright.operators import scrapes
from tickwright.operators.latency import AVERAGING_WINDOW
from tickwright.operators.points import PRICE_MEASUREMENT, is_recent, newest_time
from tickwright.operators.series import deduplicate_by_version

MARKET_RANGE = timedelta(minutes=30)
OPERATIONS_RANGE = timedelta(minutes=15)

# The fields that each market panel shows.
_CHART_FIELDS = {
    "prices": ("price",),
    "moving_averages": ("price", "sma_5", "sma_15"),
    "rsi_chart": ("rsi",),
}
_GAUGE_FIELDS = {"rsi_gauge": ("rsi",), "prediction": ("prediction",)}
_GAUGE_RANGE = HOUR

# The metric to sum and the grouping columns for each operations panel.
_OPERATIONS_PANELS = {
    "messages": (scrapes.MESSAGES, ("instance", "crypto_id")),
    "prices": (scrapes.CURRENT_PRICE, ("instance", "crypto_id")),
    "buffer": (scrapes.BUFFER_SIZE, ("instance", "crypto_id")),
    "rsi": (scrapes.CURRENT_RSI, ("instance", "crypto_id")),
    "model_ratio": (scrapes.VARIANT_RATIO, ("instance", "model_variant")),
    "predictions": (scrapes.PREDICTIONS, ("prediction",)),
    "traffic": (scrapes.VARIANT_PREDICTIONS, ("model_variant",)),
    "variant_predictions": (
        scrapes.VARIANT_PREDICTIONS,
        ("model_variant", "prediction"),
    ),
}
_GROUPING_COLUMNS = ("instance", *scrapes.LABELS)
# An instance that has not been scraped for this long is considered down.
_STALE_AFTER = timedelta(minutes=5)


def market_panels(
    export: DataFrame,
    now: datetime | None = None,
    time_range: timedelta = MARKET_RANGE,
    interval: timedelta = MINUTE,
) -> DataFrame:
    """Build three charts of time-bucketed means and two latest-value gauges for each asset.

    ``now`` defaults to the latest timestamp in the export.
    """
    now = now or newest_time(export)
    series_keys = ["panel", "crypto_id", "field"]
    value = col("value")
    charts = (
        _get_panel_values(export.where(is_recent(now, time_range)), _CHART_FIELDS)
        .groupBy(*series_keys, bucket_end("ts", interval).alias("ts"))
        .agg(avg(value).alias("value"))
    )
    gauges = (
        _get_panel_values(export.where(is_recent(now, _GAUGE_RANGE)), _GAUGE_FIELDS)
        .groupBy(*series_keys)
        .agg(F.max("ts").alias("ts"), max_by(value, "ts").alias("value"))
    )
    label = when(col("field") == "rsi", RSI_SIGNAL.of(value)).otherwise(
        direction_name(value)
    )
    return gauges.withColumn("label", label).unionByName(
        charts, allowMissingColumns=True
    )


def get_market_lookback(time_range: timedelta = MARKET_RANGE) -> timedelta:
    """Return the lookback period that ``market_panels`` needs."""
    return max(time_range, _GAUGE_RANGE)


def get_operations_lookback(time_range: timedelta = OPERATIONS_RANGE) -> timedelta:
    """Return the lookback period that ``operations_panels`` needs."""
    return max(time_range + AVERAGING_WINDOW, _STALE_AFTER)


def operations_panels(
    samples: DataFrame,
    now: datetime | None = None,
    time_range: timedelta = OPERATIONS_RANGE,
) -> DataFrame:
    """Build eight panels of current counters and gauges, plus recent mean latency per instance.

    ``now`` defaults to the latest scrape timestamp.
    """
    now = now or newest_time(samples)
    current_metrics = (
        _get_latest_samples(samples, now)
        .select(inline(_build_operations_groups()), "value")
        .groupBy("panel", *_GROUPING_COLUMNS)
        .agg(F.sum("value").alias("value"))
    )
    latency = (
        scrapes.latency_rates(
            samples.where(is_recent(now, time_range + AVERAGING_WINDOW))
        )
        .where(is_recent(now, time_range) & col("mean_latency").isNotNull())
        .groupBy(lit("latency").alias("panel"), "instance")
        .agg(avg("mean_latency").alias("value"))
    )
    return current_metrics.unionByName(
        latency.withColumns(dict.fromkeys(scrapes.LABELS, lit("")))
    )


def _get_panel_values(
    export: DataFrame, panels: dict[str, tuple[str, ...]]
) -> DataFrame:
    """Deduplicate by asset, field and timestamp (last write wins), then explode by panel."""
    field = col("field")
    filtered = export.where(
        (col("measurement") == PRICE_MEASUREMENT)
        & col("crypto_id").isNotNull()
        & field.isin(sorted({name for fields in panels.values() for name in fields}))
    )
    panel_names = array(
        *(when(field.isin(*fields), panel) for panel, fields in panels.items())
    )
    deduplicated = deduplicate_by_version(
        filtered.drop("measurement"), ["crypto_id", "field", "ts"], ["seq"]
    )
    return deduplicated.withColumn("panel", explode(array_compact(panel_names)))


def _get_latest_samples(samples: DataFrame, now: datetime) -> DataFrame:
    """Return the finite samples from each active instance's latest scrape."""
    recent = samples.where(is_recent(now, _STALE_AFTER))
    latest = recent.groupBy("instance").agg(F.max("ts").alias("ts"))
    return (
        recent.where(is_finite("value"))
        .join(latest, ["instance", "ts"], "left_semi")
        .distinct()
    )


def _build_operations_groups() -> Column:
    """Build an array of grouping keys, one for each panel that shows the sample's metric."""

    def build_group_key(panel: str, metric: str, group_by: tuple[str, ...]) -> Column:
        labels = (
            (coalesce(name, lit("")) if name in group_by else lit("")).alias(name)
            for name in _GROUPING_COLUMNS
        )
        return when(col("metric") == metric, struct(lit(panel).alias("panel"), *labels))

    return array_compact(
        array(
            *(
                build_group_key(panel, *spec)
                for panel, spec in _OPERATIONS_PANELS.items()
            )
        )
    )
