"""Dashboard, counter and latency queries over the processors' stored points and metrics."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.jobs import dashboards
from tickwright.operators import latency, points, scrapes, traffic
from tickwright.sources.tables import read_table

_CHART_FIELDS = ("price", "sma_5", "sma_15", "rsi")


def market_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five market panels for each asset from the time-series store export."""
    return dashboards.market_panels(read_table(spark, data_dir, "point_fields"))


def operations_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine operations panels from the processors' scraped metrics."""
    return dashboards.operations_panels(read_table(spark, data_dir, "metric_samples"))


def series_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the last hour's prices, indicators and predictions to one row per point and field."""
    return points.select_series(
        _points(spark, data_dir), (*_CHART_FIELDS, "prediction")
    )


def field_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the monitored features in the store export to one row per asset and timestamp."""
    return points.pivot_fields(read_table(spark, data_dir, "point_fields"))


def downsample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample price, moving averages and RSI to five-minute means for long-range charts."""
    buckets = points.downsample(_points(spark, data_dir), _CHART_FIELDS)
    return buckets.select("crypto_id", "bucket_end", "n_points", *_CHART_FIELDS)


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest RSI and the latest prediction for each asset active in the last hour."""
    return points.get_latest_values(
        points.filter_trailing_window(_points(spark, data_dir)), ("rsi", "prediction")
    )


def threshold_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point its dashboard color bands for RSI and latency."""
    band_columns = ("rsi_signal_band", "rsi_gauge_band", "latency_band")
    return points.with_color_bands(_points(spark, data_dir)).select(
        "seq", "crypto_id", "ts", *band_columns
    )


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction counts and shares by direction, per asset and overall."""
    return traffic.compute_prediction_distribution(_points(spark, data_dir))


def variant_traffic_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed prediction traffic split between champion and challenger."""
    return traffic.compute_traffic_split(_points(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative histogram of processing latency."""
    return latency.compute_latency_histogram(_points(spark, data_dir))


def latency_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean latency over a five-minute window that slides every 15 seconds."""
    return latency.compute_moving_average(_points(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency per hour."""
    return latency.compute_hourly_percentiles(_points(spark, data_dir))


def scraped_latency_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each processor's five-minute mean latency from its counters, handling restarts."""
    return scrapes.latency_rates(read_table(spark, data_dir, "metric_samples"))


def scraped_counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum message and prediction counters across processors, accounting for resets on restart."""
    return scrapes.counter_totals(read_table(spark, data_dir, "metric_samples"))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_points")
