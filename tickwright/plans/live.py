"""Queries that recompute the live processor's features over archived ticks in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.jobs.archives import backfill_live_features
from tickwright.operators.ewma import MACD_COLUMNS, history_macd
from tickwright.operators.live_features import (
    TICK_SERIES,
    compute_asset_gauges,
    live_features,
    compute_scoring_readiness,
)
from tickwright.operators.ticks import compute_cumulative_counts, filter_valid_ticks
from tickwright.sources.storage import new_scratch_path
from tickwright.sources.tables import read_table


def live_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-, 15-, 24- and 50-tick moving averages and the ratios used as model features."""
    sma_columns = ("sma_5", "sma_15", "sma_24", "sma_50")
    ratio_columns = (
        "sma_ratio_5_15",
        "sma_ratio_5_24",
        "price_to_sma_5",
        "price_to_sma_50",
    )
    return _select_features(spark, data_dir, *sma_columns, *ratio_columns)


def live_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI over the last 14 price changes, returning 100 if there were no losses."""
    return _select_features(spark, data_dir, "rsi")


def live_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum, relative price changes and rates of change, with lags measured in ticks."""
    momentum_columns = ("momentum_5", "momentum_12", "momentum_24")
    change_columns = ("price_change_1h", "price_change_4h", "price_change_24h")
    return _select_features(
        spark, data_dir, *momentum_columns, *change_columns, "roc_5", "roc_12"
    )


def live_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return volatility, Bollinger band position and ATR (mean absolute price change)."""
    return _select_features(
        spark, data_dir, "volatility_5", "volatility_24", "bb_position", "atr"
    )


def live_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live processor's fixed-window MACD, which is 0 until an asset has 26 prices."""
    return _select_features(spark, data_dir, "macd", "macd_signal", "macd_histogram")


def live_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all live features for every valid tick and return the stored table."""
    ticks = read_table(spark, data_dir, "ticks")
    return backfill_live_features(ticks, new_scratch_path(spark, "live-features"))


def scoring_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scorable ticks and remaining warm-up ticks per asset."""
    return compute_scoring_readiness(_read_valid_ticks(spark, data_dir))


def tick_history_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training profile's full-history MACD over ticks."""
    macd = history_macd(_read_valid_ticks(spark, data_dir), TICK_SERIES)
    return macd.select("seq", "crypto_id", *MACD_COLUMNS)


def message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed messages per asset in 15-second buckets, with a running total."""
    return compute_cumulative_counts(_read_valid_ticks(spark, data_dir))


def asset_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's price, RSI and buffer size as of its last archived tick."""
    return compute_asset_gauges(_read_valid_ticks(spark, data_dir))


def _read_valid_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ticks(read_table(spark, data_dir, "ticks"))


def _select_features(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return live_features(_read_valid_ticks(spark, data_dir)).select(
        "seq", "crypto_id", *columns
    )
