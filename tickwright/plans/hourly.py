"""Queries that build indicators, labels and training tables from candles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwright.functions.direction import direction_name
from tickwright.jobs import archives
from tickwright.jobs.feature_refresh import FeatureStore
from tickwright.jobs.training_tables import SPARSE_PROFILE, build_training_table
from tickwright.operators import hourly_features as profile
from tickwright.operators.candles import (
    CANDLE_KEY,
    latest_loaded_candles,
    roll_up,
    tick_candles,
)
from tickwright.operators.ewma import MACD_COLUMNS, history_macd
from tickwright.operators.skew import compute_training_serving_skew
from tickwright.operators.sparse_features import (
    SPARSE_INDICATORS,
    compute_sparse_features,
)
from tickwright.operators.ticks import filter_valid_ticks
from tickwright.sources.storage import materialize, new_scratch_path
from tickwright.sources.tables import read_table


def hourly_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative price changes over 1, 4 and 24 candles, forward-filling null prices."""
    return _select_indicators(
        spark, data_dir, "price_change_1h", "price_change_4h", "price_change_24h"
    )


def hourly_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages over 5, 15, 24 and 50 closes, and their ratio features."""
    sma_columns = ("sma_5", "sma_15", "sma_24", "sma_50")
    ratio_columns = (
        "sma_ratio_5_15",
        "sma_ratio_5_24",
        "price_to_sma_5",
        "price_to_sma_50",
    )
    return _select_indicators(spark, data_dir, *sma_columns, *ratio_columns)


def hourly_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs, MACD, signal line and histogram over each ticker's full history."""
    macd = history_macd(
        _read_candle_history(spark, data_dir), profile.TICKER_HOURS, "close"
    )
    return macd.select(*CANDLE_KEY, *MACD_COLUMNS)


def hourly_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unsmoothed 14-candle relative strength index; null if the price is flat."""
    return _select_indicators(spark, data_dir, "rsi")


def hourly_bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-candle Bollinger Bands (2 sample standard deviations) and the price's position."""
    band_columns = ("bb_middle", "bb_std", "bb_upper", "bb_lower")
    return _select_indicators(spark, data_dir, *band_columns, "bb_position")


def hourly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of the last 5 and 24 hourly returns."""
    return _select_indicators(spark, data_dir, "volatility_5", "volatility_24")


def hourly_volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-candle volume SMA, volume-to-SMA ratio and change from the previous candle."""
    return _select_indicators(
        spark, data_dir, "volume_sma_5", "volume_ratio", "volume_change"
    )


def hourly_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum over 5, 12 and 24 candles, and percentage rate of change over 5 and 12."""
    momentum_columns = ("momentum_5", "momentum_12", "momentum_24")
    return _select_indicators(spark, data_dir, *momentum_columns, "roc_5", "roc_12")


def hourly_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's true range and the 14-candle average true range (ATR)."""
    return _select_indicators(spark, data_dir, "true_range", "atr")


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-candle return and its direction class, the training target."""
    labelled = _select_indicators(spark, data_dir, "future_change", "target")
    return labelled.withColumn("label", direction_name(col("target")))


def features_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 34 indicators and the label over the full stored history in one pass."""
    features = profile.hourly_features(_read_candle_history(spark, data_dir))
    return features.select(*CANDLE_KEY, "price", *profile.HOURLY_INDICATORS, "target")


def features_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sparse features from stored history, for when the fallback provider is also down."""
    features = compute_sparse_features(
        roll_up(_read_candle_history(spark, data_dir)), profile.TICKER_HOURS
    )
    return features.select(*CANDLE_KEY, "price", *SPARSE_INDICATORS, "target")


def ticks_to_hourly_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's hourly price, moving averages, RSI and target from raw ticks."""
    candles = tick_candles(filter_valid_ticks(read_table(spark, data_dir, "ticks")))
    candles = candles.drop("open", "opening", "closing").withColumnRenamed(
        "volume_24h", "volume"
    )
    signals = profile.frame_indicators(
        materialize(candles, "tick-candles"), profile.ASSET_HOURS
    )
    return signals.select(
        "crypto_id", "ts", "price", "sma_5", "sma_15", "rsi", "target"
    )


def hourly_training_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly training table from each tracked asset's latest usable response."""
    return build_training_table(
        read_table(spark, data_dir, "ohlcv_responses"),
        read_table(spark, data_dir, "assets"),
        new_scratch_path(spark, "hourly-training-table"),
    )


def sparse_training_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fallback training table from each tracked asset's latest four-day candles."""
    return build_training_table(
        read_table(spark, data_dir, "ohlc_responses"),
        read_table(spark, data_dir, "assets"),
        new_scratch_path(spark, "sparse-training-table"),
        SPARSE_PROFILE,
    )


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature table from stored history, then refresh it with newly fetched candles."""
    store = FeatureStore(
        spark, new_scratch_path(spark, "candles"), new_scratch_path(spark, "features")
    )
    store.rebuild(_read_candle_history(spark, data_dir))
    store.refresh(
        archives.fresh_candles(read_table(spark, data_dir, "ohlcv_responses"))
    )
    return store.read()


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between the training and serving formulas per ticker and feature."""
    return compute_training_serving_skew(_read_candle_history(spark, data_dir))


def _read_candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_loaded_candles(read_table(spark, data_dir, "hourly_candles"))


def _select_indicators(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return profile.frame_indicators(_read_candle_history(spark, data_dir)).select(
        *CANDLE_KEY, *columns
    )
