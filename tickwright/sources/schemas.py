"""Spark DDL schemas and the column lists shared by tables and models."""

from collections.abc import Iterable

# Model features, in input order.
MODEL_FEATURES = (
    "price_change_1h",
    "price_change_4h",
    "price_change_24h",
    "sma_ratio_5_15",
    "sma_ratio_5_24",
    "price_to_sma_5",
    "price_to_sma_50",
    "rsi",
    "macd",
    "macd_signal",
    "macd_histogram",
    "bb_position",
    "volatility_5",
    "volatility_24",
    "volume_ratio",
    "momentum_5",
    "momentum_12",
    "momentum_24",
    "roc_5",
    "roc_12",
    "atr",
)

# Features that can be computed from a short history of four-day candles.
BASIC_FEATURES = (
    "price_change_1h",
    "price_change_4h",
    "price_change_24h",
    "sma_ratio_5_15",
    "sma_ratio_5_24",
    "price_to_sma_5",
    "rsi",
    "volatility_5",
    "volatility_24",
    "volume_ratio",
    "momentum_5",
    "momentum_12",
)

# Features monitored for drift.
MONITORED_FEATURES = ("price", "rsi", "sma_5", "volatility_5", "momentum_5")

CANDLE_MEASURES = ("open", "high", "low", "close", "volume", "quote_volume")
TICK_MEASURES = ("price_usd", "market_cap", "volume_24h", "change_24h_percent")
TICK_FIELDS = ("crypto_id", "symbol", *TICK_MEASURES, "last_updated", "fetch_timestamp")

POINT_MEASURES = ("price", "market_cap", "volume_24h", "change_24h")
POINT_INDICATORS = ("sma_5", "sma_15", "rsi", "volatility_5", "momentum_5")
POINT_PREDICTION = (
    "prediction",
    "prediction_label",
    "prediction_confidence",
    "model_variant",
)
POINT_VALUES = (*POINT_MEASURES, *POINT_INDICATORS, *POINT_PREDICTION)


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return DDL that declares each named column as a double."""
    return ", ".join(f"{name} double" for name in names)


ASSETS = "crypto_id string, symbol string"

_RESPONSE_COLUMNS_DDL = "fetched_at timestamp, http_status int, body string"
QUOTE_POLLS = f"poll_id bigint, {_RESPONSE_COLUMNS_DDL}"
OHLCV_RESPONSES = f"fetch_id bigint, symbol string, {_RESPONSE_COLUMNS_DDL}"
OHLC_RESPONSES = f"fetch_id bigint, crypto_id string, {_RESPONSE_COLUMNS_DDL}"

TICK_MESSAGES = "seq bigint, received_at timestamp, msg_key string, msg_value string"
TICKS = (
    f"seq bigint, crypto_id string, symbol string, {double_columns_ddl(TICK_MEASURES)}, "
    "last_updated bigint, fetch_timestamp string"
)

CANDLE_HISTORY = f"symbol string, ts timestamp, {double_columns_ddl(CANDLE_MEASURES)}"
HOURLY_CANDLES = f"load_id bigint, {CANDLE_HISTORY}"

TRAINING_ROWS = (
    "row_id bigint, ts timestamp, crypto_id string, price double, sma_5 double, "
    f"{double_columns_ddl(MODEL_FEATURES)}, target double"
)

POINT_VALUE_TYPES = (
    f"{double_columns_ddl(POINT_MEASURES + POINT_INDICATORS)}, prediction int, prediction_label string, "
    "prediction_confidence double, model_variant string"
)
SCORED_POINTS = f"seq bigint, ts timestamp, crypto_id string, {POINT_VALUE_TYPES}"
PRICE_POINTS = f"{SCORED_POINTS}, latency_seconds double"

POINT_FIELDS = "seq bigint, ts timestamp, measurement string, crypto_id string, field string, value double"
METRIC_SAMPLES = (
    "ts timestamp, instance string, metric string, crypto_id string, prediction string, "
    "model_variant string, value double"
)

TABLES = {
    "assets": ASSETS,
    "quote_polls": QUOTE_POLLS,
    "session_polls": QUOTE_POLLS,
    "tick_messages": TICK_MESSAGES,
    "ticks": TICKS,
    "ohlcv_responses": OHLCV_RESPONSES,
    "ohlc_responses": OHLC_RESPONSES,
    "hourly_candles": HOURLY_CANDLES,
    "training_rows": TRAINING_ROWS,
    "price_points": PRICE_POINTS,
    "point_fields": POINT_FIELDS,
    "metric_samples": METRIC_SAMPLES,
}
