"""Expected results of the queries in ``hourly``, in DuckDB SQL."""

from tickwright.operators.hourly_features import HOURLY_INDICATORS
from tickwright.operators.skew import DIVERGING_FEATURES
from tickwright.operators.sparse_features import SPARSE_INDICATORS
from tickwright.plans import ingest_sql
from tickwright.plans.common_sql import (
    CURRENT_CANDLES,
    all_finite,
    classify_direction,
    direction_name,
    relative_strength_index,
    rolling,
    with_macd,
)
from tickwright.plans.live_sql import with_live_features
from tickwright.sources.schemas import CANDLE_MEASURES, MODEL_FEATURES

_HOURLY_COLUMNS = ", ".join((*HOURLY_INDICATORS, "target"))
_SPARSE_COLUMNS = ", ".join((*SPARSE_INDICATORS, "target"))


def _pct_change(column: str, periods: int) -> str:
    return f"({column} / nullif(lag({column}, {periods}) OVER w, 0) - 1)"


def _with_price_changes(source: str, window: str) -> str:
    return f"""
    SELECT *, {_pct_change("filled", 1)} AS price_change, {_pct_change("filled", 1)} AS price_change_1h
    FROM (
        SELECT *, close AS price, row_number() OVER w AS i,
               coalesce(close - lag(close) OVER w, 0) AS step,
               last_value(close IGNORE NULLS) OVER w AS filled,
               last_value(volume IGNORE NULLS) OVER w AS filled_volume,
               greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w))
                   AS true_range,
               lead(close) OVER w / nullif(close, 0) - 1 AS future_change
        FROM ({source}) {window}
    ) {window}"""


def _with_frame_indicators(source: str, partition_key: str) -> str:
    window = f"WINDOW w AS (PARTITION BY {partition_key} ORDER BY ts)"
    return f"""
    SELECT *, sma_5 / nullif(sma_15, 0) AS sma_ratio_5_15,
           sma_5 / nullif(sma_24, 0) AS sma_ratio_5_24, close / nullif(sma_5, 0) AS price_to_sma_5,
           close / nullif(sma_50, 0) AS price_to_sma_50, bb_middle + 2 * bb_std AS bb_upper,
           bb_middle - 2 * bb_std AS bb_lower,
           (close - bb_lower) / nullif(bb_upper - bb_lower, 0) AS bb_position,
           volume / nullif(volume_sma_5, 0) AS volume_ratio, {classify_direction("future_change")} AS target
    FROM (
        SELECT *, {_pct_change("filled", 4)} AS price_change_4h,
               {_pct_change("filled", 24)} AS price_change_24h,
               {rolling("avg", "close", 5)} AS sma_5, {rolling("avg", "close", 15)} AS sma_15,
               {rolling("avg", "close", 24)} AS sma_24, {rolling("avg", "close", 50)} AS sma_50,
               if(i >= 14, {relative_strength_index("step", 14)}, NULL) AS rsi,
               {rolling("avg", "close", 20)} AS bb_middle,
               {rolling("stddev_samp", "close", 20)} AS bb_std,
               {rolling("stddev_samp", "price_change", 5)} AS volatility_5,
               {rolling("stddev_samp", "price_change", 24)} AS volatility_24,
               {rolling("avg", "volume", 5)} AS volume_sma_5,
               {_pct_change("filled_volume", 1)} AS volume_change,
               close - lag(close, 5) OVER w AS momentum_5,
               close - lag(close, 12) OVER w AS momentum_12,
               close - lag(close, 24) OVER w AS momentum_24,
               {_pct_change("close", 5)} * 100 AS roc_5, {_pct_change("close", 12)} * 100 AS roc_12,
               {rolling("avg", "true_range", 14)} AS atr
        FROM ({_with_price_changes(source, window)}) {window}
    )"""


def _with_hourly_features(source: str, partition_key: str) -> str:
    return _with_frame_indicators(
        with_macd(source, partition_key, "ts", "close"), partition_key
    )


def _with_sparse_features(source: str, partition_key: str) -> str:
    window = f"WINDOW w AS (PARTITION BY {partition_key} ORDER BY ts)"
    return f"""
    SELECT *, sma_5 / nullif(sma_15, 0) AS sma_ratio_5_15,
           sma_5 / nullif(sma_24, 0) AS sma_ratio_5_24, close / nullif(sma_5, 0) AS price_to_sma_5,
           1::DOUBLE AS volume_ratio, {classify_direction("future_change", 0.01)} AS target
    FROM (
        SELECT *, {_pct_change("filled", 2)} AS price_change_4h,
               {_pct_change("filled", 3)} AS price_change_24h, {rolling("avg", "close", 3, 2)} AS sma_5,
               {rolling("avg", "close", 5, 3)} AS sma_15, {rolling("avg", "close", 7, 4)} AS sma_24,
               coalesce(if(i >= 3, {relative_strength_index("step", 5)}, NULL), 50) AS rsi,
               coalesce({rolling("stddev_samp", "price_change", 3, 2)}, 0.01) AS volatility_5,
               coalesce({rolling("stddev_samp", "price_change", 5, 3)}, 0.01) AS volatility_24,
               coalesce(close - lag(close, 2) OVER w, 0) AS momentum_5,
               coalesce(close - lag(close, 4) OVER w, 0) AS momentum_12
        FROM ({_with_price_changes(source, window)}) {window}
    )"""


def _select_candle_features(columns: str) -> str:
    return f"SELECT symbol, ts, {columns} FROM ({_with_frame_indicators(CURRENT_CANDLES, 'symbol')})"


def _latest_response(candles: str, join_key: str) -> str:
    return f"""
    SELECT * EXCLUDE (price) FROM assets JOIN (
        SELECT * FROM ({candles})
        QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY {join_key})
            AND item_index = max(item_index) OVER (PARTITION BY fetch_id, ts)
    ) USING ({join_key})"""


PRICE_CHANGES = _select_candle_features(
    "price_change_1h, price_change_4h, price_change_24h"
)
MOVING_AVERAGES = _select_candle_features(
    "sma_5, sma_15, sma_24, sma_50, sma_ratio_5_15, sma_ratio_5_24, price_to_sma_5, price_to_sma_50"
)
RSI = _select_candle_features("rsi")
BOLLINGER_BANDS = _select_candle_features(
    "bb_middle, bb_std, bb_upper, bb_lower, bb_position"
)
VOLATILITY = _select_candle_features("volatility_5, volatility_24")
VOLUME_FEATURES = _select_candle_features("volume_sma_5, volume_ratio, volume_change")
MOMENTUM = _select_candle_features(
    "momentum_5, momentum_12, momentum_24, roc_5, roc_12"
)
TRUE_RANGE = _select_candle_features("true_range, atr")
DIRECTION_LABELS = _select_candle_features(
    f"future_change, target, {direction_name('target')} AS label"
)

MACD = f"""
SELECT symbol, ts, ema_12, ema_26, macd, macd_signal, macd_histogram
FROM ({with_macd(CURRENT_CANDLES, "symbol", "ts", "close")})"""

HOURLY_FEATURES = f"""
SELECT symbol, ts, price, {_HOURLY_COLUMNS} FROM ({_with_hourly_features(CURRENT_CANDLES, "symbol")})"""

REFRESHED_FEATURES = f"""
SELECT symbol, ts, price, {_HOURLY_COLUMNS}
FROM ({_with_hourly_features(ingest_sql.MERGED_CANDLES, "symbol")})"""

_CANDLE_COLUMNS = f"symbol, ts, {', '.join(CANDLE_MEASURES)}"
_CANDLES_AS_OF_EACH_RESPONSE = f"""
WITH fetched AS MATERIALIZED ({ingest_sql.OHLCV_CANDLES})
SELECT response.fetch_id, {_CANDLE_COLUMNS}
FROM (SELECT DISTINCT fetch_id, symbol FROM fetched) response JOIN (
    SELECT {_CANDLE_COLUMNS}, fetch_id AS sent_in, item_index FROM fetched
    UNION ALL SELECT {_CANDLE_COLUMNS}, NULL, NULL FROM ({CURRENT_CANDLES})
) USING (symbol)
WHERE sent_in IS NULL OR sent_in <= fetch_id
QUALIFY 1 = row_number() OVER (
    PARTITION BY fetch_id, ts ORDER BY sent_in DESC NULLS LAST, item_index DESC
)"""
FORECAST_FEATURES = f"""
SELECT fetch_id, symbol, ts, i AS n_candles, price, {", ".join(MODEL_FEATURES)},
       coalesce({all_finite(MODEL_FEATURES)}, false) AS ready
FROM ({_with_hourly_features(_CANDLES_AS_OF_EACH_RESPONSE, "fetch_id")})
QUALIFY ts = max(ts) OVER (PARTITION BY fetch_id)"""

SPARSE_FEATURES = f"""
SELECT symbol, ts, price, {_SPARSE_COLUMNS}
FROM ({_with_sparse_features(ingest_sql.FOUR_DAY_CANDLES, "symbol")})"""

_TICK_CANDLES = f"SELECT *, NULL::DOUBLE AS volume FROM ({ingest_sql.TICK_CANDLES})"
HOURLY_SIGNALS = f"""
SELECT crypto_id, ts, price, sma_5, sma_15, rsi, target
FROM ({_with_frame_indicators(_TICK_CANDLES, "crypto_id")})"""

HOURLY_TRAINING_TABLE = f"""
SELECT crypto_id, symbol, ts, open, high, low, close, price, volume, quote_volume, {_HOURLY_COLUMNS}
FROM ({_with_hourly_features(_latest_response(ingest_sql.OHLCV_CANDLES, "symbol"), "crypto_id")})"""

SPARSE_TRAINING_TABLE = f"""
SELECT crypto_id, ts, open, high, low, close, price, volume, market_cap, {_SPARSE_COLUMNS}
FROM ({_with_sparse_features(_latest_response(ingest_sql.OHLC_CANDLES, "crypto_id"), "crypto_id")})"""

_PRICED_CANDLES = f"SELECT * FROM ({CURRENT_CANDLES}) WHERE close <> 0"
_CLOSES_AS_TICKS = f"SELECT symbol, ts, close AS price FROM ({_PRICED_CANDLES})"
_FEATURE_DIFFS = ", ".join(
    f"abs(trained.{name} - served.{name}) AS {name}" for name in DIVERGING_FEATURES
)
TRAINING_SERVING_SKEW = f"""
SELECT symbol, feature, count(*) AS n_compared, avg(gap) AS mean_abs_gap, max(gap) AS max_abs_gap
FROM (
    SELECT symbol, {_FEATURE_DIFFS}
    FROM ({_with_hourly_features(_PRICED_CANDLES, "symbol")}) trained
    JOIN ({with_live_features(_CLOSES_AS_TICKS, "symbol", "ts")}) served USING (symbol, ts)
) UNPIVOT (gap FOR feature IN ({", ".join(DIVERGING_FEATURES)}))
GROUP BY symbol, feature"""
