"""Expected results of the queries in ``live``, in DuckDB SQL."""

from tickwright.plans.common_sql import (
    VALID_TICKS,
    all_finite,
    time_bucket,
    relative_strength_index,
    rolling,
    with_macd,
)
from tickwright.sources.schemas import MODEL_FEATURES


def with_live_features(source: str, partition_key: str, order_by: str) -> str:
    """Return SQL that adds the live features to ``source``, which must have a ``price`` column."""

    def lag_price(periods: int) -> str:
        return f"lag(price, {periods}) OVER w"

    def windowed_ema(window_size: int) -> str:
        weights = [f"exp(-{lag} / {window_size - 1})" for lag in range(window_size)]
        weighted_sum = " + ".join(
            f"{weight} * {lag_price(lag)}" for lag, weight in enumerate(weights)
        )
        return f"({weighted_sum}) / ({' + '.join(weights)})"

    window = f"WINDOW w AS (PARTITION BY {partition_key} ORDER BY {order_by})"
    return f"""
    WITH steps AS (
        SELECT *, row_number() OVER w AS i, price - {lag_price(1)} AS step,
               (price - {lag_price(1)}) / {lag_price(1)} AS price_change_1h
        FROM ({source}) {window}
    ), frames AS (
        SELECT *, {rolling("avg", "price", 5)} AS sma_5, {rolling("avg", "price", 15)} AS sma_15,
               {rolling("avg", "price", 24)} AS sma_24,
               if(i >= 50, {rolling("avg", "price", 50)}, {rolling("avg", "price", 24)}) AS sma_50,
               (price - {lag_price(4)}) / {lag_price(4)} AS price_change_4h,
               (price - {lag_price(24)}) / {lag_price(24)} AS price_change_24h,
               if(i >= 15, coalesce({relative_strength_index("step", 14)}, 100), NULL) AS rsi,
               if(i >= 26, {windowed_ema(12)} - {windowed_ema(26)}, 0) AS macd,
               {rolling("avg", "price", 20)} AS middle,
               {rolling("stddev_pop", "price", 20)} AS spread,
               {rolling("stddev_pop", "price_change_1h", 5)} AS volatility_5,
               {rolling("stddev_pop", "price_change_1h", 24)} AS volatility_24,
               price - {lag_price(5)} AS momentum_5, price - {lag_price(12)} AS momentum_12,
               price - if(i < 24, {lag_price(12)}, {lag_price(24)}) AS momentum_24,
               (price / {lag_price(4)} - 1) * 100 AS roc_5,
               (price / {lag_price(11)} - 1) * 100 AS roc_12,
               coalesce({rolling("avg", "abs(step)", 13)}, 0) AS atr
        FROM steps {window}
    )
    SELECT *, least(i, 100)::INT AS data_points, price AS current_price, 1::DOUBLE AS volume_ratio,
           nullif(sma_5, 0) / nullif(sma_15, 0) AS sma_ratio_5_15,
           nullif(sma_5, 0) / nullif(sma_24, 0) AS sma_ratio_5_24,
           price / nullif(sma_5, 0) AS price_to_sma_5, price / nullif(sma_50, 0) AS price_to_sma_50,
           0.8 * macd AS macd_signal, macd - 0.8 * macd AS macd_histogram,
           coalesce((price - middle + 2 * spread) / nullif(4 * spread, 0), 0.5) AS bb_position
    FROM frames"""


_FEATURES = with_live_features(VALID_TICKS, "crypto_id", "seq")


def _select_tick_features(columns: str) -> str:
    return f"SELECT seq, crypto_id, {columns} FROM ({_FEATURES})"


MOVING_AVERAGES = _select_tick_features(
    "sma_5, sma_15, sma_24, sma_50, sma_ratio_5_15, sma_ratio_5_24, price_to_sma_5, price_to_sma_50"
)
RSI = _select_tick_features("rsi")
MOMENTUM = _select_tick_features(
    "momentum_5, momentum_12, momentum_24, price_change_1h, price_change_4h, price_change_24h, "
    "roc_5, roc_12"
)
VOLATILITY = _select_tick_features("volatility_5, volatility_24, bb_position, atr")
MACD = _select_tick_features("macd, macd_signal, macd_histogram")
ALL_FEATURES = _select_tick_features(
    f"data_points, current_price, sma_5, sma_15, sma_24, sma_50, {', '.join(MODEL_FEATURES)}"
)

READINESS = f"""
SELECT crypto_id, count(*) AS n_ticks, count(*) FILTER (ready) AS n_ready,
       min(seq) FILTER (ready) AS first_ready_seq, greatest(25 - count(*), 0) AS ticks_to_go
FROM (SELECT *, {all_finite(MODEL_FEATURES)} AS ready FROM ({ALL_FEATURES})) GROUP BY crypto_id"""

HISTORY_MACD = f"""
SELECT seq, crypto_id, ema_12, ema_26, macd, macd_signal, macd_histogram
FROM ({with_macd(VALID_TICKS, "crypto_id", "seq", "price")})"""

MESSAGE_COUNTS = f"""
SELECT *, (sum(n_messages) OVER (PARTITION BY crypto_id ORDER BY bucket_end))::BIGINT
           AS messages_total
FROM (SELECT crypto_id, {time_bucket("ts", 15, 1)} AS bucket_end, count(*) AS n_messages
      FROM ({VALID_TICKS}) WHERE ts IS NOT NULL GROUP BY ALL)"""

ASSET_GAUGES = f"""
SELECT crypto_id, i AS n_messages, data_points AS buffer_size, current_price, rsi
FROM ({_FEATURES}) QUALIFY seq = max(seq) OVER (PARTITION BY crypto_id)"""
