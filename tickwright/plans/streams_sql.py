"""Expected final results of the jobs in ``streams``, in DuckDB SQL."""

from tickwright.plans.common_sql import VALID_TICKS, time_bucket, parse_timestamp
from tickwright.plans.ingest_sql import json_number
from tickwright.plans.monitoring_sql import BUCKET_MEANS
from tickwright.plans.serving_sql import PREDICTION_OUTCOMES
from tickwright.sources.schemas import TICK_MEASURES


def _is_json_type_or_null(field: str, json_types: str) -> str:
    return (
        f"coalesce(json_type(msg_value, '$.{field}'), 'NULL') IN ('NULL', {json_types})"
    )


_HAS_VALID_TYPES = " AND ".join(
    (
        "json_type(msg_value) = 'OBJECT'",
        _is_json_type_or_null("last_updated", "'BIGINT', 'UBIGINT'"),
        *(
            _is_json_type_or_null(field, "'BIGINT', 'UBIGINT', 'DOUBLE'")
            for field in TICK_MEASURES
        ),
    )
)
_MEASURES = ", ".join(
    f"{json_number('tick', f'$.{name}')} AS {name}" for name in TICK_MEASURES
)

DECODED_TICKS = f"""
SELECT seq, tick IS NULL AS malformed, tick ->> 'crypto_id' AS crypto_id,
       tick ->> 'symbol' AS symbol, {_MEASURES}, (tick ->> 'last_updated')::BIGINT AS last_updated,
       tick ->> 'fetch_timestamp' AS fetch_timestamp, {parse_timestamp("fetch_timestamp")} AS ts
FROM (
    SELECT seq, CASE WHEN json_valid(msg_value)
                     THEN CASE WHEN {_HAS_VALID_TYPES} THEN msg_value::JSON END END AS tick
    FROM (SELECT DISTINCT * FROM tick_messages)
)"""

PRICE_HISTORIES = f"""
SELECT seq, crypto_id, (count(*) OVER recent)::INT AS data_points, list(price) OVER recent AS prices
FROM ({VALID_TICKS}) WINDOW recent AS (PARTITION BY crypto_id ORDER BY seq ROWS 99 PRECEDING)"""

IN_ORDER_TICKS = f"""
SELECT seq, crypto_id, ts, price FROM ({VALID_TICKS}) WHERE ts IS NOT NULL
QUALIFY coalesce(ts > max(ts) OVER (
    PARTITION BY crypto_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), true)"""

PRICE_AND_RSI_MEANS = (
    f"SELECT crypto_id, bucket_end, n_points, price, rsi FROM ({BUCKET_MEANS})"
)

ASSET_COUNTERS = """
SELECT crypto_id, count(*) AS n_messages, least(count(*), 100)::INT AS buffer_size,
       arg_max(price, seq) AS current_price, arg_max(rsi, seq) AS rsi,
       count(*) FILTER (prediction_label = 'DOWN') AS n_down,
       count(*) FILTER (prediction_label = 'NEUTRAL') AS n_neutral,
       count(*) FILTER (prediction_label = 'UP') AS n_up,
       count(*) FILTER (model_variant = 'champion') AS n_champion,
       count(*) FILTER (model_variant = 'challenger') AS n_challenger
FROM price_points GROUP BY crypto_id"""

SCOREBOARD = f"""
SELECT model_variant, count(*) AS n_predictions, count(outcome) AS n_judged,
       count(*) FILTER (is_correct) AS n_correct, n_correct / nullif(n_judged, 0) AS accuracy
FROM ({PREDICTION_OUTCOMES}) WHERE model_variant IS NOT NULL GROUP BY model_variant"""

PREDICTION_DRIFT = f"""
WITH hours AS (
    SELECT {time_bucket("ts", 3600)} AS hour_start, model_variant, count(*) AS n,
           count(*) FILTER (prediction = -1) AS n_down,
           count(*) FILTER (prediction = 0) AS n_neutral, count(*) FILTER (prediction = 1) AS n_up,
           [n_down / n, n_neutral / n, n_up / n] AS q,
           (SELECT [avg((target = -1)::INT), avg((target = 0)::INT), avg((target = 1)::INT)]
            FROM training_rows WHERE target IN (-1, 0, 1)) AS p
    FROM price_points WHERE prediction IN (-1, 0, 1) AND model_variant IS NOT NULL GROUP BY 1, 2
)
SELECT hour_start, model_variant, n_down, n_neutral, n_up,
       if(n < 10 OR p[1] IS NULL, NULL, sqrt(greatest(0, list_sum([
           if(p[i] > 0, p[i] * ln(2 * p[i] / (p[i] + q[i])), 0)
           + if(q[i] > 0, q[i] * ln(2 * q[i] / (p[i] + q[i])), 0) FOR i IN [1, 2, 3]
       ]) / 2))) AS js_distance,
       js_distance >= 0.1 AS drifted
FROM hours"""
