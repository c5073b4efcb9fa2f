"""Expected results of the queries in ``ingest``, in DuckDB SQL."""

from tickwright.plans.common_sql import (
    CURRENT_CANDLES,
    VALID_TICKS,
    time_bucket,
    parse_timestamp,
)
from tickwright.sources.schemas import CANDLE_MEASURES, MODEL_FEATURES, POINT_VALUES

_MEASURES = ", ".join(CANDLE_MEASURES)


def json_number(document: str, path: str) -> str:
    """Return a SQL expression for the number at a JSON path, or null if missing or non-numeric."""
    is_number = f"json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast({document} ->> '{path}' AS DOUBLE), NULL)"


def _parse_json_responses(table: str, json_type: str) -> str:
    return f"""
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body)
                   THEN CASE WHEN json_type(body) = '{json_type}' THEN body::JSON END END AS document
    FROM {table}"""


def _quote_measure(field: str) -> str:
    return (
        f"if(json_exists(quote, '$.{field}'), {json_number('quote', f'$.{field}')}, 0)"
    )


QUOTE_TICKS = f"""
WITH members AS (
    SELECT poll_id, fetched_at, unnest(json_keys(document)) AS crypto_id,
           unnest(document -> '$.*') AS quote
    FROM ({_parse_json_responses("(SELECT DISTINCT * FROM quote_polls)", "OBJECT")})
)
SELECT poll_id, crypto_id, upper(crypto_id[:3]) AS symbol, {_quote_measure("usd")} AS price_usd,
       {_quote_measure("usd_market_cap")} AS market_cap,
       {_quote_measure("usd_24h_vol")} AS volume_24h,
       {_quote_measure("usd_24h_change")} AS change_24h_percent,
       trunc({_quote_measure("last_updated_at")})::BIGINT AS last_updated,
       replace(strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
           AS fetch_timestamp
FROM members
QUALIFY bool_and(coalesce(json_type(quote), 'NULL') = 'OBJECT') OVER (PARTITION BY poll_id)"""

OHLCV_CANDLES = f"""
WITH items AS (
    SELECT fetch_id, symbol, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_index
    FROM (SELECT *, document -> '$.Data.Data[*]' AS items
          FROM ({_parse_json_responses("ohlcv_responses", "OBJECT")}))
    WHERE (document ->> '$.Response') IS DISTINCT FROM 'Error'
)
SELECT fetch_id, item_index::INT AS item_index, symbol, to_timestamp(seconds) AS ts,
       {json_number("item", "$.open")} AS open, {json_number("item", "$.high")} AS high,
       {json_number("item", "$.low")} AS low, {json_number("item", "$.close")} AS close,
       close AS price, {json_number("item", "$.volumefrom")} AS volume,
       {json_number("item", "$.volumeto")} AS quote_volume
FROM (SELECT *, {json_number("item", "$.time")} AS seconds FROM items)
WHERE seconds = floor(seconds) AND seconds BETWEEN 0 AND 253402300799"""

OHLC_CANDLES = f"""
WITH items AS (
    SELECT fetch_id, crypto_id, unnest(items) AS item,
           generate_subscripts(items, 1) - 1 AS item_index
    FROM (SELECT *, document -> '$[*]' AS items FROM ({_parse_json_responses("ohlc_responses", "ARRAY")}))
)
SELECT fetch_id, item_index::INT AS item_index, crypto_id,
       make_timestamptz(millis::BIGINT * 1000) AS ts,
       {json_number("item", "$[1]")} AS open, {json_number("item", "$[2]")} AS high,
       {json_number("item", "$[3]")} AS low, {json_number("item", "$[4]")} AS close,
       close AS price, 0::DOUBLE AS volume, 0::DOUBLE AS market_cap
FROM (SELECT *, {json_number("item", "$[0]")} AS millis FROM items)
WHERE millis = floor(millis) AND millis BETWEEN 0 AND 253402300799999"""

FETCH_OUTCOMES = f"""
SELECT symbol, outcome, count(*) AS n_responses, max(fetched_at) AS last_fetched_at,
       if(outcome = 'provider_error', last(document ->> '$.Message' ORDER BY fetch_id), NULL)
           AS last_message
FROM (
    SELECT *, CASE WHEN http_status IS NULL THEN 'no_answer'
                   WHEN http_status <> 200 THEN 'http_error'
                   WHEN document IS NULL THEN 'malformed'
                   WHEN (document ->> '$.Response') = 'Error' THEN 'provider_error'
                   WHEN json_array_length(document, '$.Data.Data') > 0 THEN 'ok'
                   ELSE 'empty' END AS outcome
    FROM ({_parse_json_responses("ohlcv_responses", "OBJECT")})
)
GROUP BY symbol, outcome"""

TICK_VALIDATION_RESULTS = f"""
SELECT seq,
       CASE WHEN crypto_id IS NULL OR crypto_id = '' THEN 'missing_id'
            WHEN price_usd IS NULL THEN 'missing_price'
            WHEN price_usd = 0 THEN 'zero_price' ELSE 'valid' END AS verdict,
       crypto_id, {parse_timestamp("fetch_timestamp")} AS ts, price_usd AS price,
       coalesce(market_cap, 0) AS market_cap, coalesce(volume_24h, 0) AS volume_24h,
       coalesce(change_24h_percent, 0) AS change_24h
FROM ticks"""

TICK_CANDLES = f"""
SELECT crypto_id, {time_bucket("t.ts", 3600)} AS ts, first(price ORDER BY t.ts, seq) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY t.ts, seq) AS close,
       last(volume_24h ORDER BY t.ts, seq) AS volume_24h, count(*) AS n_ticks
FROM ({VALID_TICKS}) t WHERE t.ts IS NOT NULL GROUP BY 1, 2"""

FOUR_DAY_CANDLES = f"""
SELECT symbol, {time_bucket("c.ts", 96 * 3600)} AS ts, arg_min(open, c.ts) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, c.ts) AS close, sum(volume) AS volume,
       sum(quote_volume) AS quote_volume, count(*) AS n_candles
FROM ({CURRENT_CANDLES}) c GROUP BY 1, 2"""

MERGED_CANDLES = f"""
WITH fresh AS (
    SELECT symbol, ts, struct_pack({_MEASURES}) AS incoming FROM ({OHLCV_CANDLES})
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetch_id DESC, item_index DESC) = 1
), history AS (SELECT symbol, ts, struct_pack({_MEASURES}) AS existing FROM ({CURRENT_CANDLES}))
SELECT symbol, ts, unnest(coalesce(incoming, existing)),
       CASE WHEN incoming IS NULL THEN 'kept' WHEN existing IS NULL THEN 'inserted'
            WHEN incoming IS NOT DISTINCT FROM existing THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM history FULL JOIN fresh USING (symbol, ts)"""

TRAILING_HISTORY = f"""
SELECT crypto_id, symbol, ts,
       (row_number() OVER (PARTITION BY crypto_id ORDER BY ts))::INT AS row_no, {_MEASURES}
FROM assets JOIN (
    SELECT * FROM ({CURRENT_CANDLES})
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) <= 2000
) USING (symbol)"""

_NAN_TO_NULL_COLUMNS = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}"
    for name in ("price", "sma_5", *MODEL_FEATURES, "target")
)
TRAINING_ROWS_WITHOUT_NAN = (
    f"SELECT row_id, ts, crypto_id, {_NAN_TO_NULL_COLUMNS} FROM training_rows"
)

UPSERTED_POINTS = f"""
SELECT crypto_id, {time_bucket("p.ts", 0.001)} AS ts, max(seq) AS last_seq,
       {", ".join(f"arg_max({name}, seq) AS {name}" for name in POINT_VALUES)}
FROM price_points p GROUP BY 1, 2"""

CANDLE_GAPS = f"""
WITH candles AS (
    SELECT symbol, ts, close, epoch_us(ts) // 3600000000 AS hour FROM ({CURRENT_CANDLES})
), steps AS (
    SELECT symbol, hour, close, lead(close) OVER w AS close_after,
           coalesce(lead(hour) OVER w, (SELECT max(hour) + 1 FROM candles)) AS next_hour
    FROM candles WHERE close <> 0 WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, make_timestamptz((hour + 1) * 3600000000) AS gap_start,
       next_hour - hour - 1 AS n_hours,
       (SELECT count(DISTINCT c.hour) FROM candles c
        WHERE c.symbol = s.symbol AND c.hour > s.hour AND c.hour < s.next_hour) AS n_unusable,
       close_after IS NULL AS is_open, close AS close_before, close_after
FROM steps s WHERE next_hour > hour + 1"""
