"""DuckDB SQL fragments shared by the reference queries.

Each table is registered as a view of the same name, and the connection's time zone is UTC.
"""

from collections.abc import Iterable

from tickwright.sources.schemas import MODEL_FEATURES


def parse_timestamp(text: str) -> str:
    """Return SQL that parses an ISO-8601 timestamp with a time zone, yielding null otherwise."""
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS TIMESTAMPTZ), NULL)"


def time_bucket(ts: str, seconds: float, offset: int = 0) -> str:
    """Return SQL for the start of the bucket containing ``ts``, plus ``offset`` buckets."""
    bucket_micros = int(seconds * 1_000_000)
    return f"make_timestamptz((epoch_us({ts}) // {bucket_micros} + {offset}) * {bucket_micros})"


def classify_direction(change: str, threshold: float = 0.005) -> str:
    """Return SQL that classifies a relative change as down (-1), neutral (0) or up (1)."""
    return (
        f"CASE WHEN {change} <= -{threshold} THEN -1 WHEN {change} > {threshold} THEN 1 "
        f"WHEN {change} IS NOT NULL THEN 0 END"
    )


def direction_name(value: str) -> str:
    """Return SQL that maps a direction class to its name."""
    return (
        f"CASE {value} WHEN -1 THEN 'DOWN' WHEN 0 THEN 'NEUTRAL' WHEN 1 THEN 'UP' END"
    )


def all_finite(columns: Iterable[str]) -> str:
    """Return a SQL predicate that checks that all columns are finite."""
    return " AND ".join(f"isfinite({name})" for name in columns)


def last(window_size: int) -> str:
    """Return a trailing frame of ``window_size`` rows over the named window ``w``."""
    return f"(w ROWS {window_size - 1} PRECEDING)"


def rolling(
    aggregate: str, value: str, window_size: int, min_periods: int | None = None
) -> str:
    """Return SQL for a rolling aggregate in row order; null if too few values are non-null."""
    result = f"list_aggregate(list({value}) OVER {last(window_size)}, '{aggregate}')"
    return f"if(count({value}) OVER {last(window_size)} >= {min_periods or window_size}, {result}, NULL)"


def relative_strength_index(delta: str, window_size: int) -> str:
    """Return SQL for the RSI: gains as a percentage of gains plus losses."""
    gains = f"sum(greatest({delta}, 0)) OVER {last(window_size)}"
    losses = f"sum(greatest(-{delta}, 0)) OVER {last(window_size)}"
    return f"100 * {gains} / nullif({gains} + {losses}, 0)"


def with_macd(source: str, partition_key: str, order_by: str, price: str) -> str:
    """Return SQL that adds MACD columns to ``source`` using the standard row-by-row recurrence."""

    def with_ema(query: str, value: str, span: int, alias: str) -> str:
        decay = f"(1 - 2 / {span + 1}::DOUBLE)"
        return f"""
        WITH RECURSIVE numbered AS MATERIALIZED ({query}),
        sums(series, i, weighted, weights) AS (
            SELECT DISTINCT {partition_key}, 0::BIGINT, 0::DOUBLE, 0::DOUBLE FROM numbered
            UNION ALL
            SELECT series, n.i, weighted * {decay} + coalesce({value}, 0),
                   weights * {decay} + ({value} IS NOT NULL)::INT
            FROM sums JOIN numbered n ON n.{partition_key} = series AND n.i = sums.i + 1
        )
        SELECT n.*, weighted / nullif(weights, 0) AS {alias}
        FROM numbered n JOIN sums ON n.{partition_key} = series AND n.i = sums.i"""

    query = f"SELECT *, row_number() OVER (PARTITION BY {partition_key} ORDER BY {order_by}) AS i FROM ({source})"
    query = with_ema(with_ema(query, price, 12, "ema_12"), price, 26, "ema_26")
    query = with_ema(
        f"SELECT *, ema_12 - ema_26 AS macd FROM ({query})", "macd", 9, "macd_signal"
    )
    return f"SELECT * EXCLUDE (i), macd - macd_signal AS macd_histogram FROM ({query})"


VALID_TICKS = f"""
SELECT seq, crypto_id, {parse_timestamp("fetch_timestamp")} AS ts, price_usd AS price,
       coalesce(volume_24h, 0) AS volume_24h
FROM ticks WHERE crypto_id <> '' AND price_usd <> 0"""

CURRENT_CANDLES = """
SELECT * EXCLUDE (load_id) FROM hourly_candles
QUALIFY load_id = max(load_id) OVER (PARTITION BY symbol, ts)"""

COMPLETE_ROWS = f"""
SELECT * REPLACE (target::INT AS target) FROM training_rows
WHERE target IN (-1, 0, 1) AND {all_finite(MODEL_FEATURES)}"""

LAST_HOUR_POINTS = """
SELECT * FROM price_points WHERE ts > (SELECT max(ts) FROM price_points) - INTERVAL 60 MINUTE"""
