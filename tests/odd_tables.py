"""Generate edge-case copies of the tables with synthetic nulls, ties, duplicates and a hot key."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tickwright.sources.schemas import TABLES
from tickwright.sources.tables import table_path

_NON_NULLABLE_COLUMNS = {
    "assets": ("crypto_id", "symbol"),
    "quote_polls": ("poll_id", "fetched_at"),
    "session_polls": ("poll_id", "fetched_at"),
    "tick_messages": ("seq", "received_at"),
    "ticks": ("seq",),
    "ohlcv_responses": ("fetch_id", "symbol", "fetched_at"),
    "ohlc_responses": ("fetch_id", "crypto_id", "fetched_at"),
    "hourly_candles": ("load_id", "symbol", "ts"),
    "training_rows": ("row_id", "ts", "crypto_id"),
    "price_points": (
        "seq",
        "ts",
        "crypto_id",
        "price",
        "market_cap",
        "volume_24h",
        "change_24h",
    ),
    "point_fields": ("seq", "ts", "measurement", "field", "value"),
}
_AT_LEAST_ONCE_TABLES = ("quote_polls", "tick_messages", "metric_samples")

# Fraction of rows to overwrite with each column's last non-null value, creating skew.
_HOT_KEY_FRACTIONS = {
    "assets": {"symbol": 0.1},
    "ticks": {"crypto_id": 0.33, "fetch_timestamp": 0.1},
    "ohlcv_responses": {"symbol": 0.33},
    "hourly_candles": {"symbol": 0.33, "ts": 0.1},
    "training_rows": {"crypto_id": 0.33, "ts": 0.1, "rsi": 0.995, "momentum_5": 0.999},
    "price_points": {"crypto_id": 0.33, "ts": 0.2, "rsi": 0.995, "momentum_5": 0.999},
    "point_fields": {"crypto_id": 0.33, "ts": 0.1},
}


def write_edge_case_tables(source_dir: str, target_dir: str) -> None:
    """Write each table in random row order, with edge cases injected that its schema allows."""
    rng = np.random.default_rng(7)
    for name in TABLES:
        table = pq.read_table(table_path(source_dir, name))
        table = table.group_by(table.column_names, use_threads=False).aggregate([])
        for column, fraction in _HOT_KEY_FRACTIONS.get(name, {}).items():
            table = _overwrite_random_values(
                table, column, table[column].drop_null()[-1], fraction, rng
            )
        if name == "price_points":
            table = _overwrite_random_values(table, "price", 0.0, 0.02, rng)
        non_nullable = _NON_NULLABLE_COLUMNS.get(name, table.column_names)
        for column in (
            column for column in table.column_names if column not in non_nullable
        ):
            table = _overwrite_random_values(table, column, None, 0.02, rng)
        indices = np.arange(table.num_rows)
        if name in _AT_LEAST_ONCE_TABLES:
            indices = np.concatenate(
                [indices, indices[::9], np.full(table.num_rows // 2, 3)]
            )
        pq.write_table(
            table.take(rng.permutation(indices)), table_path(target_dir, name)
        )


def _overwrite_random_values(
    table: pa.Table, column: str, value, fraction: float, rng
) -> pa.Table:
    mask = pa.array(rng.random(table.num_rows) < fraction)
    updated_values = pc.if_else(mask, value, table[column])
    return table.set_column(table.column_names.index(column), column, updated_values)
