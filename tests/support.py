"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickwright.sources.schemas import TABLES
from tickwright.sources.tables import create_small_dataframe, table_path

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)

# Subtracting nearly equal numbers loses precision, so these columns use a wider absolute tolerance.
_ABSOLUTE_TOLERANCE = {
    **dict.fromkeys(
        ("macd", "macd_signal", "macd_histogram", "mean_abs_gap", "max_abs_gap"), 1e-9
    ),
    **dict.fromkeys(("bb_position", "p_value", "score", "js_distance"), 1e-9),
}


def timestamp_at(**offset) -> datetime:
    """Return ``START_TIME`` plus the given offset."""
    return START_TIME + timedelta(**offset)


def table(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples in schema order, or from dicts (missing keys become null)."""
    columns = StructType.fromDDL(schema).names
    records = (
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    )
    return create_small_dataframe(spark, schema, *records)


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, sorted by the given columns."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def collect_column(df: DataFrame, column: str, *sort_columns: str) -> list:
    """Collect one column's values, sorted by the given columns."""
    return [row[column] for row in collect_records(df, *sort_columns)]


@contextmanager
def rows_written(output_dir: Path) -> Iterator[list[int]]:
    """Yield a list filled on exit with row counts of Parquet files written under ``output_dir``."""

    def snapshot_files() -> set[tuple[Path, int]]:
        return {
            (file, file.stat().st_mtime_ns) for file in output_dir.rglob("*.parquet")
        }

    existing_files, row_counts = snapshot_files(), []
    yield row_counts
    row_counts.extend(
        pq.read_metadata(file).num_rows for file, _ in snapshot_files() - existing_files
    )


def delete_last_commit(checkpoint: Path) -> None:
    """Simulate a stream that crashed after writing its last batch but before committing it."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_normalized_schema(actual) == _get_normalized_schema(expected)
    assert actual.num_rows == expected.num_rows
    key_columns = [
        name
        for name, dtype in _get_normalized_schema(actual)
        if dtype not in ("double", "list")
    ]
    sort_keys = [(name, "ascending") for name in key_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for index, (actual_value, expected_value) in enumerate(pairs):
            if not _is_close(
                actual_value, expected_value, _ABSOLUTE_TOLERANCE.get(name, 1e-13)
            ):
                row = actual.select(key_columns).slice(index, 1).to_pylist()
                raise AssertionError(
                    f"{name} is {actual_value!r} instead of {expected_value!r} in {row}"
                )


def _get_normalized_schema(arrow_table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_timestamp(dtype):
            return "timestamp"
        return "list" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, normalize_type(field.type)) for field in arrow_table.schema]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected
