"""Small synthetic corpora and pure Python reference implementations of word tokenization."""

import random
import re

import pyarrow.parquet as pq

from tests.support import collect_records, table
from tickwright.llm.corpus import TABLE_SCHEMAS
from tickwright.sources.tables import table_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size",
    "offset",
    "kept",
    "n_words",
    "score",
    "host",
    "blob",
    "count",
    "word",
    "marks",
    "copies",
    "component_id",
    "license",
    "spans",
    "row",
    "col",
    "verdict",
    "_range",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO",
    "one two",
    "É é İ ß 😀 x y",
    "a\x00b \x1f c",
    "same " * 30,
    "x" * 50_000,
)


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> str:
    """Return ``n_words`` random words separated by spaces."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def documents(spark, rows):
    """Build a documents DataFrame from dicts or texts. Texts get their zero-based index as ID."""
    rows = (
        r if isinstance(r, dict) else {"doc_id": n, "text": r}
        for n, r in enumerate(rows)
    )
    return table(spark, TABLE_SCHEMAS["documents"], rows)


def with_conflicting_columns(df):
    """Add columns whose names could collide with an operator's internal columns."""
    return df.selectExpr(
        "*",
        *(f"map('clutter', 1) AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b")),
    )


def collect_by_id(df, key: str = "doc_id") -> dict:
    """Collect rows as dicts keyed by ID, asserting that the IDs are unique."""
    records = collect_records(df)
    assert len({row[key] for row in records}) == len(records)
    return {row[key]: row for row in records}


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def write_tables(output_dir, **tables) -> str:
    """Write each DataFrame as a Parquet table under ``output_dir`` and return that path."""
    for name, df in tables.items():
        df.write.parquet(table_path(str(output_dir), name))
    return str(output_dir)
