"""Digests of id lists that may not fit in a single task's memory."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_list, lit, shiftright, sort_array
from pyspark.sql.pandas.types import to_arrow_schema

from tickwright.llm.arrays import Batches

_RANGE_BITS = 16
_DIGEST_BATCH_SIZE = 10_000


def compute_id_list_digests(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return the hex ``sha256`` of each ``key``'s ``id_col`` values, ascending and comma-joined.

    Ids are assumed to be unique per key. Partial lists are built in parallel over bounded id
    ranges. Hashing is sequential, so each key's parts are then streamed through the hash in order.
    """
    joined_ids = array_join(sort_array(collect_list(id_col)), ",").alias("listed")
    parts = df.groupBy(key, shiftright(id_col, _RANGE_BITS).alias("part")).agg(
        joined_ids
    )
    sorted_parts = parts.repartition(key).sortWithinPartitions(key, "part")
    schema = df.select(key, lit("").alias("sha256")).schema
    return sorted_parts.mapInArrow(
        partial(_hash_id_list_batches, key, to_arrow_schema(schema)), schema
    )


def _hash_id_list_batches(key: str, schema: pa.Schema, batches: Batches) -> Batches:
    groups = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter(key)
    )
    digests = (
        {key: key_value, "sha256": _hash_parts(parts)} for key_value, parts in groups
    )
    while output_rows := list(islice(digests, _DIGEST_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(output_rows, schema)


def _hash_parts(parts: Iterator[dict]) -> str:
    digest = hashlib.sha256(next(parts)["listed"].encode())
    for part in parts:
        digest.update(f",{part['listed']}".encode())
    return digest.hexdigest()
