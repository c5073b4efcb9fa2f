"""Parity bitmaps: a guaranteed upper bound on the overlap of two sets, using a few bits per element.

Each element flips one bit. Shared elements cancel out when two bitmaps are XORed, so each differing
bit implies an element in only one set. A pair is compared at the bitmap width of its smaller set,
so each set has one bitmap per *level* (the bit length of a set size) that a similar set can have.

See Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations",
Information Systems 2020.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, bit_count, col, length, lit, zip_with

from tickwright.llm.arrays import Batches, unpack_binary
from tickwright.llm.signatures import candidate_size_levels

_BITMAPS_SCHEMA = "doc_id bigint, level bigint, n_elements bigint, bitmap array<bigint>"


def build_parity_bitmaps(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return ``doc_id``, ``level``, ``n_elements`` and ``bitmap`` for each set and level."""
    projected = shingle_sets.select("doc_id", "size", "shingles")
    return projected.mapInArrow(
        partial(_build_bitmap_batches, percent), _BITMAPS_SCHEMA
    )


def get_bitmap_level(size: Column) -> Column:
    """Return a set's bitmap level, which is the bit length of ``size``."""
    return length(F.bin(size)).cast("bigint")


def with_overlap_bound(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``most_shared``, an upper bound on the overlap of each pair.

    ``pairs`` must contain ``left``, ``right`` and the ``level`` of the smaller set.
    """
    joined = pairs
    for side in ("left", "right"):
        side_bitmaps = bitmaps.toDF(side, "level", f"{side}_elements", f"{side}_bitmap")
        joined = joined.join(side_bitmaps, [side, "level"])
    popcounts = zip_with(
        "left_bitmap", "right_bitmap", lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    hamming_distance = aggregate(popcounts, lit(0), lambda acc, x: acc + x)
    n_elements = col("left_elements") + col("right_elements")
    return joined.select(
        *pairs.columns, ((n_elements - hamming_distance) / 2).alias("most_shared")
    )


def _build_bitmap_batches(percent: int, batches: Batches) -> Batches:
    for batch in batches:
        digests, offsets = unpack_binary(batch["shingles"], np.int64)
        doc_ids, sizes = batch["doc_id"].to_pylist(), batch["size"].to_pylist()
        rows = [
            (
                doc_id,
                level,
                len(doc_digests),
                _build_bitmap(doc_digests, max(64, 2 << level)),
            )
            for doc_id, size, doc_digests in zip(
                doc_ids, sizes, np.split(digests, offsets[1:-1])
            )
            for level in candidate_size_levels(size, percent)
        ]
        columns = [list(column) for column in zip(*rows)]
        yield pa.record_batch(columns, ["doc_id", "level", "n_elements", "bitmap"])


def _build_bitmap(digests: np.ndarray, n_bits: int) -> np.ndarray:
    flip_counts = np.bincount((digests >> 16) % n_bits, minlength=n_bits)
    return np.packbits(flip_counts % 2 == 1).view(np.int64)
