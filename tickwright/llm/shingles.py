"""Build each document's set of word shingles, pruned to the shingles shared with other texts.

Shingles are 64-bit digests. They are counted in a single shuffle of packed arrays, and only those
that occur in multiple documents are shuffled back by document id. Texts are never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from tickwright.llm.arrays import (
    Batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack,
    pack_small,
    concat_ranges,
    find_run_offsets,
    splitmix64_mix,
    iter_text_chunks,
    unpack_binary,
    unpack_varints,
)
from tickwright.llm.corpus import get_shuffle_partitions
from tickwright.llm.words import split_words
from tickwright.sources.storage import PersistFn

_BUCKET_SHINGLES = 1 << 20
_MAX_HOT_SHINGLES = 1 << 20

_SET_STATS_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "size", "digest", "check")}
)
_ENTRY_SCHEMA = "bucket int, owners binary, shingles binary"
_COUNTED_ENTRY_SCHEMA = f"{_ENTRY_SCHEMA}, counts binary"
_SET_METADATA_SCHEMA = "bucket int, owners binary, sizes binary, copies binary"
_SHINGLE_SET_SCHEMA = "doc_id bigint, size bigint, shingles binary, counts binary"


@dataclass(frozen=True)
class ShingleSets:
    """The deduplicated shingle sets of a corpus.

    ``members``: each document's set ``size`` and its ``original``, the smallest id with that set.
    ``shared``: the originals with enough shared shingles to be similar to another set, with their
    sorted shared ``shingles`` and the document frequency of each in ``counts``.
    """

    members: DataFrame
    shared: DataFrame


def build_shingle_sets(
    texts: DataFrame, length: int, percent: int, hot_threshold: int, persist: PersistFn
) -> ShingleSets:
    """Build shingle sets for ``texts`` with unique ids; ``percent`` of a set must be shared."""
    stats = persist(
        texts.mapInArrow(
            partial(_compute_set_stats, length), from_arrow_schema(_SET_STATS_SCHEMA)
        )
    )
    sets = stats.where("doc_id IS NOT NULL")
    fingerprint_cols = ["size", "digest", "check"]
    groups = sets.where("size > 0").groupBy(*fingerprint_cols)
    originals = persist(
        groups.agg(F.min("doc_id").alias("original"), count("*").alias("copies"))
    )
    members = sets.join(originals, fingerprint_cols, "left").select(
        "doc_id", "size", coalesce("original", "doc_id").alias("original")
    )

    n_shingles = sets.agg(zeroifnull(F.sum("size"))).first()[0]
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_buckets = n_partitions * (1 + n_shingles // (n_partitions * _BUCKET_SHINGLES))
    hot_shingles = _collect_hot_shingles(stats.where("doc_id IS NULL"), hot_threshold)
    entries = texts.mapInArrow(
        partial(_partition_shingles, length, hot_shingles, n_buckets), _ENTRY_SCHEMA
    )
    counted = _apply_per_bucket(
        entries,
        partial(_count_shared_shingles, hot_shingles, n_buckets),
        _COUNTED_ENTRY_SCHEMA,
    )
    set_metadata = originals.select("original", "size", "copies").mapInArrow(
        partial(_partition_set_metadata, n_buckets), _SET_METADATA_SCHEMA
    )
    doc_buckets = counted.unionByName(set_metadata, allowMissingColumns=True)
    shared = _apply_per_bucket(
        doc_buckets, partial(_assemble_sets, percent), _SHINGLE_SET_SCHEMA
    )
    return ShingleSets(members, persist(shared))


def distinct_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle digests as one flat array with offsets.

    A text with at least one but fewer than ``length`` words produces a single shingle.
    """
    words = split_words(texts)
    vocabulary = words.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
    word_digests = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    padded_offsets = words.offsets + (length - 1) * np.arange(len(words.offsets))
    padded = np.zeros(padded_offsets[-1] + length, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = word_digests[words.ids]
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(length):
        window_hashes = splitmix64_mix(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )

    n_windows = np.maximum(words.counts - length + 1, words.counts > 0)
    shingles = window_hashes[concat_ranges(padded_offsets[:-1], n_windows)]
    offsets = lengths_to_offsets(n_windows)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    run_starts = find_run_offsets(shingles, offsets_to_segment_ids(offsets))[:-1]
    return shingles[run_starts], np.searchsorted(run_starts, offsets)


@dataclass(frozen=True)
class _HotShingles:
    """A bounded, sorted list of the most frequent shingles, with lower bounds on their counts."""

    shingles: np.ndarray
    counts: np.ndarray

    def counts_of(self, shingles: np.ndarray) -> np.ndarray:
        """Look up the count of each shingle, returning zero for those that are not hot."""
        if not len(self.shingles):
            return np.zeros(len(shingles), np.int64)
        indices = np.searchsorted(self.shingles[:-1], shingles)
        return self.counts[indices] * (self.shingles[indices] == shingles)


def _apply_per_bucket(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Distribute buckets evenly across partitions and apply ``func`` to each bucket.

    Buckets are roughly equal in size, and each task holds one in memory at a time.
    """

    def process_partition(batches: Batches) -> Batches:
        runs = (
            batch.slice(start, stop - start)
            for batch in batches
            for start, stop in pairwise(find_run_offsets(batch["bucket"].to_numpy()))
        )
        for _, bucket_runs in groupby(runs, lambda run: run["bucket"][0]):
            yield func(pa.concat_batches(list(bucket_runs)))

    repartitioned = df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "bucket"
    )
    return repartitioned.sortWithinPartitions("bucket").mapInArrow(
        process_partition, schema
    )


def _compute_set_stats(length: int, batches: Batches) -> Batches:
    """Yield one row per document with two checksums that fingerprint its set, then a null-id row
    for each shingle repeated within a chunk: the shingle as ``digest``, its count as ``size``.
    """
    for chunk in iter_text_chunks(batches):
        shingles, offsets = distinct_shingles(chunk["text"], length)
        hash_arrays = shingles.view(np.int64), splitmix64_mix(shingles).view(np.int64)
        checksums = (
            np.diff(lengths_to_offsets(hashes)[offsets]) for hashes in hash_arrays
        )
        yield pa.record_batch(
            [chunk["doc_id"], np.diff(offsets), *checksums], _SET_STATS_SCHEMA
        )
        values, counts = np.unique_counts(shingles.view(np.int64))
        nulls = pa.nulls(np.count_nonzero(counts > 1), pa.int64())
        yield pa.record_batch(
            [nulls, counts[counts > 1], values[counts > 1], nulls], _SET_STATS_SCHEMA
        )


def _collect_hot_shingles(
    partial_counts: DataFrame, hot_threshold: int
) -> _HotShingles:
    totals = partial_counts.groupBy("digest").agg(F.sum("size").alias("count"))
    frequent = totals.where(col("count") >= hot_threshold)
    top = frequent.orderBy(desc("count"), "digest").limit(_MAX_HOT_SHINGLES).toArrow()
    shingles = top["digest"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return _HotShingles(shingles[order], top["count"].to_numpy()[order])


def _hash_to_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (splitmix64_mix(keys) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )


def _pack_buckets(
    buckets: np.ndarray, owners: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Pack one row per bucket. Ids in ``owners`` are delta-encoded, so nearby ids take one byte."""
    order = np.argsort(buckets, kind="stable")
    buckets, owners = buckets[order], owners[order]
    offsets = find_run_offsets(buckets)
    deltas = np.diff(owners, prepend=0)
    deltas[offsets[:-1]] = owners[offsets[:-1]]
    columns = {"owners": deltas} | {
        name: array[order] for name, array in values.items()
    }
    packed = {
        n: (pack if n == "shingles" else pack_small)(v, offsets)
        for n, v in columns.items()
    }
    return pa.record_batch({"bucket": buckets[offsets[:-1]].astype(np.int32)} | packed)


def _decode_doc_ids(batch: pa.RecordBatch) -> np.ndarray:
    deltas, offsets = unpack_varints(batch["owners"])
    prefix_sums = lengths_to_offsets(deltas)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))


def _partition_shingles(
    length: int, hot_shingles: _HotShingles, n_buckets: int, batches: Batches
) -> Batches:
    for chunk in iter_text_chunks(batches):
        shingles, offsets = distinct_shingles(chunk["text"], length)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))
        # Salt hot shingles: they are known to be shared, so their entries need not be co-located.
        salt = doc_ids.view(np.uint64) * (hot_shingles.counts_of(shingles) > 0)
        yield _pack_buckets(
            _hash_to_buckets(shingles + salt, n_buckets), doc_ids, shingles=shingles
        )


def _count_shared_shingles(
    hot_shingles: _HotShingles, n_buckets: int, bucket: pa.RecordBatch
) -> pa.RecordBatch:
    """Attach the count to each entry of a repeated shingle and rebucket it by document id."""
    shingles, _ = unpack_binary(bucket["shingles"], np.uint64)
    distinct, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    lower_bounds = hot_shingles.counts_of(distinct)
    counts = np.where(lower_bounds > 0, -lower_bounds, counts)[inverse]
    is_repeated = counts != 1
    doc_ids = _decode_doc_ids(bucket)[is_repeated]
    values = {"shingles": shingles[is_repeated], "counts": counts[is_repeated]}
    return _pack_buckets(_hash_to_buckets(doc_ids, n_buckets), doc_ids, **values)


def _partition_set_metadata(n_buckets: int, batches: Batches) -> Batches:
    for batch in batches:
        original_ids, sizes, copies = (column.to_numpy() for column in batch.columns)
        yield _pack_buckets(
            _hash_to_buckets(original_ids, n_buckets),
            original_ids,
            sizes=sizes,
            copies=copies,
        )


def _assemble_sets(percent: int, doc_bucket: pa.RecordBatch) -> pa.RecordBatch:
    set_metadata, entries = (
        doc_bucket.filter(doc_bucket[name].is_valid()) for name in ("sizes", "shingles")
    )
    original_ids = _decode_doc_ids(set_metadata)
    sizes, copies = (
        unpack_varints(set_metadata[name])[0] for name in ("sizes", "copies")
    )
    set_indices = (
        pc.index_in(_decode_doc_ids(entries), value_set=pa.array(original_ids))
        .fill_null(-1)
        .to_numpy()
    )
    shingles = unpack_binary(entries["shingles"], np.uint64)[0][set_indices >= 0]
    counts = unpack_varints(entries["counts"])[0][set_indices >= 0]
    set_indices = set_indices[set_indices >= 0]
    # Shingles found only in a text's own duplicates are not shared. Negative counts are lower bounds.
    is_shared = counts != copies[set_indices]
    n_shared = np.bincount(set_indices[is_shared], minlength=len(original_ids))
    is_candidate = 100 * n_shared >= percent * sizes
    selected = np.flatnonzero(is_shared & is_candidate[set_indices])
    selected = selected[np.lexsort((shingles[selected], set_indices[selected]))]
    offsets = lengths_to_offsets(n_shared[is_candidate])
    return pa.record_batch(
        {
            "doc_id": original_ids[is_candidate],
            "size": sizes[is_candidate],
            "shingles": pack(shingles[selected], offsets),
            "counts": pack(np.abs(counts[selected]), offsets),
        }
    )
