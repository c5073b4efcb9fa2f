"""Near-duplicate detection with SuperMinHash LSH, exact verification and connected components.

Identical shingle sets are deduplicated first. LSH buckets with the same minimum doc_id are merged,
so a cluster of near duplicates is compared a few times rather than once per band. Buckets are split
into *tiles* of bounded size, and a task processes each tile independently, skipping pairs that are
already in the same component.

In a large bucket, *pivots* are sampled from outside the largest component and replicated to every
tile. The sample grows each iteration until one component remains. Between iterations, sets with too
many exclusive shingles to reach the similarity threshold are pruned, which empties the buckets
caused by widely shared boilerplate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    first,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tickwright.llm import superminhash
from tickwright.llm.arrays import (
    Batches,
    lengths_to_offsets,
    pack,
    find_run_offsets,
    splitmix64_mix,
    iter_text_chunks,
)
from tickwright.llm.corpus import (
    MAX_BROADCAST_IDS,
    deduplicate_by_id,
    text_job,
    select_texts,
    exclude_by_key,
)
from tickwright.llm.hot_keys import join_salted
from tickwright.llm.shingles import distinct_shingles
from tickwright.llm.tiles import Tile, verify_candidates
from tickwright.llm.union_find import DisjointSets
from tickwright.sources.storage import PersistFn, materialize
from tickwright.sources.tables import create_small_dataframe

_SIGNATURE_SCHEMA = "doc_id bigint, size bigint, digest binary, bands array<bigint>"
_SHINGLE_SET_SCHEMA = "doc_id bigint, shingles array<bigint>, sketch array<bigint>"
_EDGE_SCHEMA = "left bigint, right bigint, similarity double"
_POSTING_COLUMNS = ("bucket", "doc_id", "size", "n_own")

# Tile capacity in shingles per set, and also the fixed overhead added to each set's shingle count.
_SET_WEIGHT = 1024
_PIVOT_GROWTH = 8
_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for matching ``shingle_words``-word shingle sets at Jaccard threshold ``percent``.

    The LSH bands and the sketch filter each have a false negative rate of at most ``miss_rate`` at
    the threshold; a larger ``n_slots`` achieves that with fewer false positives. A tile holds up to
    about ``tile_sets`` sets, or fewer if they are large. Tile size affects only performance.
    """

    shingle_words: int = 5
    percent: int = 75
    n_slots: int = 256
    miss_rate: float = 1e-8
    tile_sets: int = 4096

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.tile_sets) < 1:
            raise ValueError(
                "percent must be 1 to 100, and shingle_words and tile_sets positive"
            )
        if self.n_slots < 1 or self.n_slots % superminhash.WORD_BITS:
            raise ValueError(
                f"n_slots must be a positive multiple of {superminhash.WORD_BITS}"
            )


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate groups and the similarity edges that connect them.

    ``groups``: doc_id, n_shingles, component_id, and ``kept``, true for each group's minimum id.

    ``links``: edges ``left`` < ``right`` between distinct shingle sets, each identified by its
    minimum doc_id, with their exact ``similarity``. The edges span every group, but do not cover
    all matching pairs and may contain duplicates.
    """

    groups: DataFrame
    links: DataFrame


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> NearDuplicates:
    """Group documents into connected components, verifying each edge on the full shingle sets.

    Texts are split on whitespace, with A-Z lowercased, and are never truncated. A text shorter than
    one shingle yields a single shingle; a null or blank text yields none and matches nothing. The
    similarity threshold is inclusive. Shingles are compared by 64-bit hashes. Rows with a null id
    are dropped, and duplicate ids resolve to the text that sorts last. Other columns are ignored,
    and empty input returns no rows.
    """
    texts = deduplicate_by_id(select_texts(docs))
    bands = superminhash.choose_band_layout(
        settings.percent / 100, settings.n_slots, settings.miss_rate
    )
    with text_job(docs.sparkSession, "minhash") as persist:
        signature_fn = partial(
            _compute_signatures, settings.shingle_words, settings.n_slots, bands
        )
        signatures = persist(texts.mapInArrow(signature_fn, _SIGNATURE_SCHEMA))
        unique_sets = persist(_deduplicate_sets(signatures))
        postings = persist(_build_lsh_postings(unique_sets))
        shingle_sets = persist(
            _compute_shingle_sets(texts, postings.select("doc_id"), settings)
        )
        components, edges = _resolve_components(
            postings, shingle_sets, settings, persist
        )

        canonical_ids = unique_sets.select("digest", col("doc_id").alias("original"))
        members = join_salted(
            signatures, canonical_ids, "digest", "doc_id", "left"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("original", "doc_id").alias("component_id"),
        )
        groups = components.find(members, "component_id", "doc_id")
        groups = groups.withColumn("kept", col("doc_id") == col("component_id"))
        return NearDuplicates(materialize(groups, "minhash-groups"), edges)


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the row with the minimum id from each ``find_near_duplicates`` group, unchanged."""
    unique_docs = deduplicate_by_id(docs)
    duplicate_ids = (
        find_near_duplicates(unique_docs, settings)
        .groups.where("NOT kept")
        .select("doc_id")
    )
    return exclude_by_key(unique_docs, unique_docs["doc_id"], duplicate_ids)


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, identified by its minimum doc_id."""
    by_digest = signatures.where("size > 0").groupBy("digest", "size")
    return by_digest.agg(F.min("doc_id").alias("doc_id"), first("bands").alias("bands"))


def _build_lsh_postings(unique_sets: DataFrame) -> DataFrame:
    """Build postings for sets that collide in a band, bucketed by the minimum colliding doc_id."""
    banded = unique_sets.select("doc_id", "size", explode("bands").alias("band"))
    bands = banded.groupBy("band").agg(
        F.min("doc_id").alias("bucket"), F.count("*").alias("n")
    )
    postings = join_salted(banded, bands.where("n > 1"), "band", "doc_id")
    return (
        postings.withColumn("n_own", lit(0).cast("bigint"))
        .select(*_POSTING_COLUMNS)
        .distinct()
    )


def _compute_shingle_sets(
    texts: DataFrame, ids: DataFrame, settings: MinHashSettings
) -> DataFrame:
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = broadcast(ids)
    return texts.join(ids, "doc_id", "left_semi").mapInArrow(
        partial(_shingle_batches, settings), _SHINGLE_SET_SCHEMA
    )


def _resolve_components(
    postings: DataFrame,
    shingle_sets: DataFrame,
    settings: MinHashSettings,
    persist: PersistFn,
) -> tuple[DisjointSets, DataFrame]:
    """Iterate until every candidate pair is resolved, then return the components and edges."""
    components = DisjointSets.singletons(shingle_sets.sparkSession)
    edges = create_small_dataframe(shingle_sets.sparkSession, _EDGE_SCHEMA)
    is_first_pass = True
    n_pivots = 1 + settings.tile_sets // _PIVOT_GROWTH
    while postings.count():
        labelled = postings.withColumn("component", col("doc_id"))
        if not is_first_pass:
            labelled = components.find(labelled, "component", "bucket")
            labelled = persist(
                _with_exclusive_shingle_counts(labelled, shingle_sets, persist)
            )
        candidates = persist(_select_candidate_postings(labelled, n_pivots, settings))
        # On the first pass, and in single-tile buckets, every set is compared within its tile.
        is_probe = (col("is_pivot") | lit(is_first_pass) | (col("n_tiles") == 1)).alias(
            "probes"
        )
        tile = explode(_assign_tiles()).alias("tile")
        tiled = candidates.join(shingle_sets, "doc_id").select(
            tile, is_probe, "component", *shingle_sets.columns
        )
        sorted_tiles = tiled.repartition("tile").sortWithinPartitions("tile", "doc_id")
        new_edges = materialize(
            sorted_tiles.mapInArrow(partial(_find_edges, settings), _EDGE_SCHEMA),
            "minhash-links",
        )

        components = components.union(new_edges.drop("similarity"), persist)
        edges = edges.union(new_edges)
        is_unresolved = (
            ~col("is_pivot") & (col("n_tiles") > 1) & (col("n_outside") > n_pivots)
        )
        postings = candidates.where(is_unresolved).select(*_POSTING_COLUMNS)
        n_pivots = n_pivots * _PIVOT_GROWTH
        is_first_pass = False
    return components, edges


def _select_candidate_postings(
    postings: DataFrame, n_pivots: int, settings: MinHashSettings
) -> DataFrame:
    """Keep postings that could still merge components, with about ``n_pivots`` pivots per bucket.

    Pruning uses an upper bound on Jaccard similarity. A set has at least ``n_own`` shingles found
    in no other component of its bucket. These cannot be in its intersection with a set from another
    component, and that set's exclusive shingles enlarge the union.
    """
    tile_capacity = settings.tile_sets * _SET_WEIGHT
    component_stats = postings.groupBy("bucket", "component").agg(
        F.count("*").alias("n_sets"),
        F.sum(col("size") + _SET_WEIGHT).alias("weight"),
        F.min("n_own").alias("least_own"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        (F.sum("n_sets") - F.max("n_sets")).alias("n_outside"),
        F.max(struct("n_sets", "component")).component.alias("largest"),
        ceil(F.sum("weight") / tile_capacity).alias("n_tiles"),
        ceil(F.sum("n_sets") / F.sum("weight") * tile_capacity).alias("sets_per_tile"),
        F.min("least_own").alias("least_own"),
    )
    candidates = join_salted(
        postings, bucket_stats.where("n_outside > 0"), "bucket", "doc_id"
    )
    max_overlap = col("size") - col("n_own")
    min_union = col("size") + col("least_own")
    uniform_hash = xxhash64("doc_id", lit(n_pivots)) / 2.0**64 + 0.5
    sample_size = least("n_outside", lit(n_pivots))
    is_outside_largest = col("component") != col("largest")
    pivot_columns = {
        "is_pivot": is_outside_largest
        & (uniform_hash * col("n_outside") <= sample_size),
        "n_sweeps": ceil(sample_size / col("sets_per_tile")),
    }
    return candidates.where(
        100 * max_overlap >= settings.percent * min_union
    ).withColumns(pivot_columns)


def _assign_tiles() -> Column:
    """Return the keys of the tiles that a posting is replicated to.

    Pivots are split into tile-sized batches (``n_sweeps``). Each batch gets its own copy of the
    bucket's tiles, and its pivots are replicated to all of them.
    """
    n_tiles = col("n_tiles")
    n_batches = col("n_sweeps")
    tile_index, batch_index = (
        pmod(xxhash64("doc_id"), count) for count in (n_tiles, n_batches)
    )

    def tile_key(tile: Column, batch: Column) -> Column:
        return xxhash64("bucket", tile, batch)

    base_keys = transform(
        sequence(lit(0), n_batches - 1), lambda batch: tile_key(tile_index, batch)
    )
    pivot_keys = transform(
        sequence(lit(0), n_tiles - 1), lambda tile: tile_key(tile, batch_index)
    )
    return when(col("is_pivot"), array_union(base_keys, pivot_keys)).otherwise(
        base_keys
    )


def _with_exclusive_shingle_counts(
    postings: DataFrame, shingle_sets: DataFrame, persist: PersistFn
) -> DataFrame:
    """Set ``n_own`` to the number of shingles found in no other component of ``postings``."""
    labelled_sets = persist(
        postings.select("doc_id", "component").distinct().join(shingle_sets, "doc_id")
    )
    exploded = labelled_sets.select(
        "doc_id", "component", explode("shingles").alias("shingle")
    )
    shingle_flags = exploded.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("shared")
    )
    shared = join_salted(
        exploded, shingle_flags.where("shared"), "shingle", "doc_id", "left_semi"
    )
    with_counts = postings.join(shared.groupBy("doc_id").count(), "doc_id", "left")
    return with_counts.withColumn("n_own", col("size") - zeroifnull("count")).drop(
        "count"
    )


def _compute_signatures(
    shingle_words: int, n_slots: int, bands: tuple[int, int], batches: Batches
) -> Batches:
    for chunk in iter_text_chunks(batches):
        shingles, offsets = distinct_shingles(chunk["text"], shingle_words)
        signatures = superminhash.compute_signatures(shingles, offsets, n_slots)
        # Fingerprint each set with two independent sums of its shingle hashes.
        hash_arrays = shingles.view(np.int64), splitmix64_mix(shingles).view(np.int64)
        sums = np.column_stack(
            [np.diff(lengths_to_offsets(hashes)[offsets]) for hashes in hash_arrays]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "size": np.diff(offsets),
                "digest": pack(sums.ravel(), 2 * np.arange(len(offsets))),
                "bands": _to_list_array(superminhash.band_keys(signatures, *bands)),
            }
        )


def _shingle_batches(settings: MinHashSettings, batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        shingles, offsets = distinct_shingles(chunk["text"], settings.shingle_words)
        signatures = superminhash.compute_signatures(
            shingles, offsets, settings.n_slots
        )
        shingle_sets = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
        sketches = _to_list_array(superminhash.sketches(signatures))
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "shingles": shingle_sets, "sketch": sketches}
        )


def _find_edges(settings: MinHashSettings, batches: Batches) -> Batches:
    """Yield the verified edges of a partition, holding one tile in memory at a time."""
    max_distance = superminhash.max_differing_slots(
        settings.percent / 100, settings.n_slots, settings.miss_rate
    )

    def iter_tile_edges(rows: pa.RecordBatch) -> Iterator[dict]:
        doc_ids = rows["doc_id"].to_pylist()
        is_probe = rows["probes"].to_numpy(zero_copy_only=False)
        shingle_sets = rows["shingles"]
        sketches = rows["sketch"].flatten().to_numpy()
        offsets = lengths_to_offsets(shingle_sets.value_lengths())
        components = rows["component"].to_numpy()
        tile = Tile(
            shingle_sets.flatten().to_numpy(),
            offsets,
            sketches.reshape(len(rows), -1),
            components,
        )
        for probe, candidates, scores, is_match in verify_candidates(
            tile, is_probe, settings.percent, max_distance
        ):
            for candidate, similarity in zip(
                candidates[is_match], scores[is_match].tolist()
            ):
                left, right = sorted((doc_ids[probe], doc_ids[candidate]))
                yield {"left": left, "right": right, "similarity": similarity}

    tile_slices = (
        batch.slice(start, stop - start)
        for batch in batches
        for start, stop in pairwise(find_run_offsets(batch["tile"].to_numpy()))
    )
    tiles = (
        pa.concat_batches(list(parts))
        for _, parts in groupby(tile_slices, lambda part: part["tile"][0])
    )
    edges = (edge for rows in tiles for edge in iter_tile_edges(rows))
    while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(edge_batch)


def _to_list_array(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        rows.shape[1] * np.arange(len(rows) + 1), rows.ravel()
    )
