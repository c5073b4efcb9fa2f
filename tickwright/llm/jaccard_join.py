"""Near-duplicate document grouping using an exact Jaccard self-join on word shingles.

Identical sets are deduplicated, and the rest are joined on token-combination prefix signatures.
Sets that share a signature are not all paired at once, since thousands of near duplicates would
produce millions of pairs. Instead, each pass verifies a few *pivots* against the other sets,
removes them from the signature's postings and updates the connected components. Later passes skip
pairs within a component. The number of pivots grows with each pass until no signature spans two
components. Every pair is therefore verified, pruned by a bound, or already connected, so the
components match those of the full join.

Candidate pairs for a frequent signature are generated in tiles of bounded size. Their bitmaps are
compared before their sets are fetched, and no pair is verified twice.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickwright.llm.arrays import Batches
from tickwright.llm.bitmaps import (
    get_bitmap_level,
    build_parity_bitmaps,
    with_overlap_bound,
)
from tickwright.llm.components import connected_components
from tickwright.llm.corpus import (
    join_aggregate,
    deduplicate_by_id,
    text_job,
    select_texts,
    exclude_by_key,
)
from tickwright.llm.shingles import build_shingle_sets
from tickwright.llm.signatures import prefix_signatures
from tickwright.sources.storage import PersistFn, materialize
from tickwright.sources.tables import create_small_dataframe

_POSTINGS_SCHEMA = (
    "signature bigint, doc_id bigint, size bigint, reach bigint, leads boolean"
)
_EDGES_SCHEMA = "node bigint, root bigint, similarity double"
_SIGNATURE_BATCH_SIZE = 1 << 18
_INITIAL_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class JoinSettings:
    """Sets of ``shingle_words``-word shingles match at a Jaccard similarity of ``percent`` or more.

    The other settings affect only performance. Shingles in at least ``class_starts[0]`` documents
    are indexed in pairs, from the next threshold in triples, and so on. Shingles in at least
    ``hot_count`` documents are distributed across all tasks during counting. A tile pairs about
    ``tile_sets`` pivots with the same number of sets.
    """

    shingle_words: int = 5
    percent: int = 75
    class_starts: Sequence[int] = (32, 4096)
    hot_count: int = 1024
    tile_sets: int = 1024


@dataclass(frozen=True)
class SimilarPairs:
    """The full join result, with identical sets represented by their lowest id, the ``original``.

    ``members``: doc_id, n_shingles, original and ``n_links``, the number of other matching
    documents, including exact duplicates.
    ``pairs``: matching originals, with ``left`` < ``right``, and their ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the lowest id in its group.

    Text is split on whitespace, with A-Z lowercased. A text shorter than a shingle forms a single
    shingle; a null or blank text has none and matches nothing. The similarity threshold is
    inclusive. Shingles are compared by 64-bit digests. Rows with a null id are dropped, and
    duplicate ids keep the greatest text. Texts are never truncated. Other columns are ignored, and
    empty input returns no rows.
    """
    texts = deduplicate_by_id(select_texts(docs))
    with text_job(docs.sparkSession, "jaccard-join") as persist:
        sets = build_shingle_sets(
            texts, settings.shingle_words, settings.percent, settings.hot_count, persist
        )
        roots = _cluster_similar_sets(sets.shared, settings, persist).withColumnRenamed(
            "node", "original"
        )
        groups = sets.members.join(roots, "original", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("root", "original").alias("component_id"),
        )
        return materialize(groups, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate group, unchanged."""
    unique_docs = deduplicate_by_id(docs)
    groups = find_near_duplicate_groups(unique_docs, settings)
    duplicate_ids = groups.where("doc_id != component_id").select("doc_id")
    return exclude_by_key(unique_docs, unique_docs["doc_id"], duplicate_ids)


def similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarPairs:
    """Return all matching pairs of distinct sets, by the rules of ``find_near_duplicate_groups``.

    Use this to see why documents were grouped, or to evaluate a stricter threshold. Exact
    duplicates add no pairs, but mutually similar near duplicates do, so grouping is far cheaper.
    """
    texts = deduplicate_by_id(select_texts(docs))
    with text_job(docs.sparkSession, "jaccard-join") as persist:
        sets = build_shingle_sets(
            texts, settings.shingle_words, settings.percent, settings.hot_count, persist
        )
        postings = persist(
            sets.shared.mapInArrow(
                partial(_generate_postings, settings), _POSTINGS_SCHEMA
            )
        )
        bitmaps = persist(build_parity_bitmaps(sets.shared, settings.percent))
        candidates = _generate_candidate_pairs(
            _init_singleton_components(postings), settings
        )
        filtered_pairs = _filter_by_overlap_bound(candidates, bitmaps, settings.percent)
        edges = _verified(filtered_pairs, sets.shared, settings.percent)
        pairs = materialize(edges.toDF("left", "right", "similarity"), "similar-pairs")
        members = _with_link_counts(sets.members, pairs, persist)
        return SimilarPairs(materialize(members, "similar-members"), pairs)


def _init_singleton_components(postings: DataFrame) -> DataFrame:
    """Assign each set its own component, and mark postings where ``leads`` is true as pivots."""
    counts = count("*").alias("n_sets"), count_if("leads").alias("n_pivots")
    signature_stats = (
        postings.groupBy("signature").agg(*counts).where("n_sets > 1 AND n_pivots > 0")
    )
    shared_postings = join_aggregate(postings, signature_stats, "signature")
    return shared_postings.withColumns(
        {"component": col("doc_id"), "is_pivot": col("leads")}
    )


def _with_link_counts(
    members: DataFrame, pairs: DataFrame, keep: PersistFn
) -> DataFrame:
    """Add ``n_links``, counting a document's exact duplicates and documents with a similar set."""
    doc_counts = keep(members.groupBy("original").count())
    symmetric_pairs = pairs.select("left", "right").union(pairs.select("right", "left"))
    neighbor_counts = symmetric_pairs.join(
        doc_counts.toDF("right", "count"), "right"
    ).select("left", "count")
    link_counts = (
        doc_counts.union(neighbor_counts)
        .groupBy("original")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    joined_df = join_aggregate(members, link_counts, "original")
    return joined_df.select(
        "doc_id", col("size").alias("n_shingles"), "original", "n_links"
    )


def _cluster_similar_sets(
    sets: DataFrame, settings: JoinSettings, keep: PersistFn
) -> DataFrame:
    """Return the connected components of the similarity graph as (node, root) rows."""
    roots = create_small_dataframe(sets.sparkSession, "node bigint, root bigint")
    postings = keep(
        sets.mapInArrow(partial(_generate_postings, settings), _POSTINGS_SCHEMA)
    )
    bitmaps = keep(build_parity_bitmaps(sets, settings.percent))
    seen_pairs = create_small_dataframe(sets.sparkSession, "left bigint, right bigint")
    n_pivots = 1
    growth_factor = _INITIAL_GROWTH_FACTOR
    while True:
        unresolved = keep(
            _get_unresolved_postings(postings, roots, n_pivots, settings.percent)
        )
        if unresolved.isEmpty():
            return roots
        filtered_pairs = _filter_by_overlap_bound(
            _generate_candidate_pairs(unresolved, settings), bitmaps, settings.percent
        )
        new_pairs = keep(
            filtered_pairs.join(seen_pairs, ["left", "right"], "left_anti")
        )
        seen_pairs = seen_pairs.union(new_pairs.select("left", "right"))
        edges = keep(_verified(new_pairs, sets, settings.percent))
        if not edges.isEmpty():
            roots = connected_components(roots.union(edges.drop("similarity")), keep)
        postings = unresolved.where("NOT is_pivot").select(*postings.columns)
        n_pivots = n_pivots * growth_factor
        growth_factor = growth_factor * 4


def _get_unresolved_postings(
    postings: DataFrame, roots: DataFrame, n_pivots: int, percent: int
) -> DataFrame:
    """Return postings that could still merge components, with about ``n_pivots`` pivots per signature.

    One pivot is the set with the lowest fraction of shingles rarer than the signature, which among
    edited copies is the source document. The others are sampled by a hash of the id that is the
    same for all signatures.
    """
    uniform_hash = xxhash64("doc_id", lit(n_pivots)) / 2.0**64 + 0.5
    rare_fraction = (col("size") - col("reach") + uniform_hash) / col("size")
    labelled_postings = postings.join(
        roots, col("doc_id") == col("node"), "left"
    ).select(*postings.columns, coalesce("root", "doc_id").alias("component"))
    signature_stats = labelled_postings.groupBy("signature").agg(
        count("*").alias("n_sets"),
        (F.min("component") < F.max("component")).alias("is_divided"),
        F.min(rare_fraction).alias("least_oddness"),
        F.min(when(col("leads"), col("size"))).alias("smallest"),
    )
    is_pivot = (rare_fraction == col("least_oddness")) | (
        uniform_hash * col("n_sets") < n_pivots - 1
    )
    return (
        join_aggregate(
            labelled_postings, signature_stats.where("is_divided"), "signature"
        )
        .where(
            _meets_jaccard_threshold(
                col("reach"), col("size") + col("smallest"), percent
            )
        )
        .select(*labelled_postings.columns, is_pivot.alias("is_pivot"), "n_sets")
        .withColumn("n_pivots", least("n_sets", lit(n_pivots)))
    )


def _meets_jaccard_threshold(
    overlap: Column | int, sizes: Column | int, percent: int
) -> Column | bool:
    """Check whether two sets with this ``overlap`` and total size ``sizes`` meet the threshold."""
    return 100 * overlap >= percent * (sizes - overlap)


def _generate_candidate_pairs(postings: DataFrame, settings: JoinSettings) -> DataFrame:
    tiled_pivots = _tile_postings(
        postings.where("is_pivot"), "one", "n_pivots", "n_sets", settings.tile_sets
    )
    tiled_postings = _tile_postings(
        postings, "other", "n_sets", "n_pivots", settings.tile_sets
    )
    pairs = tiled_pivots.join(
        tiled_postings, ["signature", "n_pivots_tile", "n_sets_tile"]
    )
    pivot, other = col("one"), col("other")
    candidates = pairs.where(
        (pivot.component != other.component)
        & when(pivot["size"] <= other["size"], pivot.leads).otherwise(other.leads)
        & _meets_jaccard_threshold(
            least(pivot.reach, other.reach),
            pivot["size"] + other["size"],
            settings.percent,
        )
    )
    left = least(pivot, other)
    right = greatest(pivot, other)
    return candidates.select(
        left.doc_id.alias("left"),
        right.doc_id.alias("right"),
        left.component.alias("node"),
        right.component.alias("root"),
        (pivot["size"] + other["size"]).alias("sizes"),
        get_bitmap_level(least(pivot["size"], other["size"])).alias("level"),
    ).distinct()


def _tile_postings(
    postings: DataFrame,
    side: str,
    hashed_axis: str,
    replicated_axis: str,
    tile_sets: int,
) -> DataFrame:
    """Hash each posting to one tile on ``hashed_axis`` and replicate it along ``replicated_axis``.

    Each axis is the name of a count column. The posting is returned as a struct named ``side``.
    """
    n_buckets, n_replicas = (
        ceil(col(axis) / tile_sets) for axis in (hashed_axis, replicated_axis)
    )
    return postings.select(
        "signature",
        pmod(xxhash64("doc_id"), n_buckets).alias(f"{hashed_axis}_tile"),
        explode(sequence(lit(0), n_replicas - 1)).alias(f"{replicated_axis}_tile"),
        struct("doc_id", "component", "size", "reach", "leads").alias(side),
    )


def _filter_by_overlap_bound(
    candidates: DataFrame, bitmaps: DataFrame, percent: int
) -> DataFrame:
    """Keep candidates whose bitmap-based upper bound on overlap meets the threshold."""
    bounded_pairs = with_overlap_bound(candidates, bitmaps)
    filtered_pairs = bounded_pairs.where(
        _meets_jaccard_threshold(col("most_shared"), col("sizes"), percent)
    )
    return filtered_pairs.select("left", "right", "node", "root")


def _verified(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the component pair and exact similarity of each candidate that meets the threshold."""
    for side in ("left", "right"):
        side_sets = sets.select("doc_id", "size", "shingles").toDF(
            side, f"{side}_size", f"{side}_set"
        )
        candidates = candidates.join(side_sets, side)
    sizes = (col("left_size") + col("right_size")).alias("sizes")
    pairs = candidates.select("node", "root", "left_set", "right_set", sizes)
    return pairs.mapInArrow(partial(_verify_candidate_pairs, percent), _EDGES_SCHEMA)


def _verify_candidate_pairs(percent: int, batches: Batches) -> Batches:
    for batch in batches:
        set_pairs = zip(
            map(_unpack_digests, batch["left_set"]),
            map(_unpack_digests, batch["right_set"]),
        )
        overlaps = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in set_pairs]
        )
        sizes = batch["sizes"].to_numpy()
        similarity = pa.array(overlaps / (sizes - overlaps))
        scored_pairs = batch.select(["node", "root"]).append_column(
            "similarity", similarity
        )
        yield scored_pairs.filter(
            pa.array(_meets_jaccard_threshold(overlaps, sizes, percent))
        )


def _unpack_digests(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.uint64)


def _generate_postings(settings: JoinSettings, batches: Batches) -> Batches:
    """Yield batches of postings for each set's prefix signatures.

    ``leads`` is true if the set can be the smaller of a pair that first matches on this signature.
    """
    parts, n_rows = [], 0
    for batch in batches:
        doc_ids = batch["doc_id"].to_pylist()
        sizes = batch["size"].to_pylist()
        for doc_id, size, tokens, counts in zip(
            doc_ids, sizes, batch["shingles"], batch["counts"]
        ):
            for signatures, max_overlap, is_own_level in prefix_signatures(
                size,
                _unpack_digests(tokens),
                _unpack_digests(counts),
                settings.percent,
                settings.class_starts,
            ):
                doc_columns = (
                    np.full(len(max_overlap), value) for value in (doc_id, size)
                )
                can_be_smaller = (
                    _meets_jaccard_threshold(max_overlap, 2 * size, settings.percent)
                    & is_own_level
                )
                parts.append(
                    (
                        signatures.view(np.int64),
                        *doc_columns,
                        max_overlap,
                        can_be_smaller,
                    )
                )
                n_rows += len(max_overlap)
            if n_rows >= _SIGNATURE_BATCH_SIZE:
                yield _build_postings_batch(parts)
                parts, n_rows = [], 0
    if parts:
        yield _build_postings_batch(parts)


def _build_postings_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(column) for column in zip(*parts)]
    return pa.record_batch(columns, ["signature", "doc_id", "size", "reach", "leads"])
