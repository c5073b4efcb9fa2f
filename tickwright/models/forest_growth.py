"""Train a large random forest and store it as a node table, without building full trees on the driver.

Features are binned, as in MLlib. Large nodes are split using histograms aggregated across all
partitions. Once a node is small enough, its rows are shuffled to a single task, which grows the
subtree locally (Panda et al., "PLANET", VLDB 2009). Both strategies choose the same splits. A final
shuffle assembles each tree from its subtrees.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    percentile,
    posexplode,
    sort_array,
    spark_partition_id,
)

from tickwright.models.columns import FEATURES, LABEL, N_CLASSES, WEIGHT
from tickwright.models.splits import (
    LEAF,
    N_BINS,
    NODE_DTYPE,
    Sample,
    Splitter,
    build_histograms,
    make_leaves,
    left_children,
    index_selected_nodes,
)
from tickwright.models.stored_forest import NODE_SCHEMA, StoredForest
from tickwright.sources.storage import cached

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUBTREE_ROWS_SETTING = "spark.tickwright.subtreeRows"
DEFAULT_SUBTREE_ROWS = 250_000

# As in MLlib, bin edges are computed from a sample. The histograms still cover all rows.
_BIN_EDGE_SAMPLE_ROWS = 10_000
_DRAWS_PER_TASK = 4_000_000
# A bin index takes five bits, so three are packed into two bytes for the shuffle.
_BIN_SHIFTS = np.array([0, 5, 10], np.uint16)
# Inverse-CDF lookup from a uniform 16-bit integer to a row's Poisson(1) bootstrap count.
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(n)) for n in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)

_BLOCK_SCHEMA = "block int, cells binary"
_HISTOGRAM_SCHEMA = "tree bigint, histograms binary"
_LEAF_SAMPLE_SCHEMA = "tree bigint, place bigint, cells binary, draws binary"
_SUBTREE_SCHEMA = "tree bigint, nodes binary"

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class _UpperTree:
    """A tree's upper ``nodes``, sorted by position, down to those with at most ``subtree_rows`` rows."""

    splitter: Splitter
    subtree_rows: int
    nodes: np.ndarray
    depth: int = 0

    @property
    def crowded(self) -> np.ndarray:
        """Mask of splittable leaves at the current depth that have too many rows for one task."""
        is_frontier = self.nodes["place"] >= 1 << self.depth
        return (
            is_frontier
            & (self.nodes["counts"].sum(1) > self.subtree_rows)
            & self._may_grow
        )

    @property
    def manageable(self) -> np.ndarray:
        """Mask of splittable leaves that are small enough for one task to grow their subtree."""
        return (self.nodes["counts"].sum(1) <= self.subtree_rows) & self._may_grow

    @property
    def _may_grow(self) -> np.ndarray:
        # The root holds full-table counts until its bootstrap sample has been counted.
        is_splittable = self.splitter.can_split(self.nodes) | (self.nodes["place"] == 1)
        return (self.nodes["feature"] == LEAF) & is_splittable

    def sample(self, block_id: int, rows: np.ndarray, leaf_mask: np.ndarray) -> Sample:
        """Return this tree's bootstrap sample of a block, filtered to the leaves in ``leaf_mask``."""
        rng = np.random.default_rng([self.splitter.seed, block_id])
        sample = Sample.of(
            rows,
            _POISSON_LOOKUP.take(
                rng.integers(0, len(_POISSON_LOOKUP), len(rows), np.uint16)
            ),
        )
        left = left_children(self.nodes)
        for _ in range(self.depth):
            sample = sample._replace(
                slots=left.take(sample.slots) + sample.go_right(self.nodes)
            )
        return sample.moved(index_selected_nodes(leaf_mask).take(sample.slots))

    def with_nodes(self, serialized_nodes: bytes) -> np.ndarray:
        """Return the nodes merged with ``serialized_nodes``, which replace leaves at the same position."""
        nodes = np.concatenate(
            [np.frombuffer(serialized_nodes, NODE_DTYPE), self.nodes]
        )
        return nodes[np.unique(nodes["place"], return_index=True)[1]]


def grow_forest(
    train_df: DataFrame, trees: int, max_depth: int, min_leaf_rows: int, seed: int
) -> StoredForest:
    """Train a random forest on ``train_df``, whose row weights must depend only on the class.

    As in MLlib, the result is determined by the seed and by the partitioning and order of the rows.
    """
    if trees < 1 or min_leaf_rows < 1 or not 0 <= max_depth <= 30:
        raise ValueError("A forest needs a tree, a row per leaf and a depth of 0 to 30")
    spark = train_df.sparkSession
    subtree_rows = int(spark.conf.get(SUBTREE_ROWS_SETTING, str(DEFAULT_SUBTREE_ROWS)))
    class_counts, class_weights = _classes(train_df)
    edges, blocks_df = build_binned_blocks(train_df, int(class_counts.sum()), seed)
    seeds = (
        np.random.SeedSequence(seed % 2**64).generate_state(trees, np.uint64).tolist()
    )
    make_splitter = partial(
        Splitter, len(edges), class_weights, max_depth, min_leaf_rows
    )
    upper_trees = [
        _UpperTree(
            make_splitter(s), subtree_rows, make_leaves(np.array([1]), class_counts)
        )
        for s in seeds
    ]

    with cached(blocks_df):
        while any(upper_tree.crowded.any() for upper_tree in upper_trees):
            upper_trees = _grow_next_level(blocks_df, upper_trees)
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_tasks = max(
            n_partitions, math.ceil(trees * class_counts.sum() / _DRAWS_PER_TASK)
        )
        samples_df = blocks_df.mapInArrow(
            partial(_partition_rows_by_leaf, upper_trees), _LEAF_SAMPLE_SCHEMA
        ).repartition(n_tasks, "tree", "place")
        subtrees_df = samples_df.groupBy("tree", "place").applyInArrow(
            lambda t: _grow_subtree(upper_trees, t), _SUBTREE_SCHEMA
        )
        placeholders_df = spark.range(trees, numPartitions=1).select("id", lit(b""))
        parts_df = subtrees_df.union(placeholders_df).repartition(
            min(n_partitions, trees), "tree"
        )
        nodes_df = parts_df.groupBy("tree").applyInArrow(
            lambda t: _assemble_tree(upper_trees, edges, t), NODE_SCHEMA
        )
        params = {
            "maxDepth": max_depth,
            "minInstancesPerNode": min_leaf_rows,
            "seed": seed,
        }
        return StoredForest.of(nodes_df, len(edges), {"numTrees": trees, **params})


def build_binned_blocks(
    train_df: DataFrame, n_rows: int, seed: int
) -> tuple[np.ndarray, DataFrame]:
    """Return each feature's bin edges and a DataFrame with one block of binned rows per partition."""
    edges = _compute_bin_edges(
        train_df.sample(min(1.0, _BIN_EDGE_SAMPLE_ROWS / n_rows), seed)
    )
    input_df = train_df.select(
        spark_partition_id(), vector_to_array(col(FEATURES)), LABEL
    )
    return edges, input_df.mapInArrow(partial(_bin_partition, edges), _BLOCK_SCHEMA)


def _classes(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and per-row weight of each class."""
    counts = np.zeros(N_CLASSES, np.int64)
    weights = np.zeros(N_CLASSES)
    for label, count, weight in (
        train_df.groupBy(LABEL).agg(F.count("*"), F.max(WEIGHT)).collect()
    ):
        counts[int(label)], weights[int(label)] = count, weight
    return counts, weights


def _compute_bin_edges(sample_df: DataFrame) -> np.ndarray:
    """Compute upper bin edges per feature: quantiles, or midpoints for low-cardinality features."""
    values_df = sample_df.select(posexplode(vector_to_array(col(FEATURES))))
    quantiles_expr = percentile("col", [n / N_BINS for n in range(1, N_BINS)])
    distinct_expr = F.slice(sort_array(collect_set("col")), 1, N_BINS + 1)
    feature_stats = (
        values_df.groupBy("pos").agg(quantiles_expr, distinct_expr).collect()
    )
    edges = np.full((len(feature_stats), N_BINS), np.inf)
    for feature, quantiles, distinct in feature_stats:
        feature_edges = (
            np.unique(quantiles)
            if len(distinct) > N_BINS
            else np.add(distinct[:-1], distinct[1:]) / 2
        )
        edges[feature, : len(feature_edges)] = feature_edges
    return edges


def _bin_partition(edges: np.ndarray, batches: Batches) -> Batches:
    """Encode a partition as one binary block, with each row's bin indices followed by its label."""
    buffers = []
    for block_ids, vectors, labels in (
        batch.columns for batch in batches if batch.num_rows
    ):
        values = vectors.flatten().to_numpy().reshape(-1, len(edges))
        bins = (
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, values.T)
        )
        buffers.append(
            np.column_stack([*bins, labels.to_numpy()]).astype(np.uint8).tobytes()
        )
    if buffers:
        yield pa.record_batch({"block": block_ids[:1], "cells": [b"".join(buffers)]})


def _blocks(
    upper_trees: list[_UpperTree], batches: Batches
) -> Iterator[tuple[int, np.ndarray]]:
    row_width = upper_trees[0].splitter.n_features + 1
    for batch in batches:
        for block_id, buffer in zip(
            batch["block"].to_pylist(), batch["cells"].to_pylist()
        ):
            yield block_id, np.frombuffer(buffer, np.uint8).reshape(-1, row_width)


def _grow_next_level(
    blocks_df: DataFrame, upper_trees: list[_UpperTree]
) -> list[_UpperTree]:
    """Split the oversized nodes of all trees in one pass, collecting only the splits to the driver."""
    histograms_df = blocks_df.mapInArrow(
        partial(_build_histograms, upper_trees), _HISTOGRAM_SCHEMA
    )
    new_nodes = dict(
        histograms_df.groupBy("tree")
        .applyInArrow(lambda t: _split_nodes(upper_trees, t), _SUBTREE_SCHEMA)
        .collect()
    )
    return [
        (
            replace(tree, nodes=tree.with_nodes(new_nodes[i]), depth=tree.depth + 1)
            if i in new_nodes
            else tree
        )
        for i, tree in enumerate(upper_trees)
    ]


def _build_histograms(upper_trees: list[_UpperTree], batches: Batches) -> Batches:
    for block_id, rows in _blocks(upper_trees, batches):
        for tree_id, upper_tree in enumerate(upper_trees):
            if (is_oversized := upper_tree.crowded).any():
                candidates = upper_tree.splitter.candidates(
                    upper_tree.nodes["place"][is_oversized]
                )
                histograms = list(
                    build_histograms(
                        upper_tree.sample(block_id, rows, is_oversized), candidates
                    )
                )
                serialized = np.array(histograms, np.int32).tobytes()
                yield pa.record_batch({"tree": [tree_id], "histograms": [serialized]})


def _split_nodes(upper_trees: list[_UpperTree], histograms: pa.Table) -> pa.Table:
    upper_tree = upper_trees[tree_id := histograms["tree"][0].as_py()]
    positions = upper_tree.nodes["place"][upper_tree.crowded]
    partial_counts = (
        np.frombuffer(value.as_buffer(), np.int32) for value in histograms["histograms"]
    )
    total = sum(counts.astype(float) for counts in partial_counts).reshape(
        -1, N_BINS, N_CLASSES, len(positions)
    )
    nodes = np.concatenate(
        upper_tree.splitter.split(
            positions, upper_tree.splitter.candidates(positions), total
        )
    )
    return pa.table({"tree": [tree_id], "nodes": [nodes.tobytes()]})


def _partition_rows_by_leaf(upper_trees: list[_UpperTree], batches: Batches) -> Batches:
    """Yield sampled rows grouped by block, tree and leaf, for leaves small enough for one task."""
    for block_id, rows in _blocks(upper_trees, batches):
        triples = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 3))).reshape(
            len(rows), -1, 3
        )
        packed = (triples << _BIN_SHIFTS).sum(axis=2, dtype=np.uint16)
        for tree_id, upper_tree in enumerate(upper_trees):
            sample = upper_tree.sample(
                block_id, rows, fits_in_task := upper_tree.manageable
            )
            positions = upper_tree.nodes["place"][fits_in_task]
            order = sample.slots.astype(np.min_scalar_type(len(positions))).argsort(
                kind="stable"
            )
            row_ids, group_ends = (
                sample.starts // rows.shape[1],
                np.bincount(sample.slots).cumsum(),
            )
            leaf_samples = [
                (
                    tree_id,
                    position,
                    packed.take(row_ids[indices], 0).tobytes(),
                    sample.draws[indices].tobytes(),
                )
                for position, indices in zip(
                    positions.tolist(), np.split(order, group_ends)
                )
                if len(indices)
            ]
            if leaf_samples:
                columns = [list(column) for column in zip(*leaf_samples)]
                yield pa.record_batch(columns, ["tree", "place", "cells", "draws"])


def _grow_subtree(upper_trees: list[_UpperTree], leaf_samples: pa.Table) -> pa.Table:
    splitter = upper_trees[tree_id := leaf_samples["tree"][0].as_py()].splitter
    bootstrap_counts = np.frombuffer(
        b"".join(leaf_samples["draws"].to_pylist()), np.uint8
    )
    packed = np.frombuffer(b"".join(leaf_samples["cells"].to_pylist()), np.uint16)
    triples = np.column_stack(
        [(packed >> shift).astype(np.uint8) & (N_BINS - 1) for shift in _BIN_SHIFTS]
    )
    rows = triples.reshape(len(bootstrap_counts), -1)[:, : splitter.n_features + 1]
    nodes = splitter.subtree(
        leaf_samples["place"][0].as_py(), Sample.of(rows, bootstrap_counts)
    )
    return pa.table({"tree": [tree_id], "nodes": [nodes.tobytes()]})


def _assemble_tree(
    upper_trees: list[_UpperTree], edges: np.ndarray, subtrees: pa.Table
) -> pa.Table:
    """Merge a tree's upper nodes with its subtrees, prune it and return a ``NODE_SCHEMA`` table."""
    upper_tree = upper_trees[tree_id := subtrees["tree"][0].as_py()]
    class_weights = upper_tree.splitter.class_weights
    nodes = _prune_tree(
        upper_tree.with_nodes(b"".join(subtrees["nodes"].to_pylist())), class_weights
    )
    weights = nodes["counts"] * class_weights
    is_split = nodes["feature"] != LEAF
    total_weight = weights.sum(1)
    left = left_children(nodes)
    impurity = 1 - ((weights / total_weight[:, None]) ** 2).sum(1)
    weighted_child_impurity = (total_weight * impurity)[left] + (
        total_weight * impurity
    )[left + is_split]
    offsets = np.arange(len(nodes) + 1, dtype=np.int32) * N_CLASSES
    return pa.table(
        {
            "tree": np.full(len(nodes), tree_id, np.int32),
            "node": np.arange(len(nodes), dtype=np.int32),
            "feature": nodes["feature"].copy(),
            "threshold": edges[nodes["feature"], np.minimum(nodes["cut"], N_BINS - 1)],
            "left": left.astype(np.int32),
            "weights": pa.ListArray.from_arrays(offsets, weights.ravel()),
            "n_rows": nodes["counts"].sum(1),
            "impurity": impurity,
            "gain": impurity - weighted_child_impurity / total_weight,
        }
    )


def _prune_tree(nodes: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    """Collapse each subtree whose leaves all predict the same class into a leaf, as MLlib does."""
    predictions = (nodes["counts"] * class_weights).argmax(1)
    is_split = nodes["feature"] != LEAF
    left = left_children(nodes)
    right = left + is_split
    same_prediction = predictions[left] == predictions[right]
    while (
        is_redundant := is_split & same_prediction & ~is_split[left] & ~is_split[right]
    ).any():
        is_split &= ~is_redundant
    nodes[~is_split] = make_leaves(nodes["place"], nodes["counts"])[~is_split]
    parents = np.searchsorted(nodes["place"], nodes["place"] // 2)
    return nodes[is_split[parents] | (nodes["place"] == 1)]
