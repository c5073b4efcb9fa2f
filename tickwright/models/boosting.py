"""Distributed histogram-based gradient boosting for large datasets.

The algorithm follows MLlib: the first tree fits labels of -1 and 1, later trees fit the gradient of
the logistic loss, and splits minimize variance. MLlib processes every row as an object for each
level of each tree. This module stores one-byte bins in columnar form and splits a level for all
classes in a single job.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row

from tickwright.concurrency import run_concurrently
from tickwright.models.columns import N_CLASSES
from tickwright.models.forest_growth import build_binned_blocks
from tickwright.models.splits import LEAF, N_BINS
from tickwright.models.stored_forest import (
    write_ensemble_metadata,
    write_trees_metadata,
)
from tickwright.sources import storage

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each task holds the histograms for an entire level in memory, about 10 KB per node.
MAX_DEPTH = 12

_ROWS_PER_CHUNK = 32_768
_NODES_PER_TASK = 256
_ROUNDS_PER_CHECKPOINT = 10
# Residuals are rounded to multiples of this value so their sums are exact and order-independent.
_RESIDUAL_PRECISION = 2.0**-24

# Rows go to node ``left + 1`` if their bin for ``feature`` exceeds ``cut``; leaves point to themselves.
# A ``tally`` stores the row count in its real part and the residual sum in its imaginary part.
_NODE_DTYPE = np.dtype(
    [("feature", "i4"), ("cut", "u1"), ("left", "i4"), ("tally", "c16")]
)
_SPLIT_DTYPE = np.dtype(
    [("feature", "i4"), ("cut", "u1"), ("left_tally", "c16"), ("tally", "c16")]
)
_MLLIB_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)

# A batch of rows for one class: the class index, bins by feature, one-vs-rest labels (-1 or 1), and
# the current ensemble's margins (None before the first tree).
Chunk = tuple[int, np.ndarray, np.ndarray, np.ndarray | None]


def boost_trees(
    train_df: DataFrame,
    iterations: int,
    max_depth: int,
    learning_rate: float,
    seed: int,
) -> list[GBTClassificationModel]:
    """Train a one-vs-rest ensemble for each class and return them as standard MLlib models."""
    if iterations < 1 or not 0 <= max_depth <= MAX_DEPTH or not 0 < learning_rate <= 1:
        raise ValueError(
            f"Boosting needs a round, a depth of 0 to {MAX_DEPTH}, a rate in (0, 1]"
        )
    spark = train_df.sparkSession
    rate = float(learning_rate)
    edges, blocks_df = build_binned_blocks(train_df, train_df.count(), seed)
    weights = [1.0] + [rate] * (iterations - 1)
    params = {
        "maxIter": iterations,
        "maxDepth": max_depth,
        "stepSize": rate,
        "seed": seed,
    }

    with storage.cached(blocks_df):
        class_rdds = [
            blocks_df.rdd.flatMap(partial(_iter_chunks, len(edges), i))
            for i in range(N_CLASSES)
        ]
        rounds = _run_boosting_rounds(
            spark.sparkContext.union(class_rdds), weights, max_depth
        )

        def build_model(index: int) -> GBTClassificationModel:
            trees = [round_trees[index] for round_trees in rounds]
            path = storage.new_scratch_path(spark, "boosted")
            sum_squares = class_rdds[index].mapPartitions(
                partial(_sum_squared_residuals, trees, weights, max_depth)
            )
            nodes = sum_squares.reduceByKey(add).flatMap(
                lambda pair: _serialize_tree(trees, edges, *pair)
            )
            spark.createDataFrame(nodes, _MLLIB_NODE_SCHEMA).write.parquet(
                f"{path}/data"
            )
            uid = path.rpartition("/")[2]
            write_trees_metadata(
                spark, path, "regression.DecisionTreeRegressionModel", uid, weights
            )
            metadata = {"numFeatures": len(edges), "numTrees": iterations}
            model_class = "classification.GBTClassificationModel"
            write_ensemble_metadata(
                spark,
                path,
                model_class,
                uid,
                params | {"impurity": "variance"},
                **metadata,
            )
            return GBTClassificationModel.load(path)

        return run_concurrently(spark, build_model, range(N_CLASSES))


def _run_boosting_rounds(
    chunks: RDD, weights: list[float], max_depth: int
) -> list[list[np.ndarray]]:
    """Run one boosting round per weight and return the trees, indexed by round and class."""
    rounds, cached_rdds = [], []
    try:
        for round_index, weight in enumerate(weights):
            cached_rdds.append(chunks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            # Truncate the lineage: every task includes all trees grown since the last checkpoint.
            if round_index and round_index % _ROUNDS_PER_CHECKPOINT == 0:
                chunks.checkpoint()
            rounds.append(_grow_trees(chunks, max_depth))
            if round_index:
                cached_rdds.pop(0).unpersist()
            chunks = chunks.map(partial(_update_chunk, rounds[-1], weight, max_depth))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return rounds


def _grow_trees(chunks: RDD, max_depth: int) -> list[np.ndarray]:
    """Grow one tree per class, level by level, collecting only the splits to the driver."""
    trees = [_make_leaves(0, np.zeros(1)) for _ in range(N_CLASSES)]
    frontiers = [range(1)] * N_CLASSES
    for depth in range(max(1, max_depth)):
        groups = [
            (i, first)
            for i, frontier in enumerate(frontiers)
            for first in frontier[::_NODES_PER_TASK]
        ]
        if not groups:
            break
        histograms = chunks.mapPartitions(
            partial(_build_histograms, trees, frontiers, groups, depth)
        )
        best_splits = (
            histograms.partitionBy(len(groups), int)
            .mapPartitions(_find_best_splits)
            .collect()
        )
        for (index, first), splits in zip(groups, best_splits, strict=True):
            trees[index] = _apply_splits(trees[index], first, splits, depth < max_depth)
        frontiers = [
            range(frontier.stop, len(tree)) for frontier, tree in zip(frontiers, trees)
        ]
    return trees


def _make_leaves(first: int, stats: np.ndarray) -> np.ndarray:
    nodes = np.empty(len(stats), _NODE_DTYPE)
    nodes["feature"], nodes["cut"], nodes["tally"] = LEAF, N_BINS, stats
    nodes["left"] = first + np.arange(len(stats))
    return nodes


def _apply_splits(
    tree: np.ndarray, first: int, splits: np.ndarray, can_split: bool
) -> np.ndarray:
    """Return a copy of ``tree`` with ``splits`` applied to the leaves starting at ``first``."""
    tree = tree.copy()
    is_split = (splits["feature"] != LEAF) & can_split
    tree["tally"][first : first + len(splits)] = splits["tally"]
    parents = first + np.flatnonzero(is_split)
    splits = splits[is_split]
    tree["feature"][parents], tree["cut"][parents] = splits["feature"], splits["cut"]
    tree["left"][parents] = len(tree) + 2 * np.arange(len(parents))
    child_stats = np.column_stack(
        [splits["left_tally"], splits["tally"] - splits["left_tally"]]
    )
    return np.concatenate([tree, _make_leaves(len(tree), child_stats.ravel())])


def _iter_chunks(n_features: int, index: int, block: Row) -> Iterator[Chunk]:
    rows = np.frombuffer(block.cells, np.uint8).reshape(-1, n_features + 1)
    for start in range(0, len(rows), _ROWS_PER_CHUNK):
        columns = rows[start : start + _ROWS_PER_CHUNK].T
        yield index, columns[:-1].copy(), np.where(columns[-1] == index, 1, -1).astype(
            "i1"
        ), None


def _compute_residuals(labels: np.ndarray, margins: np.ndarray | None) -> np.ndarray:
    if margins is None:
        return labels.astype(float)
    return (
        np.rint((labels - np.tanh(margins)) * (2 / _RESIDUAL_PRECISION))
        * _RESIDUAL_PRECISION
    )


def _traverse_tree(tree: np.ndarray, depth: int, bins: np.ndarray) -> np.ndarray:
    """Return the index of the node each row reaches after ``depth`` steps."""
    row_ids = np.arange(bins.shape[1])
    offsets = np.maximum(tree["feature"], 0).astype(np.intp) * len(row_ids)
    split_bins = tree["cut"].copy()
    left = tree["left"].astype(np.intp)
    node_ids = np.zeros_like(row_ids)
    for _ in range(depth):
        node_ids = left.take(node_ids) + (
            bins.take(offsets.take(node_ids) + row_ids) > split_bins.take(node_ids)
        )
    return node_ids


def _update_margins(
    before: np.ndarray | None, tree: np.ndarray, weight: float, leaf_ids: np.ndarray
) -> np.ndarray:
    deltas = (weight * (tree["tally"].imag / tree["tally"].real)).take(leaf_ids)
    return deltas if before is None else before + deltas


def _update_chunk(
    trees: list[np.ndarray], weight: float, depth: int, chunk: Chunk
) -> Chunk:
    index, bins, labels, margins = chunk
    leaf_ids = _traverse_tree(trees[index], depth, bins)
    return index, bins, labels, _update_margins(margins, trees[index], weight, leaf_ids)


def _build_histograms(
    trees: list[np.ndarray],
    newest: list[range],
    groups: list[tuple[int, int]],
    depth: int,
    chunks: Iterable[Chunk],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a partition's (feature, node, bin) histograms for each group of ``newest`` nodes."""
    histograms = {}
    for index, bins, labels, margins in chunks:
        # Slot 0 collects rows that already reached a leaf at an earlier level.
        if index not in histograms:
            histograms[index] = np.zeros(
                (len(bins), len(newest[index]) + 1, N_BINS), complex
            )
        slots = np.maximum(
            _traverse_tree(trees[index], depth, bins) - newest[index].start + 1, 0
        )
        offsets = slots * N_BINS
        row_stats = 1 + 1j * _compute_residuals(labels, margins)
        for histogram, column in zip(histograms[index], bins):
            np.add.at(histogram.reshape(-1), offsets + column, row_stats)
    for group_id, (index, first) in enumerate(groups):
        if index in histograms:
            slot = first - newest[index].start + 1
            yield group_id, histograms[index][:, slot : slot + _NODES_PER_TASK]


def _gains(left: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Return the variance reduction from splitting off ``left``, or 0 if either child is empty."""
    right = whole - left
    mean_diff = left.imag / np.maximum(left.real, 1) - right.imag / np.maximum(
        right.real, 1
    )
    return left.real * right.real * (mean_diff / whole.real) ** 2


def _find_best_splits(
    counted: Iterable[tuple[int, np.ndarray]],
) -> Iterator[np.ndarray]:
    left = sum(histogram for _, histogram in counted).cumsum(axis=2)
    totals = left[0, :, -1]
    node_ids = np.arange(left.shape[1])
    gains = _gains(left, totals[:, None])
    features = gains.max(axis=2).argmax(axis=0)
    split_bins = gains[features, node_ids].argmax(axis=1)
    splits = np.empty(len(node_ids), _SPLIT_DTYPE)
    splits["feature"] = np.where(
        gains[features, node_ids, split_bins] > 0, features, LEAF
    )
    splits["cut"], splits["left_tally"], splits["tally"] = (
        split_bins,
        left[features, node_ids, split_bins],
        totals,
    )
    yield splits


def _sum_squared_residuals(
    trees: list[np.ndarray], weights: list[float], depth: int, chunks: Iterable[Chunk]
) -> Iterator[tuple[int, np.ndarray]]:
    """Sum squared residuals per leaf for one class's trees; split finding does not need these."""
    sums = [np.zeros(len(tree)) for tree in trees]
    for _, bins, labels, margins in chunks:
        for tree, weight, tree_sums in zip(trees, weights, sums):
            leaf_ids = _traverse_tree(tree, depth, bins)
            tree_sums += np.bincount(
                leaf_ids, _compute_residuals(labels, margins) ** 2, len(tree)
            )
            margins = _update_margins(margins, tree, weight, leaf_ids)
    return enumerate(sums)


def _serialize_tree(
    trees: list[np.ndarray],
    edges: np.ndarray,
    number: int,
    leaf_sum_squares: np.ndarray,
) -> Iterator[tuple]:
    """Yield a tree's nodes as ``_MLLIB_NODE_SCHEMA`` rows, children before their parents."""
    tree = trees[number]
    sum_squares = leaf_sum_squares.tolist()
    gains = _gains(tree["tally"][tree["left"]], tree["tally"]).tolist()
    for node, (feature, split_bin, left, stats) in reversed(
        list(enumerate(tree.tolist()))
    ):
        split = -1.0, -1, -1, (LEAF, [], -1)
        if feature != LEAF:
            sum_squares[node] = sum_squares[left] + sum_squares[left + 1]
            split = (
                gains[node],
                left,
                left + 1,
                (feature, [edges[feature, split_bin].item()], -1),
            )
        n_rows, mean = stats.real, stats.imag / stats.real
        variance = sum_squares[node] / n_rows - mean**2
        moments = [n_rows, stats.imag, sum_squares[node]]
        yield number, (node, mean, variance, moments, int(n_rows), *split)
