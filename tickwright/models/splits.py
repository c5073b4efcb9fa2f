"""Histogram-based split finding for decision trees, using Gini impurity.

Node IDs (the ``place`` field) use heap indexing: the root is 1, and the children of p are 2p and
2p + 1.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from tickwright.models.columns import N_CLASSES

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_BINS = 32
LEAF = -1
# Rows go right if their ``feature`` bin exceeds ``cut``. ``counts`` are per-class bootstrap counts.
NODE_DTYPE = np.dtype(
    [("place", "i8"), ("feature", "i4"), ("cut", "u1"), ("counts", "i8", N_CLASSES)]
)

# Relative gains below this are floating-point noise.
_MIN_GAIN = 1e-12


class Sample(NamedTuple):
    """A tree's bootstrap sample, where ``slots`` holds each row's index into a list of nodes.

    ``cells`` is the flattened matrix of binned rows, and ``starts`` holds each row's offset in it.
    """

    cells: np.ndarray
    starts: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, sample_counts: np.ndarray) -> "Sample":
        """Build a sample from binned rows (label last), assigning them all to the first node."""
        in_bag = np.flatnonzero(sample_counts > 0)
        row_offsets = in_bag * rows.shape[1]
        slots = np.zeros_like(in_bag)
        return cls(
            rows.ravel(), row_offsets, rows[in_bag, -1], sample_counts[in_bag], slots
        )

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return each row's bin for its node's feature, given one feature per node."""
        return self.cells.take(self.starts + features.take(self.slots))

    def go_right(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the rows that belong to the right child of their node."""
        return self.bins(nodes["feature"]) > nodes["cut"].take(self.slots)

    def moved(self, slots: np.ndarray) -> "Sample":
        """Reassign rows to the node indices in ``slots``, dropping those with a negative index."""
        active = np.flatnonzero(slots >= 0)
        columns = (self.starts, self.labels, self.draws, slots)
        return Sample(self.cells, *(column.take(active) for column in columns))


@dataclass(frozen=True)
class Splitter:
    """Finds the splits for one tree. Counts are integers, so results are order-independent."""

    n_features: int
    class_weights: np.ndarray
    max_depth: int
    min_leaf_rows: int
    seed: int

    def can_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of impure nodes within the depth limit with enough rows for two leaves."""
        counts = nodes["counts"]
        is_impure = (counts > 0).sum(1) > 1
        has_min_rows = counts.sum(1) >= 2 * self.min_leaf_rows
        return (nodes["place"] < 1 << self.max_depth) & is_impure & has_min_rows

    def candidates(self, node_ids: np.ndarray) -> np.ndarray:
        """Sample ``ceil(sqrt(n_features))`` candidate features, returning one column per node."""
        features = np.arange(self.n_features, dtype=np.uint64)[:, None]
        hashes = _mix64(
            _mix64(node_ids.astype(np.uint64) + np.uint64(self.seed)) + features
        )
        return hashes.argsort(axis=0)[: math.ceil(math.sqrt(self.n_features))]

    def split(
        self,
        node_ids: np.ndarray,
        candidates: np.ndarray,
        histograms: Iterable[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes with their best splits, and any resulting children as leaves."""
        nodes = make_leaves(node_ids, 0)
        node_indices = np.arange(len(node_ids))
        best = np.zeros(len(node_ids))
        best_left = np.zeros((len(node_ids), N_CLASSES))
        for features, histogram in zip(candidates, histograms, strict=True):
            left = histogram.cumsum(axis=0)
            right = left[-1] - left
            is_valid = np.minimum(left.sum(1), right.sum(1)) >= self.min_leaf_rows
            purity = (self._purity(left) + self._purity(right)) * is_valid
            cuts = purity.argmax(axis=0)
            improved = np.flatnonzero(purity[cuts, node_indices] > best)
            best[improved], best_left[improved] = (
                purity[cuts[improved], improved],
                left[cuts[improved], :, improved],
            )
            nodes["feature"][improved], nodes["cut"][improved] = (
                features[improved],
                cuts[improved],
            )
            nodes["counts"] = left[-1].T

        has_gain = best > self._purity(nodes["counts"].T) * (1 + _MIN_GAIN)
        is_split = has_gain & self.can_split(nodes)
        child_counts = np.stack([best_left, nodes["counts"] - best_left], axis=1)[
            is_split
        ]
        child_ids = (2 * node_ids[is_split, None] + (0, 1)).ravel()
        nodes[~is_split] = make_leaves(node_ids, nodes["counts"])[~is_split]
        return nodes, make_leaves(child_ids, child_counts.reshape(-1, N_CLASSES))

    def subtree(self, root_id: int, sample: Sample) -> np.ndarray:
        """Grow the subtree at ``root_id`` breadth-first from ``sample`` and return its nodes."""
        node_ids, levels = np.array([root_id]), []
        while len(node_ids):
            candidates = self.candidates(node_ids)
            nodes, children = self.split(
                node_ids, candidates, build_histograms(sample, candidates)
            )
            splittable = self.can_split(children)
            child_slots = np.full((len(nodes), 2), -1)
            child_slots[nodes["feature"] != LEAF] = index_selected_nodes(
                splittable
            ).reshape(-1, 2)
            sample = sample.moved(
                child_slots.take(2 * sample.slots + sample.go_right(nodes))
            )
            node_ids = children["place"][splittable]
            levels = [*levels, nodes, children[~splittable]]
        return np.concatenate(levels)

    def _purity(self, counts: np.ndarray) -> np.ndarray:
        """Return total weight times (1 - Gini impurity). Classes are on the second-to-last axis."""
        weights = counts * self.class_weights[:, None]
        return (weights * weights).sum(-2) / np.maximum(
            weights.sum(-2), np.finfo(float).tiny
        )


def build_histograms(sample: Sample, candidates: np.ndarray) -> Iterator[np.ndarray]:
    """Yield bootstrap counts by bin, class and node for each row of ``candidates``."""
    n_nodes = np.intp(candidates.shape[1])
    offsets_in_bin = sample.labels * n_nodes + sample.slots
    weights = sample.draws.astype(float)
    for features in candidates:
        keys = sample.bins(features) * (N_CLASSES * n_nodes) + offsets_in_bin
        yield np.bincount(keys, weights, N_BINS * N_CLASSES * n_nodes).reshape(
            N_BINS, N_CLASSES, -1
        )


def make_leaves(node_ids: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """Create leaf nodes, with ``cut`` set so that no row goes right."""
    nodes = np.empty(len(node_ids), NODE_DTYPE)
    nodes["place"], nodes["feature"], nodes["cut"], nodes["counts"] = (
        node_ids,
        LEAF,
        N_BINS,
        counts,
    )
    return nodes


def left_children(nodes: np.ndarray) -> np.ndarray:
    """Return each node's left child index, or its own for a leaf. Nodes must be sorted by ID."""
    node_ids = nodes["place"]
    return np.searchsorted(
        node_ids, np.where(nodes["feature"] == LEAF, node_ids, 2 * node_ids)
    )


def index_selected_nodes(is_selected: np.ndarray) -> np.ndarray:
    """Assign consecutive indices to the selected nodes and -1 to the rest."""
    return np.where(is_selected, is_selected.cumsum() - 1, -1)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Hash values with the SplitMix64 finalizer."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))
