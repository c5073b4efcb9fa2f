"""Distributed union-find on DataFrames, for graphs with too many edges to fit on one machine.

Each task runs union-find on its partition of the edges. Every root is then attached to the smallest
root that any task found for it, paths are compressed by pointer jumping, and edges that still join
two trees go to the next iteration. The number of such trees at least halves every two iterations.
"""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce

from tickwright.llm.arrays import Batches
from tickwright.llm.corpus import MAX_BROADCAST_IDS
from tickwright.llm.hot_keys import join_salted
from tickwright.sources.storage import PersistFn
from tickwright.sources.tables import create_small_dataframe

_PARENT_SCHEMA = "node bigint, parent bigint"
_MAX_BUFFERED_BATCHES = 100


@dataclass(frozen=True)
class DisjointSets:
    """Persisted ``parents`` of ``size`` nodes. A root is its set's smallest id and has no row."""

    parents: DataFrame
    size: int

    @classmethod
    def singletons(cls, spark: SparkSession) -> "DisjointSets":
        """Create the initial state, with every id in its own set."""
        return cls(create_small_dataframe(spark, _PARENT_SCHEMA), 0)

    def find(self, df: DataFrame, node_col: str, salt_col: str) -> DataFrame:
        """Replace the ids in ``node_col`` with their roots.

        ``salt_col`` is used to salt the join and should vary across rows with the same id.
        """
        parents = self.parents.toDF(node_col, "_parent")
        if self.size <= MAX_BROADCAST_IDS:
            joined = df.join(broadcast(parents), node_col, "left")
        else:
            joined = join_salted(df, parents, node_col, salt_col, "left")
        return joined.withColumn(node_col, coalesce("_parent", node_col)).select(
            *df.columns
        )

    def union(self, edges: DataFrame, persist: PersistFn) -> "DisjointSets":
        """Return the sets merged along ``edges``, a persisted two-column DataFrame of id pairs."""
        sets, edges = self, edges.toDF("one", "other")
        while True:
            roots = sets.find(sets.find(edges, "one", "other"), "other", "one")
            edges = persist(roots.where("one != other").distinct())
            if edges.isEmpty():
                return sets
            min_parents = (
                edges.mapInArrow(_union_edges, _PARENT_SCHEMA)
                .groupBy("node")
                .agg(F.min("parent"))
            )
            merged = _compress_paths(
                persist(min_parents.toDF("node", "parent")), persist
            )
            if sets.size:
                reparented = merged.find(sets.parents, "parent", "node")
                merged = DisjointSets(
                    persist(reparented.union(merged.parents)), sets.size + merged.size
                )
            sets = merged


def _compress_paths(parents: DataFrame, persist: PersistFn) -> DisjointSets:
    """Apply pointer jumping until every node points directly to its root."""
    trees = DisjointSets(parents, parents.count())
    while (
        not trees.parents.select("parent")
        .distinct()
        .intersect(parents[["node"]])
        .isEmpty()
    ):
        trees = DisjointSets(
            persist(trees.find(trees.parents, "parent", "node")), trees.size
        )
    return trees


def _union_edges(batches: Batches) -> Batches:
    """Run local union-find with path compression on bounded chunks of edges; yield parent rows."""
    batches = iter(batches)
    while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.concat_batches(chunk).columns]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        parents = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            endpoints = parents[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        has_parent = nodes != nodes[parents]
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[parents[has_parent]]}
        )
