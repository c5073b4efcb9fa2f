"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. Each step is a min
with partial aggregation and a join that Spark can split on skew, so no single task has to collect
all of a node's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from tickwright.llm.corpus import join_aggregate
from tickwright.sources.storage import PersistFn


def connected_components(edges: DataFrame, persist: PersistFn) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given a materialized two-column edge list.

    The root is the minimum id in the component and has no row of its own.
    """
    endpoints = greatest(*edges.columns), least(*edges.columns)
    edges = edges.select(*endpoints).toDF("node", "root").where("node != root")
    while True:
        edges = persist(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = (("node", "root"), ("root", "node"))
    pairs = (
        struct(col(src).alias("centre"), col(dst).alias("other"))
        for src, dst in directions
    )
    return edges.select(inline(array(*pairs)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("centre")
    degrees = by_node.agg(F.min("other").alias("least"), count("*").alias("degree"))
    return degrees.where("least < centre AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum id in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    relinked = join_aggregate(edges, min_neighbours, "root", "left")
    return relinked.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum id among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    relinked = join_aggregate(edges, min_neighbours, "node").select(
        source_node, "least"
    )
    return relinked.toDF("node", "root").distinct()
