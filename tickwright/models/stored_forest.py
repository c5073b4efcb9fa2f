"""A random forest backed by a table with one row per node, in MLlib's persistence format.

MLlib represents each node as several objects, on the driver and again in every task. Here, tasks
pack the trees into arrays of about ten bytes per node, and only those are broadcast for scoring.
"""

import json
import pickle
import sys
import time
from collections.abc import Mapping, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    get,
    greatest,
    lit,
    struct,
    when,
)

from tickwright.models.columns import FEATURES, N_CLASSES, PROBABILITY, WANTED
from tickwright.sources import storage
from tickwright.sources.tables import create_small_dataframe

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A leaf has a negative ``feature``. The right child's ID is ``left + 1``.
NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, left int, weights array<double>, "
    "n_rows bigint, impurity double, gain double"
)

_TREES_PER_BROADCAST = 25
_FIXED_SETTINGS = {
    "featureSubsetStrategy": "sqrt",
    "rawPredictionCol": "",
    "predictionCol": "",
}


class _Tree(NamedTuple):
    """A compact tree representation for scoring.

    Thresholds and class probabilities are dictionary-encoded. A leaf is its own left child.
    """

    number: int
    features: np.ndarray
    left: np.ndarray
    thresholds: np.ndarray
    threshold_of: np.ndarray
    shares: np.ndarray
    shares_of: np.ndarray


class StoredForest(Transformer, HasFeaturesCol):
    """Adds ``PROBABILITY``, matching an MLlib forest with the same ``nodes`` and ``settings``."""

    def __init__(
        self, nodes: DataFrame, n_features: int, settings: Mapping[str, object]
    ):
        super().__init__()
        self.nodes = nodes
        self.n_features = n_features
        self.settings = dict(settings)
        self._broadcasts: list[Broadcast] = []

    @classmethod
    def of(
        cls, nodes: DataFrame, n_features: int, settings: dict[str, object]
    ) -> "StoredForest":
        """Build a forest from ``NODE_SCHEMA`` rows and materialize it to shared storage."""
        is_split = col("feature") >= 0
        thresholds = F.slice(array("threshold"), 1, is_split.cast("int"))
        split = struct(
            col("feature").alias("featureIndex"),
            thresholds.alias("leftCategoriesOrThreshold"),
            lit(-1).alias("numCategories"),
        )
        node_data = struct(
            col("node").alias("id"),
            (array_position("weights", array_max("weights")) - 1.0).alias("prediction"),
            "impurity",
            col("weights").alias("impurityStats"),
            col("n_rows").alias("rawCount"),
            when(is_split, col("gain")).otherwise(-1.0).alias("gain"),
            when(is_split, col("left")).otherwise(-1).alias("leftChild"),
            when(is_split, col("left") + 1).otherwise(-1).alias("rightChild"),
            split.alias("split"),
        )
        forest_df = nodes.select(
            col("tree").alias("treeID"), node_data.alias("nodeData")
        )
        return cls(
            storage.materialize(forest_df, "forest"),
            n_features,
            settings | _FIXED_SETTINGS,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StoredForest":
        """Load a saved forest eagerly, so that a corrupt one fails fast."""
        meta = DefaultParamsReader.loadMetadata(path, spark)
        forest = cls(
            spark.read.parquet(f"{path}/data"), meta["numFeatures"], meta["paramMap"]
        )
        forest._broadcast_trees()
        return forest

    def save(self, path: str) -> None:
        """Save to a new directory that MLlib can load as a ``RandomForestClassificationModel``."""
        spark = self.nodes.sparkSession
        n_trees = self.getNumTrees
        self.nodes.write.parquet(f"{path}/data")
        kind = "classification.DecisionTreeClassificationModel"
        write_trees_metadata(spark, path, kind, self.uid, [1.0] * n_trees)
        kind = "classification.RandomForestClassificationModel"
        sizes = {
            "numFeatures": self.n_features,
            "numClasses": N_CLASSES,
            "numTrees": n_trees,
        }
        settings = self.settings | {"impurity": "gini"}
        write_ensemble_metadata(spark, path, kind, self.uid, settings, **sizes)

    @property
    def getNumTrees(self) -> int:
        """The number of trees. Named to match the MLlib API."""
        return self.settings["numTrees"]

    @property
    def featureImportances(self) -> DenseVector:
        """The normalized impurity decrease per feature, averaged over trees that have a split."""
        weight = aggregate("impurityStats", lit(0.0), lambda acc, x: acc + x)
        splits = self.nodes.select("treeID", "nodeData.*").where("leftChild >= 0")
        gains = splits.groupBy("treeID", "split.featureIndex").agg(
            F.sum(col("gain") * weight)
        )
        decreases = np.zeros((self.getNumTrees, self.n_features))
        for tree_id, feature, decrease in gains.collect():
            decreases[tree_id, feature] = decrease
        return DenseVector(_normalize(_normalize(decreases).sum(axis=0)))

    def _transform(self, df: DataFrame) -> DataFrame:
        broadcasts = self._broadcast_trees()
        n_features = self.n_features
        max_depth = self.settings["maxDepth"]

        @arrow_udf("array<double>")
        def predict_udf(vectors: pa.Array) -> pa.Array:
            trees = sorted(
                _Tree(*arrays) for batch in broadcasts for arrays in batch.value
            )
            return _predict_probabilities(trees, n_features, max_depth, vectors)

        values = vector_to_array(col(FEATURES))
        if WANTED in df.columns:
            values = when(col(WANTED), values)
        return df.withColumn(PROBABILITY, array_to_vector(predict_udf(values)))

    def _broadcast_trees(self) -> list[Broadcast]:
        """Broadcast the trees once, in batches to limit Python memory use on the driver."""
        if self._broadcasts:
            return self._broadcasts
        spark = self.nodes.sparkSession
        broadcasts = []
        n_trees = 0
        nodes = self.nodes.select("treeID", "nodeData.*").select(
            "treeID",
            "id",
            greatest("split.featureIndex", lit(0)).alias("feature"),
            greatest("leftChild", "id").alias("left"),
            coalesce(get("split.leftCategoriesOrThreshold", 0), lit(np.inf)).alias(
                "limit"
            ),
            *(
                col("impurityStats")[index].alias(f"class_{index}")
                for index in range(N_CLASSES)
            ),
        )
        with storage.temporary_tables(spark, "trees") as materialize:
            trees_df = materialize(
                nodes.groupBy("treeID").applyInArrow(_serialize_tree, "tree binary")
            )
            trees = (pickle.loads(row.tree) for row in trees_df.toLocalIterator())
            while batch := list(islice(trees, _TREES_PER_BROADCAST)):
                broadcasts.append(spark.sparkContext.broadcast(batch))
                n_trees += len(batch)
        if n_trees != self.getNumTrees:
            raise ValueError(
                f"Only {n_trees} of the forest's {self.getNumTrees} trees are stored"
            )
        self._broadcasts = broadcasts
        return broadcasts


def save_stages(
    spark: SparkSession, stages: Sequence[Transformer], uid: str, path: str
) -> None:
    """Save stages, including stored forests, to a new directory as a standard ``PipelineModel``."""
    if storage.exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    uids = [stage.uid for stage in stages]
    for stage, stage_path in zip(stages, _stage_folders(uids, path), strict=True):
        stage.save(stage_path)
    metadata_json = _build_metadata_json(
        spark, "PipelineModel", uid, {"stageUids": uids}
    )
    storage.write_text(spark, f"{path}/metadata/part-00000", metadata_json)


def load_stages(
    spark: SparkSession, path: str, forest_uids: Sequence[str]
) -> list[Transformer]:
    """Load a saved pipeline's stages, reading those in ``forest_uids`` as ``StoredForest``."""
    uids = DefaultParamsReader.loadMetadata(path, spark)["paramMap"]["stageUids"]
    return [
        (
            StoredForest.load(spark, stage_path)
            if uid in forest_uids
            else DefaultParamsReader.loadParamsInstance(stage_path, spark)
        )
        for uid, stage_path in zip(uids, _stage_folders(uids, path), strict=True)
    ]


def write_trees_metadata(
    spark: SparkSession, path: str, kind: str, uid: str, weights: Sequence[float]
) -> None:
    """Write MLlib's per-tree metadata for the ensemble being saved at ``path``."""
    records = (
        {
            "_1": i,
            "_2": _build_metadata_json(spark, kind, f"{uid}_{i}", {}),
            "_3": weight,
        }
        for i, weight in enumerate(weights)
    )
    metadata_df = create_small_dataframe(
        spark, "_1 int, _2 string, _3 double", *records
    )
    metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata")


def write_ensemble_metadata(
    spark: SparkSession, path: str, kind: str, uid: str, settings: dict, **sizes: int
) -> None:
    """Write the metadata that MLlib needs to load the ensemble at ``path``."""
    metadata_json = _build_metadata_json(spark, kind, uid, settings, **sizes)
    storage.write_text(spark, f"{path}/metadata/part-00000", metadata_json)


def _stage_folders(uids: Sequence[str], path: str) -> list[str]:
    get_path = PipelineSharedReadWrite.getStagePath
    return [
        get_path(uid, index, len(uids), f"{path}/stages")
        for index, uid in enumerate(uids)
    ]


def _build_metadata_json(
    spark: SparkSession, kind: str, uid: str, settings: dict, **sizes: int
) -> str:
    model_info = {
        "class": f"org.apache.spark.ml.{kind}",
        "uid": uid,
        "paramMap": settings,
    }
    write_info = {
        "timestamp": time.time_ns() // 1_000_000,
        "sparkVersion": spark.version,
    }
    return json.dumps(model_info | write_info | {"defaultParamMap": {}} | sizes)


def _normalize(values: np.ndarray) -> np.ndarray:
    """Scale values to sum to 1 along the last axis, leaving all-zero rows unchanged."""
    totals = values.sum(axis=-1, keepdims=True)
    return values / np.where(totals > 0, totals, 1)


def _downcast_indices(indices: np.ndarray) -> np.ndarray:
    return indices.astype(np.min_scalar_type(indices.max()))


def _serialize_tree(nodes: pa.Table) -> pa.Table:
    tree_ids, node_ids, features, left, node_thresholds, *weights = (
        c.to_numpy() for c in nodes.sort_by("id")
    )
    thresholds, threshold_idx = np.unique(node_thresholds, return_inverse=True)
    leaf_probabilities = _normalize(
        np.column_stack(weights) * (left == node_ids)[:, None]
    )
    probabilities, probability_idx = np.unique(
        leaf_probabilities, axis=0, return_inverse=True
    )
    splits = (
        _downcast_indices(features),
        _downcast_indices(left),
        thresholds,
        _downcast_indices(threshold_idx),
    )
    tree = _Tree(
        int(tree_ids[0]),
        *splits,
        probabilities,
        _downcast_indices(probability_idx.ravel()),
    )
    return pa.table({"tree": [pickle.dumps(tuple(tree))]})


def _predict_probabilities(
    trees: Sequence[_Tree], n_features: int, max_depth: int, vectors: pa.Array
) -> pa.Array:
    """Average each vector's leaf probabilities over the trees; nulls get a uniform distribution."""
    values = vectors.flatten().to_numpy()
    row_offsets = np.arange(0, len(values), n_features)
    votes = np.zeros((len(row_offsets), N_CLASSES))
    for tree in trees:
        node_ids = np.zeros_like(row_offsets)
        for _ in range(max_depth):
            thresholds = tree.thresholds.take(tree.threshold_of.take(node_ids))
            goes_right = (
                values.take(row_offsets + tree.features.take(node_ids)) > thresholds
            )
            node_ids = tree.left.take(node_ids).astype(np.intp) + goes_right
        votes += tree.shares.take(tree.shares_of.take(node_ids), axis=0)
    probabilities = np.full((len(vectors), N_CLASSES), 1 / N_CLASSES)
    probabilities[vectors.is_valid().to_numpy(zero_copy_only=False)] = _normalize(votes)
    list_offsets = np.arange(len(vectors) + 1, dtype=np.int32) * N_CLASSES
    return pa.ListArray.from_arrays(list_offsets, probabilities.ravel())
