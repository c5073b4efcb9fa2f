"""A fitted classifier together with the scaler and feature order that it was trained with.

It is saved as an MLlib ``PipelineModel`` of built-in stages, so any Spark application can load it.
The pipeline maps unscaled feature columns to a ``probability`` vector for DOWN, NEUTRAL and UP.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickwright.functions.direction import DIRECTION_NAMES
from tickwright.functions.numeric import all_finite
from tickwright.models.columns import FEATURES, WANTED
from tickwright.models.scaler import Scaler
from tickwright.models.stored_forest import StoredForest, load_stages, save_stages
from tickwright.sources import storage


@dataclass(frozen=True)
class DirectionModel:
    """A DOWN/NEUTRAL/UP classifier whose ``stages`` take the scaled feature vector as input."""

    model_type: str
    parameters: dict[str, object]
    scaler: Scaler
    stages: tuple[Transformer, ...]
    is_calibrated: bool = False

    @property
    def features(self) -> tuple[str, ...]:
        """The input feature names, in order."""
        return self.scaler.features

    def can_score(self) -> Column:
        """Return a boolean column that is true where every input feature is finite."""
        return all_finite(self.features)

    def with_outputs(
        self, df: DataFrame, output_cols: Mapping[str, str], condition: Column
    ) -> DataFrame:
        """Append the stages' output vectors as array columns, renamed according to ``output_cols``.

        The new columns are null unless ``condition`` is true. The classifier is evaluated only on
        matching rows, so several models can share a single table scan.
        """
        scaled_df = df.withColumns({FEATURES: self.scaler.vector(), WANTED: condition})
        scored_df = PipelineModel(list(self.stages)).transform(scaled_df)
        arrays = (
            when(condition, vector_to_array(col(src))).alias(dst)
            for src, dst in output_cols.items()
        )
        return scored_df.select(*df.columns, *arrays)

    def importances(self) -> list[tuple[str, float]]:
        """Return impurity-based feature importances in descending order.

        The list is empty if no tree stage reads the feature vector directly.
        """
        tree_models = (
            stage for stage in self.stages if hasattr(type(stage), "featureImportances")
        )
        vectors = [
            model.featureImportances
            for model in tree_models
            if model.getFeaturesCol() == FEATURES
        ]
        if not vectors:
            return []
        means = np.mean([vector.toArray() for vector in vectors], axis=0).tolist()
        return sorted(
            zip(self.features, means, strict=True), key=lambda pair: (-pair[1], pair[0])
        )

    def pipeline(self) -> PipelineModel:
        """Combine the scaler and classifier into a single MLlib ``PipelineModel``."""
        return PipelineModel([*self.scaler.stages(FEATURES), *self.stages])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the pipeline to a new directory, writing ``model.json`` last as a completion marker."""
        pipeline = self.pipeline()
        forest_uids = [
            stage.uid for stage in self.stages if isinstance(stage, StoredForest)
        ]
        if forest_uids:
            save_stages(spark, pipeline.stages, pipeline.uid, path)
        else:
            pipeline.save(path)
        self.scaler.save(spark, f"{path}/scaler.json")
        metadata = {
            "model_type": self.model_type,
            "parameters": self.parameters,
            "is_calibrated": self.is_calibrated,
            "class_names": DIRECTION_NAMES,
            "stored_forests": forest_uids,
        }
        storage.write_text(spark, f"{path}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DirectionModel":
        """Load a saved model."""
        text = storage.read_text(spark, f"{path}/model.json")
        if not text:
            raise FileNotFoundError(f"No model is saved at {path}")
        metadata = json.loads(text)
        scaler = Scaler.load(spark, f"{path}/scaler.json")
        forest_uids = metadata.get("stored_forests")
        all_stages = (
            load_stages(spark, path, forest_uids)
            if forest_uids
            else PipelineModel.load(path).stages
        )
        stages = tuple(all_stages[Scaler.N_STAGES :])
        return cls(
            metadata["model_type"],
            metadata["parameters"],
            scaler,
            stages,
            metadata["is_calibrated"],
        )
