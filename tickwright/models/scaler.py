"""Feature standardization by population standard deviation (MLlib uses the sample estimate)."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, zeroifnull

from tickwright.functions.numeric import double_array_literal
from tickwright.sources import storage


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding an ordered feature list and each feature's mean and scale."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    N_STAGES: ClassVar[int] = 2

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Compute means and population standard deviations from rows with no missing values.

        A constant feature gets a scale of 1.
        """
        if df.isEmpty():
            return cls(tuple(features), (0.0,) * len(features), (1.0,) * len(features))
        summarizer = Summarizer.metrics("mean", "variance", "count")
        [[summary]] = df.agg(
            summarizer.summary(array_to_vector(array(*features)))
        ).collect()
        stddevs = np.sqrt(summary["variance"].toArray() * (1 - 1 / summary["count"]))
        means = summary["mean"].toArray()
        scales = np.where(stddevs > 0, stddevs, 1.0)
        return cls(tuple(features), tuple(means.tolist()), tuple(scales.tolist()))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their standardized values."""
        stats = zip(self.features, self.means, self.scales, strict=True)
        return df.withColumns(
            {name: (col(name) - mean) / scale for name, mean, scale in stats}
        )

    def vector(self) -> Column:
        """Return the standardized features as an MLlib vector, with nulls replaced by 0.

        One expression per feature would generate more code than the JVM can compile.
        """
        means = double_array_literal(self.means)
        scales = double_array_literal(self.scales)

        def standardize(value: Column, index: Column) -> Column:
            return zeroifnull((value - means[index]) / scales[index])

        return array_to_vector(F.transform(array(*self.features), standardize))

    def stages(self, output_col: str) -> list[Transformer]:
        """Express ``vector`` as built-in MLlib stages, so a pipeline loads without this library."""
        names = [f"scaled_{name}" for name in self.features]
        select_list = ", ".join(
            f"zeroifnull((`{feature}` - double('{mean!r}')) / double('{scale!r}')) AS `{name}`"
            for feature, mean, scale, name in zip(
                self.features, self.means, self.scales, names
            )
        )
        scaling_stage = SQLTransformer(
            statement=f"SELECT *, {select_list} FROM __THIS__"
        )
        return [scaling_stage, VectorAssembler(inputCols=names, outputCol=output_col)]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaler to a new JSON file."""
        storage.write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Read a saved scaler."""
        params = json.loads(storage.read_text(spark, path))
        return cls(**{name: tuple(values) for name, values in params.items()})
