"""Direction learners: random forest, gradient boosting, or any probabilistic MLlib estimator."""

from dataclasses import asdict, dataclass
from typing import ClassVar, Protocol

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import Normalizer, VectorAssembler, VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickwright.concurrency import run_concurrently
from tickwright.functions.direction import DIRECTION_NAMES
from tickwright.models.boosting import MAX_DEPTH, boost_trees
from tickwright.models.columns import FEATURES, LABEL, N_CLASSES, PROBABILITY, WEIGHT
from tickwright.models.forest_growth import grow_forest

# MLlib builds forests on the driver and copies them to every task, which only suits small models.
_MAX_MLLIB_NODES = 100_000
# MLlib's boosting has lower job startup overhead but is several times slower per row.
_MAX_MLLIB_BOOSTED_ROWS = 50_000
# Disable MLlib's prediction column: it holds a class index that is easily mistaken for a direction.
_PROBABILITY_ONLY_PARAMS = {"rawPredictionCol": "", "predictionCol": ""}


class Learner(Protocol):
    """The interface a classifier must implement for training."""

    @property
    def model_type(self) -> str:
        """The model type recorded with each training run."""

    @property
    def parameters(self) -> dict[str, object]:
        """The hyperparameters recorded with each training run."""

    def fit(self, train_df: DataFrame) -> list[Transformer]:
        """Fit MLlib stages that map ``FEATURES`` to the ``PROBABILITY`` of DOWN, NEUTRAL and UP.

        ``train_df`` has standardized ``FEATURES``, a ``LABEL`` of 0, 1 or 2, and a ``WEIGHT`` that
        balances the classes.
        """


@dataclass(frozen=True)
class Forest:
    """A random forest with balanced class weights."""

    trees: int = 200
    max_depth: int = 15
    min_leaf_rows: int = 5
    seed: int = 42

    model_type: ClassVar[str] = "random_forest"
    parameters = property(asdict)

    def fit(self, train_df: DataFrame) -> list[Transformer]:
        """Fit an MLlib forest if its worst-case size is small, otherwise a table-backed forest."""
        if self.trees * 2 ** (self.max_depth + 1) > _MAX_MLLIB_NODES:
            return [grow_forest(train_df, **self.parameters)]
        estimator = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            weightCol=WEIGHT,
            seed=self.seed,
            cacheNodeIds=True,
        )
        return [
            _set_supported_params(estimator.fit(train_df), _PROBABILITY_ONLY_PARAMS)
        ]


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees without class weights; one model per class, as MLlib GBTs are binary."""

    iterations: int = 100
    max_depth: int = 10
    learning_rate: float = 0.1
    seed: int = 42

    model_type: ClassVar[str] = "gradient_boosting"
    parameters = property(asdict)

    def fit(self, train_df: DataFrame) -> list[Transformer]:
        """Fit one-vs-rest models and normalize their three probabilities to sum to 1."""
        output_cols = [f"{name.lower()}_or_not" for name in DIRECTION_NAMES.values()]

        def fit_one_vs_rest(class_index: int) -> Transformer:
            estimator = GBTClassifier(
                maxIter=self.iterations,
                maxDepth=self.max_depth,
                stepSize=self.learning_rate,
                seed=self.seed,
                # Truncate the lineage: every task includes all trees grown since the last checkpoint.
                checkpointInterval=3,
            )
            binary_label = (col(LABEL) == class_index).cast("double").alias(LABEL)
            return estimator.fit(train_df.select(FEATURES, binary_label))

        if self.max_depth <= MAX_DEPTH and train_df.count() > _MAX_MLLIB_BOOSTED_ROWS:
            models = boost_trees(train_df, **self.parameters)
        else:
            models = run_concurrently(
                train_df.sparkSession, fit_one_vs_rest, range(N_CLASSES)
            )
        params = (
            _PROBABILITY_ONLY_PARAMS | {"probabilityCol": output_col}
            for output_col in output_cols
        )
        positive_indices = list(range(1, 2 * N_CLASSES, 2))
        return [
            *map(_set_supported_params, models, params),
            VectorAssembler(inputCols=output_cols, outputCol="binary_probabilities"),
            VectorSlicer(
                inputCol="binary_probabilities",
                outputCol="scores",
                indices=positive_indices,
            ),
            Normalizer(p=1.0, inputCol="scores", outputCol=PROBABILITY),
        ]


@dataclass(frozen=True)
class CustomClassifier:
    """Adapter for any probabilistic MLlib estimator, including pipelines and grid searches.

    Nested estimators must use MLlib's default column names. Set the weight column to ``WEIGHT`` to
    train with balanced class weights.
    """

    estimator: Estimator

    @property
    def model_type(self) -> str:
        """The estimator's class name."""
        return type(self.estimator).__name__

    @property
    def parameters(self) -> dict[str, object]:
        """The estimator's parameters, including defaults, with non-primitive values as strings."""
        params = sorted(
            (p.name, value) for p, value in self.estimator.extractParamMap().items()
        )
        return {k: v if isinstance(v, int | float | str) else str(v) for k, v in params}

    def fit(self, train_df: DataFrame) -> list[Transformer]:
        """Fit the estimator, raising ``ValueError`` unless it outputs one probability per direction."""
        column_params = {
            "featuresCol": FEATURES,
            "labelCol": LABEL,
            "probabilityCol": PROBABILITY,
        }
        model = _set_supported_params(self.estimator.copy(), column_params).fit(
            train_df
        )
        first_row = model.transform(train_df).first().asDict()
        if len(first_row.get(PROBABILITY, ())) != N_CLASSES:
            raise ValueError(
                f"{self.model_type} gives no probabilities for {N_CLASSES} classes"
            )
        *preprocessing_stages, classifier = _flatten_stages(model)
        return [
            *preprocessing_stages,
            _set_supported_params(classifier, _PROBABILITY_ONLY_PARAMS),
        ]


def as_learner(classifier: Learner | Estimator) -> Learner:
    """Wrap an MLlib estimator as a learner, or return an existing learner unchanged."""
    return (
        CustomClassifier(classifier)
        if isinstance(classifier, Estimator)
        else classifier
    )


def _flatten_stages(model: Transformer) -> list[Transformer]:
    """Flatten nested pipelines into a list of stages, using ``bestModel`` for tuned models."""
    if isinstance(model, PipelineModel):
        return [stage for nested in model.stages for stage in _flatten_stages(nested)]
    return _flatten_stages(model.bestModel) if hasattr(model, "bestModel") else [model]


def _set_supported_params(stage: Estimator | Transformer, settings: dict[str, str]):
    """Apply ``settings`` to ``stage`` in place, skipping unsupported parameters, and return it."""
    for name, value in settings.items():
        if stage.hasParam(name):
            stage.set(stage.getParam(name), value)
    return stage


# Small enough to train in seconds and to score a stream with low latency.
COMPACT_FOREST = Forest(trees=20, max_depth=6)
