"""Training and holdout evaluation of direction models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, greatest, lit, log

from tickwright.concurrency import run_concurrently
from tickwright.functions.direction import DIRECTION_NAMES, DOWN
from tickwright.models.calibration import MIN_PROBABILITY, calibrate_model
from tickwright.models.direction_model import DirectionModel
from tickwright.models.learners import (
    FEATURES,
    LABEL,
    WEIGHT,
    Boosting,
    Learner,
    as_learner,
)
from tickwright.models.scaler import Scaler
from tickwright.models.scoring import (
    PROBABILITY_COLUMNS,
    RAW_PROBABILITY_COLUMNS,
    score,
)
from tickwright.operators import training_sets
from tickwright.operators.evaluation import Confusion, confusion_counts
from tickwright.operators.training_sets import (
    CALIBRATION,
    TEST,
    TRAIN,
    NoTrainingRowsError,
)
from tickwright.sources.schemas import MODEL_FEATURES
from tickwright.sources.storage import checkpoint, temporary_tables

HOURLY, SPARSE, LIVE = "hourly", "sparse", "live"

_SINGLE_TASK_ROWS = 500
_MAX_ROWS_PER_TASK = 2_000_000
_BOOSTING_TASKS = 4
_MAX_ROWS_PER_BOOSTING_TASK = 1_000_000
# Tells MLlib that there are three classes, even if one is missing from the training data.
_LABEL_METADATA = {
    "ml_attr": {"type": "nominal", "vals": list(DIRECTION_NAMES.values())}
}


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with no missing values, along with their ID and feature column names."""

    rows: DataFrame
    ids: tuple[str, ...]
    features: tuple[str, ...]
    profile: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        ids: Sequence[str] = ("row_id",),
        features: Sequence[str] = MODEL_FEATURES,
        profile: str = HOURLY,
    ) -> "TrainingSet":
        """Build a training set from the complete rows of ``df``, using the available features."""
        available = training_sets.get_available_features(df, features)
        return cls(
            training_sets.filter_complete_rows(df, available),
            tuple(ids),
            available,
            profile,
        )

    def where(self, condition: Column) -> "TrainingSet":
        """Return a copy of this training set filtered by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    @cached_property
    def class_sizes(self) -> dict[int, int]:
        """The row count for each class present in the data."""
        return training_sets.class_sizes(self.rows)

    @cached_property
    def scaler(self) -> Scaler:
        """The scaler fitted on this training set."""
        return Scaler.fit(self.rows, self.features)

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.class_sizes.values())


@dataclass(frozen=True)
class Evaluation:
    """A model's holdout metrics, along with the majority-class baseline.

    For a calibrated model, ``raw_log_loss`` is the log loss before calibration.
    """

    model_type: str
    profile: str
    n_features: int
    n_train_samples: int
    n_test_samples: int
    majority_share: float
    accuracy: float
    precision_weighted: float
    recall_weighted: float
    f1_weighted: float
    class_sizes: dict[str, int]
    class_scores: list[dict]
    top_features: list[tuple[str, float]]
    log_loss: float
    raw_log_loss: float | None = None


@dataclass(frozen=True)
class HoldOutRun:
    """A fitted model and its dataset, with each row's split recorded in ``split_name``."""

    model: DirectionModel
    data: TrainingSet

    def predictions(self) -> DataFrame:
        """Score every training and holdout row."""
        return score(self.data.rows, self.model)

    def evaluate(self) -> Evaluation:
        """Evaluate the model on the holdout set."""
        holdout_df = self.predictions().where(col("split_name") == TEST)
        losses = {"log_loss": _log_loss(PROBABILITY_COLUMNS)}
        if self.model.is_calibrated:
            losses["raw_log_loss"] = _log_loss(RAW_PROBABILITY_COLUMNS)
        outcome = col("target").alias("outcome")
        eval_df = holdout_df.withColumns(losses).select(outcome, "prediction", *losses)
        confusion = Confusion()
        with temporary_tables(eval_df.sparkSession, "held-out") as materialize:
            # Materialize the predictions, or every downstream stage includes a copy of the trees.
            eval_df = materialize(eval_df)
            metrics = (
                confusion_counts(eval_df)
                .agg(*confusion.summary(), confusion.report().alias("class_scores"))
                .first()
                .asDict(recursive=True)
            )
            metrics |= (
                eval_df.agg(*(avg(name).alias(name) for name in losses))
                .first()
                .asDict()
            )
        n_test = metrics.pop("n_judged")
        sizes = self.data.class_sizes
        return Evaluation(
            model_type=self.model.model_type,
            profile=self.data.profile,
            n_features=len(self.model.features),
            n_train_samples=self.data.size - n_test,
            n_test_samples=n_test,
            majority_share=max(sizes.values()) / self.data.size,
            class_sizes={
                name: sizes.get(code, 0) for code, name in DIRECTION_NAMES.items()
            },
            top_features=self.model.importances()[:10],
            **metrics,
        )


def fit(data: TrainingSet, learner: Learner | Estimator) -> DirectionModel:
    """Fit the scaler and classifier on all rows of ``data``."""
    return fit_each(data, [learner])[0]


def fit_each(
    data: TrainingSet, learners: Sequence[Learner | Estimator]
) -> list[DirectionModel]:
    """Fit several learners concurrently, reusing the prepared training data."""
    if not data.size:
        raise NoTrainingRowsError("No complete row is left to train on")
    scaler, learners = data.scaler, [as_learner(learner) for learner in learners]
    examples = {
        n: _build_training_examples(data, n)
        for n in {_choose_task_count(learner, data.size) for learner in learners}
    }

    def fit_learner(learner: Learner) -> DirectionModel:
        stages = tuple(learner.fit(examples[_choose_task_count(learner, data.size)]))
        return DirectionModel(learner.model_type, learner.parameters, scaler, stages)

    return run_concurrently(data.rows.sparkSession, fit_learner, learners)


def fit_with_hold_out(
    data: TrainingSet,
    learner: Learner | Estimator,
    by_time: bool = False,
    calibrate: bool = False,
) -> HoldOutRun:
    """Make a stratified or chronological train/test split and fit a model on the training rows.

    If ``calibrate`` is set, 20% of the training rows are reserved for probability calibration.
    """
    if by_time:
        split_df = training_sets.with_chronological_split(data.rows)
    else:
        split_df = training_sets.with_stratified_split(data.rows, data.ids)
    if calibrate:
        split_df = training_sets.with_calibration_split(split_df, data.ids)
    split_data = replace(data, rows=split_df)
    split_name = col("split_name")
    model = fit(split_data.where(split_name == TRAIN), learner)
    if calibrate:
        model = calibrate_model(model, split_df.where(split_name == CALIBRATION))
    return HoldOutRun(model, split_data)


def _log_loss(probability_cols: Sequence[str]) -> Column:
    target_probability = array(*probability_cols)[col("target") - DOWN]
    return -log(greatest(target_probability, lit(MIN_PROBABILITY)))


def _choose_task_count(learner: Learner, n_rows: int) -> int:
    """Choose the number of training tasks for ``n_rows`` rows.

    Every task shuffles one histogram per tree node, so task size scales along with task count.
    Boosting also runs one job per level of each tree, thousands in total, so it gets more than a
    few tasks only when the data volume justifies the overhead.
    """
    n_tasks = math.sqrt(n_rows / _SINGLE_TASK_ROWS)
    if isinstance(learner, Boosting):
        return math.ceil(
            max(min(n_tasks, _BOOSTING_TASKS), n_rows / _MAX_ROWS_PER_BOOSTING_TASK)
        )
    return math.ceil(max(n_tasks, n_rows / _MAX_ROWS_PER_TASK))


def _build_training_examples(data: TrainingSet, n_partitions: int) -> DataFrame:
    """Build the feature, label and weight columns that MLlib expects.

    MLlib's bootstrap sampling depends on a row's position in its partition. Here that position
    depends only on the row's ID and the row count, so training is reproducible across clusters.
    The checkpoint makes recovery from executor loss cheap.
    """
    partitioned_df = data.rows.repartition(
        n_partitions, *data.ids
    ).sortWithinPartitions(*data.ids)
    examples = partitioned_df.select(
        data.scaler.vector().alias(FEATURES),
        (col("target") - DOWN).cast("double").alias(LABEL, metadata=_LABEL_METADATA),
        training_sets.balanced_class_weight(data.class_sizes).alias(WEIGHT),
    )
    return checkpoint(examples)
