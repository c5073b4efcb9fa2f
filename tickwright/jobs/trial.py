"""Train a custom classifier, serve it as the challenger, and promote it if it beats the champion."""

from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tickwright.functions.direction import CHALLENGER, CHAMPION, VARIANTS
from tickwright.jobs.promotion import Promotion, promote_if_better
from tickwright.jobs.train import train_model
from tickwright.models.learners import Forest, Learner
from tickwright.models.registry import MIN_TIMESTAMP, ModelRegistry
from tickwright.models.scoring import CHAMPION_RATIO, PROBABILITY_COLUMNS, ServingModels
from tickwright.models.training import TrainingSet
from tickwright.operators.outcomes import with_outcome
from tickwright.streaming.processor import LiveProcessor


@dataclass(frozen=True)
class TrialResult:
    """The stored ``points``, each variant's holdout accuracy, and the promotion decision."""

    points: DataFrame
    holdout_accuracy: dict[str, float | None]
    promotion: Promotion

    def judged_points(self) -> DataFrame:
        """Return each point with class probabilities, holdout accuracy and actual price outcome."""
        variant = col("model_variant")
        accuracies = (
            when(variant == name, self.holdout_accuracy[name]) for name in VARIANTS
        )
        points = self.points.select(
            "seq",
            "crypto_id",
            "ts",
            "price",
            variant.isNotNull().alias("ready"),
            variant,
            coalesce(*accuracies).alias("holdout_accuracy"),
            "prediction",
            *PROBABILITY_COLUMNS,
        )
        promoted = lit(self.promotion.promoted).alias("promoted")
        return with_outcome(points, points).select(*points.columns, "outcome", promoted)


def run_challenger_trial(
    classifier: Estimator | Learner,
    training_set: TrainingSet,
    messages: DataFrame,
    registry: ModelRegistry,
    destination: str,
    initial_champion: Learner = Forest(),
    champion_ratio: float = CHAMPION_RATIO,
) -> TrialResult:
    """Run ``classifier`` as the challenger until all available tick messages are processed.

    If the registry has no champion, one is trained first on the same train/holdout split. Points
    are written to ``destination``, which should be a new path because all its points are evaluated.
    """
    if CHAMPION not in registry.roles():
        train_model(training_set, registry, initial_champion)
    train_model(training_set, registry, classifier, role=CHALLENGER, trigger="trial")
    accuracies = {role: registry.holdout_accuracy(role) for role in VARIANTS}

    models = ServingModels(*map(registry.load, VARIANTS), champion_ratio)
    processor = LiveProcessor(destination, models)
    processor.run(messages)
    points = processor.points.read(messages.sparkSession)
    return TrialResult(
        points, accuracies, promote_if_better(points, registry, since=MIN_TIMESTAMP)
    )
