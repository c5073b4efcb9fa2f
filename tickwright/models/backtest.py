"""Monthly walk-forward backtest of model retraining and promotion on out-of-sample data."""

from collections import defaultdict
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tickwright.functions.clock import utc_month
from tickwright.models.direction_model import DirectionModel
from tickwright.models.learners import Learner
from tickwright.models.scoring import score
from tickwright.models.training import TrainingSet, fit
from tickwright.sources.tables import create_small_dataframe

_SCHEMA = (
    "month_start timestamp, n_train bigint, n_test bigint, majority_share double, "
    "champion_since timestamp, champion_accuracy double, challenger_accuracy double, "
    "promoted boolean"
)


def walk_forward(dataset: TrainingSet, learner: Learner) -> DataFrame:
    """Run the backtest and return one row for each month after the first.

    Each month, a challenger is trained on all earlier data. It replaces the champion if its
    accuracy on that month is strictly higher.
    """
    class_counts = _class_sizes_by_month(dataset.rows)
    month_starts = sorted(class_counts)
    champion, champion_since, results = None, None, []
    for start, next_start in zip(month_starts[1:], [*month_starts[2:], None]):
        test_df = dataset.rows.where(col("ts") >= start)
        if next_start:
            test_df = test_df.where(col("ts") < next_start)
        training_set = dataset.where(col("ts") < start)
        challenger = fit(training_set, learner)
        challenger_accuracy = _accuracy(challenger, test_df)
        champion_accuracy = _accuracy(champion, test_df) if champion else None
        promoted = champion is None or challenger_accuracy > champion_accuracy
        results.append(
            {
                "month_start": start,
                "n_train": training_set.size,
                "n_test": sum(class_counts[start]),
                "majority_share": max(class_counts[start]) / sum(class_counts[start]),
                "champion_since": champion_since,
                "champion_accuracy": champion_accuracy,
                "challenger_accuracy": challenger_accuracy,
                "promoted": promoted,
            }
        )
        if promoted:
            champion, champion_since = challenger, start
    return create_small_dataframe(dataset.rows.sparkSession, _SCHEMA, *results)


def _class_sizes_by_month(df: DataFrame) -> dict[datetime, list[int]]:
    class_counts = defaultdict(list)
    for month, _, count in df.groupBy(utc_month("ts"), "target").count().collect():
        class_counts[datetime.combine(month, time(), UTC)].append(count)
    return class_counts


def _accuracy(model: DirectionModel, df: DataFrame) -> float:
    is_correct = col("prediction") == col("target")
    return score(df, model).agg(count_if(is_correct) / F.count("*")).first()[0]
