"""A live A/B scoreboard that evaluates each prediction once the price an hour later has arrived.

Price points and evaluations are logged by event time, and the only streaming state is each asset's
high-water mark. A micro-batch reads back only the rows it can affect for each asset: predictions
that get their first outcome, and evaluations for which a late-arriving point may be an earlier
match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickwright.functions.clock import HOUR
from tickwright.operators.outcomes import (
    PREDICTION_COLUMNS,
    predictions_in,
    with_outcome,
)
from tickwright.sources.keyed_table import KeyedTable
from tickwright.sources.storage import temporary_tables
from tickwright.streaming.batches import TimedLog
from tickwright.streaming.jobs import StatefulMicroBatchJob
from tickwright.streaming.state import with_time_reached

_POINT_SCHEMA = "seq bigint, crypto_id string, ts timestamp, price double, model_variant string, prediction int"
_OUTCOME_COLUMNS = ("later_ts", "later_seq", "outcome")
# An evaluation has weight 1; a correction first retracts it with weight -1.
_EVALUATION_SCHEMA = (
    f"{_POINT_SCHEMA}, later_ts timestamp, later_seq bigint, outcome int, weight bigint"
)
_COUNT_COLUMNS = ("n_predictions", "n_judged", "n_correct")


class Scoreboard(StatefulMicroBatchJob):
    """Maintains counts of total, evaluated and correct predictions per model variant."""

    def __init__(self, destination: str):
        super().__init__(destination)
        self.verdicts = TimedLog(
            f"{destination}/verdicts", _EVALUATION_SCHEMA, "later_ts"
        )
        self._points = TimedLog(f"{destination}/points", _POINT_SCHEMA, "ts")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_time_reached(stream_df.select(*PREDICTION_COLUMNS))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with temporary_tables(spark, "scoreboard") as materialize:
            time_ranges_df = materialize(self.spans(batch_df))
            new_predictions_df = _select_variant_predictions(batch_df)
            reevaluation_df = materialize(self.reopened(time_ranges_df, batch_id))
            candidates_df = new_predictions_df.unionByName(
                self._falling_due(time_ranges_df, batch_id)
            )
            candidates_df = candidates_df.unionByName(
                reevaluation_df, allowMissingColumns=True
            )
            start_ts = col("oldest") + HOUR
            history_df = self._points.read_ranges(
                time_ranges_df, start_ts, col("reached"), batch_id
            )
            quotes_df = batch_df.drop("reached").unionByName(
                history_df.select(*PREDICTION_COLUMNS)
            )
            changes_df = materialize(
                _compute_evaluation_changes(with_outcome(candidates_df, quotes_df))
            )
            self.verdicts.append(changes_df, batch_id)
            self._board(spark).upsert(
                _compute_score_deltas(new_predictions_df, changes_df),
                _sum_counts_by_variant,
                str(batch_id),
            )
        self._points.append(batch_df, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        accuracy = try_divide("n_correct", "n_judged")
        return self._board(spark).read().withColumn("accuracy", accuracy)

    def spans(self, batch_df: DataFrame) -> DataFrame:
        """Return each asset's time range in the batch and prior high-water mark (``reached``)."""
        time_bounds = (F.min("ts").alias("oldest"), F.max("ts").alias("newest"))
        return batch_df.groupBy("crypto_id").agg(
            *time_bounds, min_by("reached", "seq").alias("reached")
        )

    def reopened(self, time_ranges_df: DataFrame, batch_id: int) -> DataFrame:
        """Return evaluated predictions for which the asset's new points may be an earlier match."""
        evaluations_df = self.verdicts.read_ranges(
            time_ranges_df, col("oldest"), col("reached"), batch_id
        )
        return (
            evaluations_df.where(col("ts") + HOUR <= col("newest"))
            .groupBy(*PREDICTION_COLUMNS, struct(*_OUTCOME_COLUMNS).alias("former"))
            .agg(F.sum("weight").alias("weight"))
            .where("weight > 0")
            .drop("weight")
        )

    def _falling_due(self, time_ranges_df: DataFrame, batch_id: int) -> DataFrame:
        high_water_mark = col("reached")
        due_ts = col("ts") + HOUR
        advancing_ranges_df = time_ranges_df.where(col("newest") > high_water_mark)
        recent_points_df = self._points.read_ranges(
            advancing_ranges_df, high_water_mark - HOUR, high_water_mark, batch_id
        )
        return _select_variant_predictions(
            recent_points_df.where(
                (due_ts > high_water_mark) & (due_ts <= col("newest"))
            )
        )

    def _board(self, spark: SparkSession) -> KeyedTable:
        schema = "model_variant string, " + ", ".join(
            f"{column} bigint" for column in _COUNT_COLUMNS
        )
        return KeyedTable(
            spark, f"{self.destination}/board", schema, ("model_variant",)
        )


def _select_variant_predictions(points_df: DataFrame) -> DataFrame:
    return predictions_in(points_df).where(col("model_variant").isNotNull())


def _compute_evaluation_changes(outcomes_df: DataFrame) -> DataFrame:
    """Return new evaluations, plus retractions of those superseded by an earlier match."""
    previous_match = col("former")
    current_match = struct(*_OUTCOME_COLUMNS)
    changed_df = outcomes_df.where(
        col("later_ts").isNotNull()
        & (previous_match.isNull() | (current_match < previous_match))
    )
    exploded_df = changed_df.select(
        *PREDICTION_COLUMNS, posexplode(array(current_match, previous_match))
    )
    weight = (1 - 2 * col("pos")).cast("bigint").alias("weight")
    return exploded_df.where("col IS NOT NULL").select(
        *PREDICTION_COLUMNS, "col.*", weight
    )


def _compute_score_deltas(
    new_predictions_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    outcome = col("outcome")
    weight = col("weight")
    evaluation_deltas_df = changes_df.select(
        "model_variant",
        when(outcome.isNotNull(), weight).alias("n_judged"),
        when(outcome == col("prediction"), weight).alias("n_correct"),
    )
    prediction_deltas_df = new_predictions_df.select(
        "model_variant", lit(1).alias("n_predictions")
    )
    return prediction_deltas_df.unionByName(
        evaluation_deltas_df, allowMissingColumns=True
    )


def _sum_counts_by_variant(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("model_variant").agg(
        *(zeroifnull(F.sum(column)).alias(column) for column in _COUNT_COLUMNS)
    )
