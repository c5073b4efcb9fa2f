"""Scoring with a single model or with a champion/challenger traffic split."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    lit,
    pmod,
    when,
    xxhash64,
)

from tickwright.functions.direction import CHALLENGER, CHAMPION, DOWN, direction_name
from tickwright.models.calibration import RAW_PROBABILITY
from tickwright.models.direction_model import DirectionModel
from tickwright.models.learners import PROBABILITY

CHAMPION_RATIO = 0.8
PROBABILITY_COLUMNS = ("prob_down", "prob_neutral", "prob_up")
RAW_PROBABILITY_COLUMNS = ("raw_down", "raw_neutral", "raw_up")
PREDICTION_OUTPUT_COLUMNS = ("prediction", "label", "confidence", *PROBABILITY_COLUMNS)

_N_HASH_BUCKETS = 1 << 32


def assign_variant(
    arrival_seq: Column,
    champion_ratio: float = CHAMPION_RATIO,
    has_challenger: bool = True,
) -> Column:
    """Assign each tick to the champion or the challenger.

    Routing hashes the arrival sequence number, so it is deterministic across retries and replays.
    """
    if not 0 <= champion_ratio <= 1:
        raise ValueError(
            f"The champion's ratio must lie between 0 and 1, not {champion_ratio}"
        )
    if not has_challenger:
        return lit(CHAMPION)
    bucket = pmod(xxhash64(lit("variant"), arrival_seq), lit(_N_HASH_BUCKETS))
    return when(bucket < champion_ratio * _N_HASH_BUCKETS, CHAMPION).otherwise(
        CHALLENGER
    )


def score(df: DataFrame, model: DirectionModel | None) -> DataFrame:
    """Add ``PREDICTION_OUTPUT_COLUMNS``, which are null for incomplete rows or without a model.

    A calibrated model also adds its uncalibrated ``RAW_PROBABILITY_COLUMNS``.
    """
    if model is None:
        null_probabilities = lit(None).cast("array<double>")
        return _with_prediction(df.withColumn("_probabilities", null_probabilities))
    output_cols = {PROBABILITY: "_probabilities"}
    raw_cols = {}
    if model.is_calibrated:
        output_cols[RAW_PROBABILITY] = "_raw"
        raw_cols = {
            name: col("_raw")[i] for i, name in enumerate(RAW_PROBABILITY_COLUMNS)
        }
    scored_df = model.with_outputs(df, output_cols, model.can_score())
    return _with_prediction(scored_df.withColumns(raw_cols).drop("_raw"))


@dataclass(frozen=True)
class ServingModels:
    """The deployed models and the fraction of traffic routed to the champion."""

    champion: DirectionModel | None
    challenger: DirectionModel | None = None
    champion_ratio: float = CHAMPION_RATIO

    def score(self, ticks: DataFrame) -> DataFrame:
        """Add ``PREDICTION_OUTPUT_COLUMNS`` and the ``model_variant`` used, in a single pass.

        Without a challenger all ticks go to the champion; without a champion none are scored.
        """
        if self.champion is None:
            return score(ticks, None).withColumn(
                "model_variant", lit(None).cast("string")
            )

        models = {CHAMPION: self.champion, CHALLENGER: self.challenger}
        models = {variant: model for variant, model in models.items() if model}
        variant = when(self.champion.can_score(), CHAMPION)
        if self.challenger:
            is_sampled = assign_variant(col("seq"), self.champion_ratio) == CHALLENGER
            variant = when(
                is_sampled & self.challenger.can_score(), CHALLENGER
            ).otherwise(variant)

        ticks = ticks.withColumn("model_variant", variant)
        for name, model in models.items():
            is_assigned = col("model_variant") == name
            ticks = model.with_outputs(ticks, {PROBABILITY: f"_{name}"}, is_assigned)
        output_cols = [f"_{name}" for name in models]
        ticks = ticks.withColumn("_probabilities", coalesce(*output_cols)).drop(
            *output_cols
        )
        return _with_prediction(ticks)


def _with_prediction(df: DataFrame) -> DataFrame:
    probabilities = col("_probabilities")
    confidence = array_max(probabilities)
    prediction = (array_position(probabilities, confidence) - 1 + DOWN).cast("int")
    columns = {
        "prediction": prediction,
        "confidence": confidence,
        **{name: probabilities[i] for i, name in enumerate(PROBABILITY_COLUMNS)},
    }
    label = direction_name(col("prediction"))
    return df.withColumns(columns).withColumn("label", label).drop("_probabilities")
