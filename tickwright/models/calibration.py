"""Probability calibration, so that predicted probabilities match observed frequencies.

An isotonic regression of observed frequency on predicted probability is fitted for each class, and
the three outputs are normalized to sum to 1 (Zadrozny and Elkan, KDD 2002). Calibration is added as
extra pipeline stages, so it is saved and served with the model.
"""

from dataclasses import replace

from pyspark.ml import Transformer
from pyspark.ml.feature import Normalizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    posexplode,
    try_divide,
)

from tickwright.functions.direction import DIRECTION_NAMES, DOWN
from tickwright.models.direction_model import DirectionModel
from tickwright.models.learners import PROBABILITY
from tickwright.sources.storage import temporary_tables

RAW_PROBABILITY = "raw_probability"
MIN_PROBABILITY = 1e-15

# Equal-width log-odds bins give high resolution near 0 and 1, where overconfident predictions cluster.
_BINS_PER_LOG_ODD = 32


def calibrate_model(model: DirectionModel, holdout_df: DataFrame) -> DirectionModel:
    """Return ``model`` calibrated on ``holdout_df``, which must be unseen and have no missing values."""
    output_cols = [f"corrected_{name.lower()}" for name in DIRECTION_NAMES.values()]
    scored_df = model.with_outputs(holdout_df, {PROBABILITY: "raw"}, lit(True))
    with temporary_tables(holdout_df.sparkSession, "calibration") as materialize:
        bins_df = materialize(
            _build_calibration_bins(materialize(scored_df.select("target", "raw")))
        )
        calibrators = [
            _fit_calibrator(bins_df, i, output_col)
            for i, output_col in enumerate(output_cols)
        ]
    rename_sql = f"SELECT * EXCEPT ({PROBABILITY}), {PROBABILITY} AS {RAW_PROBABILITY} FROM __THIS__"
    stages = (
        SQLTransformer(statement=rename_sql),
        *calibrators,
        VectorAssembler(inputCols=output_cols, outputCol="corrected"),
        Normalizer(p=1.0, inputCol="corrected", outputCol=PROBABILITY),
    )
    return replace(model, stages=(*model.stages, *stages), is_calibrated=True)


def _build_calibration_bins(scored_df: DataFrame) -> DataFrame:
    """Compute the mean probability, row count and positive count for each class and bin.

    Each class has at most about 2,200 bins, regardless of the input size.
    """
    exploded_df = scored_df.select("target", posexplode("raw").alias("index", "raw"))
    clipped = (greatest(p, lit(MIN_PROBABILITY)) for p in (col("raw"), 1 - col("raw")))
    log_odds = log(try_divide(*clipped))
    return exploded_df.groupBy(
        "index", F.round(log_odds * _BINS_PER_LOG_ODD).alias("bin")
    ).agg(
        avg("raw").alias("raw"),
        count("*").alias("n_rows"),
        count_if(col("target") - DOWN == col("index")).alias("n_true"),
    )


def _fit_calibrator(
    bins_df: DataFrame, class_index: int, output_col: str
) -> Transformer:
    class_bins_df = bins_df.where(col("index") == class_index)
    n_true, n_rows = class_bins_df.agg(F.sum("n_true"), F.sum("n_rows")).first()
    # Use Platt's smoothed targets instead of 0 and 1 so a finite sample never gives zero probability.
    low = 1 / (n_rows - n_true + 2)
    high = (n_true + 1) / (n_true + 2)
    frequency = low + (high - low) * col("n_true") / col("n_rows")
    regression = IsotonicRegression(
        featuresCol="raw", labelCol="frequency", weightCol="n_rows"
    )
    calibrator = regression.fit(class_bins_df.withColumn("frequency", frequency))
    return (
        calibrator.setFeaturesCol(RAW_PROBABILITY)
        .setFeatureIndex(class_index)
        .setPredictionCol(output_col)
    )
