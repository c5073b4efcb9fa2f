"""Training-serving skew: differences between the live and training feature formulas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline_outer, lit, struct

from tickwright.operators.ewma import MEMORY_ROWS
from tickwright.operators.hourly_features import TICKER_HOURS, with_hourly_features
from tickwright.operators.live_features import with_live_features
from tickwright.operators.series import apply_window_transform
from tickwright.operators.slicing import Series

# The model features whose formulas differ between the two profiles once both are warmed up.
DIVERGING_FEATURES = (
    "macd",
    "macd_signal",
    "macd_histogram",
    "bb_position",
    "volatility_5",
    "volatility_24",
    "volume_ratio",
    "roc_5",
    "roc_12",
    "atr",
)


def compute_training_serving_skew(
    candles: DataFrame, series: Series = TICKER_HOURS
) -> DataFrame:
    """Return the mean and max absolute skew per series and feature, given identical prices."""
    diffs = apply_window_transform(
        candles.where(col("close") != 0),
        series,
        _with_feature_diffs,
        before=MEMORY_ROWS,
    )
    summaries = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("n_compared"),
            avg(name).alias("mean_abs_gap"),
            F.max(name).alias("max_abs_gap"),
        )
        for name in DIVERGING_FEATURES
    ]
    return (
        diffs.groupBy(*series.keys)
        .agg(array(*summaries).alias("summaries"))
        .select(*series.keys, inline_outer("summaries"))
        .where(col("n_compared") > 0)
    )


def _with_feature_diffs(candles: DataFrame, series: Series) -> DataFrame:
    training_features = with_hourly_features(candles, series).select(
        *candles.drop("price").columns,
        "price",
        *(col(name).alias(f"trained_{name}") for name in DIVERGING_FEATURES),
    )
    return with_live_features(training_features, series).withColumns(
        {name: F.abs(col(name) - col(f"trained_{name}")) for name in DIVERGING_FEATURES}
    )
