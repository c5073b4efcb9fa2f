"""Summary statistics, feature preparation and train/test splits for training tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from tickwright.functions.direction import direction_name, is_direction
from tickwright.functions.numeric import all_finite
from tickwright.operators.ranks import values_at_ranks
from tickwright.sources.schemas import MODEL_FEATURES

TRAIN = "train"
CALIBRATION = "calibration"
TEST = "test"
SEED = 42


class NoTrainingRowsError(ValueError):
    """Raised when a table has no usable training rows."""


def summarize_dataset(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the row count and time range per tracked asset, plus a total row for the table."""
    aggregates = (
        count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    asset_summary = (
        assets.select("crypto_id")
        .join(df.groupBy("crypto_id").agg(*aggregates), "crypto_id", "left")
        .select(lit("asset").alias("row_kind"), "*")
        .fillna({"n_rows": 0})
    )
    total_summary = df.agg(
        lit("total").alias("row_kind"), lit("").alias("crypto_id"), *aggregates
    )
    return asset_summary.unionByName(total_summary)


def compute_class_distribution(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return each observed class's count and percentage among labelled and among complete rows."""
    class_counts = (
        df.where(is_direction(col("target")))
        .groupBy(col("target").cast("int").alias("target"))
        .agg(
            count("*").alias("n_rows"),
            count_if(all_finite(features)).alias("n_complete"),
        )
    )
    totals = class_counts.agg(
        collect_list(struct("*")).alias("classes"),
        F.sum("n_rows").alias("all_rows"),
        F.sum("n_complete").alias("all_complete"),
    )
    return totals.select("*", inline("classes")).select(
        "target",
        direction_name(col("target")).alias("label"),
        "n_rows",
        try_divide(col("n_rows") * 100, "all_rows").alias("pct_rows"),
        "n_complete",
        try_divide(col("n_complete") * 100, "all_complete").alias("pct_complete"),
    )


def get_available_features(
    df: DataFrame, requested_features: Sequence[str]
) -> tuple[str, ...]:
    """Return the requested features that exist in ``df``, in the requested order."""
    columns = set(df.columns)
    features = tuple(name for name in requested_features if name in columns)
    if not features:
        raise NoTrainingRowsError(
            f"The table has none of the features {', '.join(requested_features)}"
        )
    return features


def filter_complete_rows(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Keep rows with a valid direction label and all features finite, casting ``target`` to int."""
    complete_rows = df.where(is_direction(col("target")) & all_finite(features))
    return complete_rows.withColumn("target", col("target").try_cast("int"))


def build_training_matrix(
    df: DataFrame,
    id_columns: Sequence[str],
    requested_features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Select IDs, a ``features`` array and ``target`` from complete rows; raise if none exist."""
    features = get_available_features(df, requested_features)
    complete_rows = filter_complete_rows(df, features)
    if complete_rows.isEmpty():
        raise NoTrainingRowsError(
            "No row has a target and a finite value for every feature"
        )
    return complete_rows.select(
        *id_columns, array(*features).alias("features"), "target"
    )


def compute_holdout_size(n_rows: int) -> int:
    """Return the holdout size: 20% of ``n_rows``, or 15% below 100 rows, rounded up."""
    percent = 20 if n_rows >= 100 else 15
    return -(-n_rows * percent // 100)


def with_stratified_split(
    df: DataFrame, id_columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add ``split_name``, holding out a random test set of exact size, stratified by class.

    Rows are ranked by a hash of their unique IDs, so the split is stable across retries and reordering.
    """
    return df.withColumn(
        "split_name", _split_name(_is_in_stratified_sample(df, id_columns, seed))
    )


def with_calibration_split(
    split_df: DataFrame, id_columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Reassign a stratified sample of the training rows to the ``CALIBRATION`` split."""
    is_train = col("split_name") == TRAIN
    is_calibration = is_train & _is_in_stratified_sample(
        split_df.where(is_train), id_columns, seed + 1
    )
    split_name = when(is_calibration, CALIBRATION).otherwise(col("split_name"))
    return split_df.withColumn("split_name", split_name)


def with_chronological_split(df: DataFrame) -> DataFrame:
    """Add ``split_name``, holding out the latest rows; rows with equal ``ts`` share a split."""
    sort_key = -unix_micros("ts")
    cutoffs = values_at_ranks(
        df,
        sort_key,
        lit(0),
        lambda sizes: {key: compute_holdout_size(n) for key, n in sizes.items()},
    )
    return df.withColumn("split_name", _split_name(sort_key <= lit(cutoffs.get(0))))


def class_sizes(complete_rows: DataFrame) -> dict[int, int]:
    """Return the row count of each observed class."""
    return dict(complete_rows.groupBy("target").count().collect())


def balanced_class_weight(sizes: Mapping[int, int]) -> Column:
    """Return a sample weight column that balances the classes and sums to the row count."""
    n_rows = sum(sizes.values())
    weights = {label: n_rows / (len(sizes) * size) for label, size in sizes.items()}
    return _lookup_by_class(weights).cast("double")


def _is_in_stratified_sample(
    df: DataFrame, id_columns: Sequence[str], seed: int
) -> Column:
    row_hash = xxhash64(lit(seed), *id_columns)
    return row_hash <= _lookup_by_class(
        values_at_ranks(df, row_hash, col("target"), _allocate_holdout_per_class)
    )


def _allocate_holdout_per_class(sizes: Mapping[int, int]) -> dict[int, int]:
    """Allocate holdout rows across classes using the largest remainder method."""
    n_rows = sum(sizes.values())
    holdout_size = compute_holdout_size(n_rows)
    quotas = {
        label: divmod(size * holdout_size, n_rows) for label, size in sizes.items()
    }
    n_unallocated = holdout_size - sum(base_count for base_count, _ in quotas.values())
    rounded_up_labels = sorted(quotas, key=lambda label: (-quotas[label][1], label))[
        :n_unallocated
    ]
    return {
        label: base_count + (label in rounded_up_labels)
        for label, (base_count, _) in quotas.items()
    }


def _lookup_by_class(values: Mapping[int, float]) -> Column:
    cases = (when(col("target") == label, value) for label, value in values.items())
    return coalesce(*cases, lit(None))


def _split_name(is_holdout: Column) -> Column:
    return when(is_holdout, TEST).otherwise(TRAIN)
