"""Build training tables from landed candle responses and load them for training.

Each table directory contains ``combined`` and ``by_asset`` as CSV, and ``reports`` as Parquet.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tickwright.concurrency import run_concurrently
from tickwright.functions.numeric import is_finite
from tickwright.models.training import HOURLY, SPARSE, TrainingSet
from tickwright.operators import training_sets
from tickwright.operators.hourly_features import (
    ASSET_HOURS,
    HOURLY_INDICATORS,
    with_hourly_features,
)
from tickwright.operators.series import deduplicate_by_version, repartition_series
from tickwright.operators.slicing import Series
from tickwright.operators.sparse_features import SPARSE_INDICATORS, with_sparse_features
from tickwright.sources import candle_responses, csv_tables, storage
from tickwright.sources.schemas import BASIC_FEATURES, MODEL_FEATURES, TRAINING_ROWS
from tickwright.sources.tables import read_present_columns

TRAINING_TABLE_KEYS = ("crypto_id", "ts")

_MIN_ASSETS_PER_TASK = 16

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProviderProfile:
    """Configuration for transforming one provider's responses into a training table."""

    requested_by: str
    parse: Callable[[DataFrame], DataFrame]
    flatten: Callable[[DataFrame], DataFrame]
    add_features: Callable[[DataFrame, Series], DataFrame]
    indicators: tuple[str, ...]
    model_features: tuple[str, ...]


HOURLY_PROFILE = ProviderProfile(
    "symbol",
    candle_responses.parse_ohlcv,
    candle_responses.flatten_ohlcv,
    with_hourly_features,
    HOURLY_INDICATORS,
    MODEL_FEATURES,
)
SPARSE_PROFILE = ProviderProfile(
    "crypto_id",
    candle_responses.parse_ohlc,
    candle_responses.flatten_ohlc,
    with_sparse_features,
    SPARSE_INDICATORS,
    BASIC_FEATURES,
)


def combined_path(destination: str) -> str:
    """Return the path of the combined (all assets) table under ``destination``."""
    return f"{destination}/combined"


def build_training_table(
    responses: DataFrame,
    assets: DataFrame,
    destination: str,
    profile: ProviderProfile = HOURLY_PROFILE,
    keep: storage.PersistFn | None = None,
) -> DataFrame:
    """Write features from each tracked asset's latest usable response and read them back.

    If no asset has candles, the result is empty and ``destination`` is left unchanged. If ``keep``
    is given, the rows are read back from Parquet instead, so training avoids parsing the CSV files.
    """
    spark = responses.sparkSession
    fetches = _classify_responses(responses, profile)
    latest_fetches = _get_latest_usable_fetches(fetches, assets, profile)
    n_assets = latest_fetches.count()
    table = _build_feature_rows(responses, latest_fetches, n_assets, profile)
    if not n_assets:
        outcome_counts = dict(fetches.groupBy("outcome").count().collect())
        log.warning(
            "No tracked asset has candles, so nothing is written; fetches: %s",
            outcome_counts,
        )
        return table

    with storage.cached(table):
        csv_tables.write_csv(table, combined_path(destination))
        reports = {
            "skipped_responses": fetches.where(~col("has_candles")).drop("has_candles"),
            "summary": training_sets.summarize_dataset(table, assets),
            "targets": training_sets.compute_class_distribution(
                table, profile.model_features
            ),
        }
        reports_dir = f"{destination}/reports"
        # Sequential writes would leave the executors idle while each is planned and committed.
        writes = [
            lambda: keep(table) if keep else None,
            partial(csv_tables.write_csv_per_asset, table, f"{destination}/by_asset"),
            *(
                partial(storage.store, df, f"{reports_dir}/{name}")
                for name, df in reports.items()
            ),
        ]
        persisted, *_ = run_concurrently(spark, call, writes)
        log.info(
            "Wrote the table and reports of %d assets to %s", n_assets, destination
        )
        if keep:
            return persisted
    return csv_tables.read_csv(spark, combined_path(destination), table.schema)


def round_trip_csv(df: DataFrame, destination: str) -> DataFrame:
    """Write one CSV table per asset, write their union as the combined table, and read it back."""
    spark = df.sparkSession
    by_asset_path = f"{destination}/by_asset"
    by_asset = repartition_series(df, Series(("crypto_id",), ("ts", "row_id")))
    csv_tables.write_csv_per_asset(by_asset, by_asset_path)
    combined = csv_tables.read_csv(spark, by_asset_path, df.schema)
    csv_tables.write_csv(combined, combined_path(destination))
    return csv_tables.read_csv(spark, combined_path(destination), df.schema)


def read_training_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a training table as Parquet if ``path`` ends in ``.parquet``, otherwise as CSV."""
    if path.rstrip("/").endswith(".parquet"):
        return read_present_columns(spark, path, TRAINING_ROWS)
    # Materialize the table: training scans it several times, and CSV is slow to parse.
    table = csv_tables.read_present_csv_columns(spark, path, TRAINING_ROWS)
    return storage.materialize(table, "training-table")


def load_training_set(
    spark: SparkSession, hourly_path: str | None, sparse_path: str | None = None
) -> TrainingSet:
    """Load the hourly table (all features), falling back to the sparse table (basic features)."""
    candidates = (
        (hourly_path, MODEL_FEATURES, HOURLY),
        (sparse_path, BASIC_FEATURES, SPARSE),
    )
    for path, features, profile in candidates:
        if path and storage.exists(spark, path):
            table = read_training_table(spark, path)
            id_columns = (
                ("row_id",) if "row_id" in table.columns else TRAINING_TABLE_KEYS
            )
            return TrainingSet.of(table, id_columns, features, profile)
    checked_paths = " or ".join(filter(None, (hourly_path, sparse_path)))
    raise FileNotFoundError(f"No training table at {checked_paths}; build one first")


def _classify_responses(responses: DataFrame, profile: ProviderProfile) -> DataFrame:
    """Materialize the outcome of each response, dropping the response body."""
    outcomes = profile.parse(responses).select(
        "fetch_id", profile.requested_by, "fetched_at", "outcome", "has_candles"
    )
    return storage.materialize(
        outcomes.fillna({"has_candles": False}), "fetch-outcomes"
    )


def _get_latest_usable_fetches(
    fetches: DataFrame, assets: DataFrame, profile: ProviderProfile
) -> DataFrame:
    """Return the ``fetch_id`` of the latest response with candles for each tracked asset."""
    return (
        fetches.where("has_candles")
        .groupBy(profile.requested_by)
        .agg(F.max("fetch_id").alias("fetch_id"))
        .join(assets, profile.requested_by)
        .select("fetch_id", "crypto_id")
    )


def _build_feature_rows(
    responses: DataFrame,
    latest_fetches: DataFrame,
    n_assets: int,
    profile: ProviderProfile,
) -> DataFrame:
    # Each series is one response, so it needs no slicing and this is the last shuffle. Size it
    # explicitly, as Spark would size it by the response bodies, not the much larger feature rows.
    max_partitions = int(
        responses.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = min(max_partitions, n_assets // _MIN_ASSETS_PER_TASK + 2)
    # Response bodies compress so well that Spark would underestimate their size and broadcast them.
    bodies = responses.drop("crypto_id").join(
        latest_fetches.hint("shuffle_hash"), "fetch_id"
    )
    items = profile.flatten(bodies.repartition(n_partitions, "crypto_id")).drop(
        "fetch_id"
    )
    keys = [name for name in ("crypto_id", "symbol", "ts") if name in items.columns]
    candles = deduplicate_by_version(items, keys, ["item_index"])
    finite_indicators = (
        when(is_finite(name), col(name)).alias(name) for name in profile.indicators
    )
    return profile.add_features(candles, ASSET_HOURS).select(
        *candles.columns, *finite_indicators, "target"
    )
