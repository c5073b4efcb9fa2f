"""Queries that prepare training data and train and evaluate price direction models."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.direction import CHAMPION
from tickwright.jobs import training_tables
from tickwright.jobs.train import live_training_set, train_model
from tickwright.models.backtest import walk_forward
from tickwright.models.learners import COMPACT_FOREST, Boosting, Forest
from tickwright.models.registry import ModelRegistry
from tickwright.models.scaler import Scaler
from tickwright.models.scoring import PROBABILITY_COLUMNS, RAW_PROBABILITY_COLUMNS
from tickwright.models.training import HoldOutRun, TrainingSet, fit_with_hold_out
from tickwright.operators import training_sets
from tickwright.sources.schemas import double_columns_ddl
from tickwright.sources.storage import new_scratch_path, temporary_tables
from tickwright.sources.tables import read_table, create_small_dataframe, table_path

_SIZE_COLUMNS_DDL = "n_train_samples bigint, n_test_samples bigint, n_features int"
_SUMMARY_METRICS_DDL = double_columns_ddl(("majority_share", "accuracy", "f1_weighted"))

log = logging.getLogger(__name__)


def load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Load the complete rows of the training table in ``data_dir``."""
    return training_tables.load_training_set(
        spark, table_path(data_dir, "training_rows")
    )


def create_registry(spark: SparkSession) -> ModelRegistry:
    """Create an empty model registry in the shared folder."""
    return ModelRegistry(spark, new_scratch_path(spark, "models"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table's row count and date range, overall and per tracked asset."""
    training_df = read_table(spark, data_dir, "training_rows")
    return training_sets.summarize_dataset(
        training_df, read_table(spark, data_dir, "assets")
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and percentages before and after dropping incomplete rows."""
    return training_sets.compute_class_distribution(
        read_table(spark, data_dir, "training_rows")
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix: complete rows, features in model order and an integer label."""
    training_df = training_tables.read_training_table(
        spark, table_path(data_dir, "training_rows")
    )
    return training_sets.build_training_matrix(training_df, ["row_id"])


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split of the complete rows, stratified by class."""
    dataset = load_training_set(spark, data_dir)
    split_df = training_sets.with_stratified_split(dataset.rows, dataset.ids)
    return split_df.select("row_id", "target", "split_name")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the complete rows by time, holding out the latest to avoid look-ahead bias."""
    split_df = training_sets.with_chronological_split(
        load_training_set(spark, data_dir).rows
    )
    return split_df.select("row_id", "ts", "target", "split_name")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on the complete rows, save it, then reload it to standardize those rows."""
    dataset = load_training_set(spark, data_dir)
    path = new_scratch_path(spark, "scaler")
    Scaler.fit(dataset.rows, dataset.features).save(spark, path)
    return (
        Scaler.load(spark, path)
        .transform(dataset.rows)
        .select("row_id", *dataset.features)
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sample weights that balance the DOWN, NEUTRAL and UP classes."""
    dataset = load_training_set(spark, data_dir)
    weight = training_sets.balanced_class_weight(dataset.class_sizes)
    return dataset.rows.select("row_id", "target", weight.alias("weight"))


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return training and hold-out predictions for error analysis."""
    return _select_predictions(
        fit_with_hold_out(load_training_set(spark, data_dir), Forest())
    )


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register gradient-boosted trees, and return training and hold-out predictions."""
    run = fit_with_hold_out(load_training_set(spark, data_dir), Boosting())
    create_registry(spark).register(run.model, CHAMPION)
    return _select_predictions(run)


def calibrated_direction_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a calibrated boosted model; return raw and calibrated probabilities."""
    run = fit_with_hold_out(
        load_training_set(spark, data_dir), Boosting(), calibrate=True
    )
    evaluation = run.evaluate()
    create_registry(spark).register(run.model, CHAMPION, evaluation)
    log.info(
        "Test log loss: %f raw, %f corrected",
        evaluation.raw_log_loss,
        evaluation.log_loss,
    )
    probability_cols = (*RAW_PROBABILITY_COLUMNS, *PROBABILITY_COLUMNS)
    return run.predictions().select(
        "row_id", "split_name", "target", *probability_cols, "prediction"
    )


def top_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten features by random forest importance."""
    model = fit_with_hold_out(load_training_set(spark, data_dir), Forest()).model
    top_features = (
        {"importance_rank": rank, "feature": feature, "importance": importance}
        for rank, (feature, importance) in enumerate(model.importances()[:10], start=1)
    )
    return create_small_dataframe(
        spark, "importance_rank int, feature string, importance double", *top_features
    )


def train_champion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a champion model on the stored table, register it and return its hold-out metrics."""
    evaluation = train_model(load_training_set(spark, data_dir), create_registry(spark))
    metric_cols = (
        "majority_share",
        "accuracy",
        "precision_weighted",
        "recall_weighted",
        "f1_weighted",
    )
    return create_small_dataframe(
        spark,
        f"model_type string, {_SIZE_COLUMNS_DDL}, {double_columns_ddl(metric_cols)}",
        asdict(evaluation),
    )


def train_sparse_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with only the four-day table available and return its metrics."""
    hourly_path = new_scratch_path(spark, "hourly-table")
    sparse_path = new_scratch_path(spark, "sparse-table")
    training_tables.build_training_table(
        read_table(spark, data_dir, "ohlc_responses"),
        read_table(spark, data_dir, "assets"),
        sparse_path,
        training_tables.SPARSE_PROFILE,
    )
    table_paths = map(training_tables.combined_path, (hourly_path, sparse_path))
    evaluation = train_model(
        training_tables.load_training_set(spark, *table_paths), create_registry(spark)
    )
    return create_small_dataframe(
        spark,
        f"profile string, {_SIZE_COLUMNS_DDL}, {_SUMMARY_METRICS_DDL}",
        asdict(evaluation),
    )


def train_live_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the features the streaming job computes and return its metrics."""
    with temporary_tables(spark, "live-profile") as persist:
        dataset = live_training_set(read_table(spark, data_dir, "ticks"), persist)
        evaluation = train_model(dataset, create_registry(spark), COMPACT_FOREST)
    class_counts = {
        f"n_{name.lower()}": size for name, size in evaluation.class_sizes.items()
    }
    counts_ddl = ", ".join(f"{name} bigint" for name in class_counts)
    schema = (
        f"profile string, {counts_ddl}, {_SIZE_COLUMNS_DDL}, {_SUMMARY_METRICS_DDL}"
    )
    return create_small_dataframe(spark, schema, asdict(evaluation) | class_counts)


def champion_challenger_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a monthly walk-forward backtest of a retrained challenger against the champion."""
    return walk_forward(load_training_set(spark, data_dir), COMPACT_FOREST)


def _select_predictions(run: HoldOutRun) -> DataFrame:
    return run.predictions().select(
        "row_id", "split_name", "target", "prediction", *PROBABILITY_COLUMNS
    )
