"""Drift queries comparing production points (usually the last hour) with the training table."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tickwright.drift import verdicts
from tickwright.drift.distances import compare
from tickwright.drift.periods import compare_periods
from tickwright.drift.profiles import profile
from tickwright.drift.samples import Samples
from tickwright.drift.screening import approximate_ks_statistics
from tickwright.functions.clock import HOUR, bucket_start
from tickwright.functions.numeric import all_finite
from tickwright.jobs.drift_check import DriftReport, check_drift
from tickwright.jobs.training_tables import read_training_table
from tickwright.operators.live_features import has_all_features, live_features
from tickwright.operators.points import pivot_fields, filter_trailing_window
from tickwright.operators.ticks import filter_valid_ticks
from tickwright.sources.schemas import MODEL_FEATURES, PRICE_POINTS
from tickwright.sources.storage import new_scratch_path
from tickwright.sources.tables import (
    read_present_columns,
    read_table,
    create_small_dataframe,
    table_path,
)

DRIFT_SUMMARY_SCHEMA = (
    "status string, reference_samples bigint, production_samples bigint, n_columns bigint, "
    "n_drifted_columns bigint, drift_share double, dataset_drift_detected boolean, "
    "drifted_columns array<string>"
)

_SAMPLE_SIZE_COLUMNS = ("n_baseline", "n_current")
_TEST_RESULT_COLUMNS = ("test_name", "score", "drifted")


def run_stored_drift_check(spark: SparkSession, data_dir: str) -> DriftReport:
    """Check the points in ``data_dir`` for drift from the training table and write the report."""
    baseline = read_training_table(spark, table_path(data_dir, "training_rows"))
    points = read_present_columns(
        spark, table_path(data_dir, "price_points"), PRICE_POINTS
    )
    return check_drift(baseline, points, new_scratch_path(spark, "drift-reports"))


def drift_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a drift check and return its sample sizes, drifted features and overall result."""
    return create_small_dataframe(
        spark, DRIFT_SUMMARY_SCHEMA, asdict(run_stored_drift_check(spark, data_dir))
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exact two-sample Kolmogorov-Smirnov (KS) test on each monitored feature."""
    return verdicts.ks_verdicts(compare(_load_last_hour_samples(spark, data_dir)))


def drift_ks_small_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KS test per asset, using exact p-values because the samples are small."""
    group_keys = ["crypto_id"]
    return verdicts.exact_ks_verdicts(
        compare(_load_last_hour_samples(spark, data_dir), group_keys), group_keys
    )


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Wasserstein distance for each monitored feature."""
    return verdicts.wasserstein_verdicts(
        compare(_load_last_hour_samples(spark, data_dir))
    )


def drift_low_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the last hour's predicted directions against the training label distribution."""
    recent_points = filter_trailing_window(read_table(spark, data_dir, "price_points"))
    samples = Samples.of_directions(_read_baseline(spark, data_dir), recent_points)
    return verdicts.category_verdicts(compare(samples))


def drift_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each monitored feature for drift, selecting the statistical test automatically."""
    results = verdicts.with_fitting_test(
        compare(_load_last_hour_samples(spark, data_dir))
    )
    return results.select("feature", *_SAMPLE_SIZE_COLUMNS, *_TEST_RESULT_COLUMNS)


def drift_by_column_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``drift_by_column`` tests on production data exported from the time-series store."""
    recent_points = pivot_fields(
        filter_trailing_window(read_table(spark, data_dir, "point_fields"))
    )
    samples = Samples.of_features(_read_baseline(spark, data_dir), recent_points)
    return verdicts.with_fitting_test(compare(samples)).select(
        "feature", *_SAMPLE_SIZE_COLUMNS, *_TEST_RESULT_COLUMNS
    )


def drift_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each asset against its own baseline, so mixed price levels cannot distort results."""
    results = verdicts.with_fitting_test(
        compare(_load_last_hour_samples(spark, data_dir), ["crypto_id"])
    )
    results_with_share = verdicts.with_drift_share(results, "crypto_id")
    return results_with_share.select(
        "crypto_id",
        "feature",
        *_SAMPLE_SIZE_COLUMNS,
        *_TEST_RESULT_COLUMNS,
        "drift_share"
    )


def drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drift results for every past hour, flagging those that would trigger retraining."""
    points = read_table(spark, data_dir, "price_points")
    samples = Samples.of_features(_read_baseline(spark, data_dir), points)
    results = verdicts.with_fitting_test(
        compare_periods(samples, bucket_start("ts", HOUR))
    )
    return (
        verdicts.with_drift_share(results, "period_start")
        .select(
            "period_start",
            "feature",
            "n_current",
            *_TEST_RESULT_COLUMNS,
            "drift_share",
            "retrain_due"
        )
        .withColumnRenamed("period_start", "hour_start")
    )


def drift_screen_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model feature's drift between the training table and all ticks."""
    baseline = _read_baseline(spark, data_dir).where(all_finite(MODEL_FEATURES))
    serving_features = live_features(
        filter_valid_ticks(read_table(spark, data_dir, "ticks"))
    )
    return approximate_ks_statistics(
        Samples(baseline, serving_features.where(has_all_features()), MODEL_FEATURES)
    )


def drift_sample_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the baseline and current samples."""
    return profile(_load_last_hour_samples(spark, data_dir))


def _read_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_rows")


def _load_last_hour_samples(spark: SparkSession, data_dir: str) -> Samples:
    recent_points = filter_trailing_window(read_table(spark, data_dir, "price_points"))
    return Samples.of_features(_read_baseline(spark, data_dir), recent_points)
