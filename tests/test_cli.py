"""End-to-end tests for the CLI jobs and their outputs."""

import json
from pathlib import Path

import pytest

from tests.support import (
    START_TIME,
    assert_same_rows,
    collect_column,
    collect_records,
    table,
)
from tickwright.cli import main
from tickwright.models.registry import ModelRegistry
from tickwright.sources.schemas import OHLCV_RESPONSES, TABLES
from tickwright.sources.tables import table_path


@pytest.fixture
def run(spark, tiny_dir, capsys):
    """Provide a CLI runner that resolves table names to paths and returns the job's stdout."""

    def run_job(command, *flags, **options):
        for name, value in options.items():
            value = table_path(tiny_dir, value) if value in TABLES else str(value)
            flags += (f"--{name.replace('_', '-')}", value)
        main([command, *flags])
        return capsys.readouterr().out

    return run_job


@pytest.fixture
def failed_fetches(spark, tmp_path):
    path = tmp_path / "failed.parquet"
    table(spark, OHLCV_RESPONSES, [(1, "VLMR", START_TIME, 503, None)]).write.parquet(
        str(path)
    )
    return path


def list_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("*"))


@pytest.mark.parametrize(
    ("command", "options", "output"),
    [
        ("validate-ticks", {"ticks": "ticks"}, "ticks/status=rejected"),
        ("backfill", {"ticks": "ticks"}, "live_features"),
        ("store-points", {"points": "price_points"}, "data"),
        ("stream", {"job": "candles", "source": "ticks"}, "candles/data"),
        (
            "watch-predictions",
            {"points": "price_points", "baseline": "training_rows"},
            "hours/data",
        ),
        ("stream", {"job": "features", "source": "ticks"}, "rows"),
        (
            "stream",
            {"job": "features", "source": "ticks", "archive": "ticks"},
            "handover/live_features",
        ),
        ("find-gaps", {"candles": "hourly_candles"}, "candle_gaps"),
        ("operations-dashboard", {"samples": "metric_samples"}, "operations_panels"),
    ],
)
def test_rerun_is_idempotent_and_preserves_unrelated_files(
    spark, run, tmp_path, command, options, output
):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.touch()
    results = []
    for _ in range(2):
        run(command, destination=tmp_path, **options)
        results.append(spark.read.parquet(str(tmp_path / output)).toArrow())
    assert results[0].num_rows > 0 and unrelated_file.exists()
    assert_same_rows(*results)


def test_refresh_features_without_existing_history(spark, run, tmp_path):
    output_dirs = {"history": tmp_path / "history", "features": tmp_path / "features"}
    run("refresh-features", responses="ohlcv_responses", **output_dirs)
    candles_df, features_df = (
        spark.read.parquet(str(path / "data")) for path in output_dirs.values()
    )
    assert candles_df.count() == features_df.count() > 0


def test_build_table_writes_reports_and_preserves_output_when_fetches_fail(
    spark, run, tmp_path, failed_fetches
):
    output_dir = tmp_path / "table"
    run(
        "build-table",
        responses="ohlcv_responses",
        assets="assets",
        destination=output_dir,
    )
    combined_df = spark.read.csv(str(output_dir / "combined"), header=True)
    per_asset_df = spark.read.csv(str(output_dir / "by_asset"), header=True)
    summary_df = spark.read.parquet(str(output_dir / "reports/summary"))
    assert (
        combined_df.count()
        == per_asset_df.count()
        == max(collect_column(summary_df, "n_rows"))
        > 0
    )

    files_before = list_files(output_dir)
    run(
        "build-table", responses=failed_fetches, assets="assets", destination=output_dir
    )
    assert list_files(output_dir) == files_before


def test_train_raises_clear_error_when_table_is_missing(run, tmp_path):
    with pytest.raises(FileNotFoundError, match="build one first"):
        run(
            "train",
            table=tmp_path / "hourly",
            sparse_table=tmp_path / "sparse",
            models=tmp_path,
        )


def test_retrain_uses_fallback_rejects_small_tables_and_preserves_champion(
    spark, run, data_dir, tmp_path, failed_fetches
):
    baseline_path = table_path(data_dir, "training_rows")
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    options = {"models": registry.path, "learner": "compact-forest"}
    run("train", table=baseline_path, **options)
    initial_roles = registry.roles()
    options |= {
        "responses": failed_fetches,
        "assets": "assets",
        "destination": tmp_path,
    }

    small_table_path = tmp_path / "few.parquet"
    spark.read.parquet(baseline_path).limit(99).write.parquet(str(small_table_path))
    rejected_result = json.loads(
        run("retrain", "--force", baseline=small_table_path, **options)
    )
    assert rejected_result["retraining"]["evaluation"] is None
    no_drift_output = run(
        "retrain",
        baseline=baseline_path,
        points="price_points",
        threshold=1.1,
        **options,
    )
    assert json.loads(no_drift_output)["retraining"] is None
    assert registry.roles() == initial_roles

    forced_result = json.loads(
        run("retrain", "--force", baseline=baseline_path, **options)
    )
    assert forced_result["retraining"]["data_source"] == "stored"
    assert registry.roles().keys() == {"champion", "challenger"}
    assert registry.roles()["champion"] == initial_roles["champion"]
    assert "forced" in run("status", models=registry.path)


def test_train_and_forecast_with_named_estimator(spark, run, tmp_path):
    learner = 'LogisticRegression{"maxIter": 3}'
    models_dir = tmp_path / "models"
    train_output = run(
        "train",
        "--calibrate",
        table="training_rows",
        learner=learner,
        models=models_dir,
    )
    assert json.loads(train_output)["raw_log_loss"] > 0
    assert (
        ModelRegistry(spark, str(models_dir)).runs().first().parameters["maxIter"]
        == "3"
    )
    tables = {"history": "hourly_candles", "source": "ohlcv_responses"}
    run("forecast", models=models_dir, destination=tmp_path, **tables)
    assert (
        spark.read.parquet(str(tmp_path / "forecasts")).where("prob_up > 0").count() > 0
    )


def test_market_dashboard_supports_historical_as_of_time(
    spark, run, tiny_dir, tmp_path
):
    timestamps = collect_column(
        spark.read.parquet(table_path(tiny_dir, "point_fields")), "ts", "ts"
    )
    as_of = timestamps[len(timestamps) // 2]
    options = {"now": as_of.isoformat(), "minutes": 120, "bucket_seconds": 3600}
    run("market-dashboard", export="point_fields", destination=tmp_path, **options)
    panels = collect_records(spark.read.parquet(str(tmp_path / "market_panels")))
    assert {row["ts"].minute for row in panels if row["panel"] == "prices"} == {0}
    assert max(row["ts"] for row in panels if row["label"]) <= as_of


def test_lifecycle_evaluates_champion_and_challenger(spark, run, data_dir, tmp_path):
    tables = {
        "assets": "assets",
        "responses": "ohlcv_responses",
        "polls": "session_polls",
    }
    paths = {option: table_path(data_dir, name) for option, name in tables.items()}
    result = json.loads(
        run("lifecycle", destination=tmp_path, learner="compact-forest", **paths)
    )
    assert result["points_before"] > result["scored_before"] > 0
    assert result["drift"]["retrain_due"] and result["retraining"]["evaluation"]
    assert (
        result["promotion"]["champion_judged"]
        > result["promotion"]["challenger_judged"]
        > 0
    )

    registry = ModelRegistry(spark, str(tmp_path / "models"))
    initial_roles = {
        record["role"]: record["version"] for record in collect_records(registry.runs())
    }
    promoted_roles = {
        "champion": initial_roles["challenger"],
        "backup": initial_roles["champion"],
    }
    assert registry.roles() == (
        promoted_roles if result["promotion"]["promoted"] else initial_roles
    )


def test_monitor_output_feeds_dashboards_and_drift_check(spark, run, tmp_path):
    run(
        "monitor",
        topic="tick_messages",
        models=tmp_path / "models",
        destination=tmp_path,
    )
    run("market-dashboard", export=tmp_path / "point_fields", destination=tmp_path)
    run(
        "operations-dashboard",
        samples=tmp_path / "metric_samples",
        destination=tmp_path,
    )
    for name in ("panels", "market_panels", "operations_panels"):
        assert spark.read.parquet(str(tmp_path / name)).count() > 0
    options = {"baseline": "training_rows", "minutes": 10_000, "destination": tmp_path}
    assert (
        json.loads(run("drift", export=tmp_path / "point_fields", **options))["status"]
        == "ok"
    )
