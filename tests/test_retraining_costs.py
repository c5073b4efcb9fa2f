"""Tests for the data movement and storage costs of a training table build, on synthetic responses."""

import json
from threading import Barrier

import pytest

from tests.support import assert_same_rows, timestamp_at, table
from tickwright.jobs import training_tables
from tickwright.sources import csv_tables, storage
from tickwright.sources.schemas import TABLES

SYMBOLS = ("AAA", "BBB", "CCC")


@pytest.fixture(scope="module")
def assets(spark):
    assets_df = table(
        spark, TABLES["assets"], [(symbol.lower(), symbol) for symbol in SYMBOLS]
    )
    return storage.materialize(assets_df, "assets")


@pytest.fixture(scope="module")
def responses(spark):
    ohlcv_fields = ("open", "high", "low", "close", "volumefrom", "volumeto")
    candles = [
        {"time": int(timestamp_at(hours=n).timestamp())}
        | dict.fromkeys(ohlcv_fields, 100.0 + n * n % 7)
        for n in range(60)
    ]
    body = json.dumps({"Response": "Success", "Data": {"Data": candles}})
    rows = [
        (n, symbol, timestamp_at(days=3), 200, body) for n, symbol in enumerate(SYMBOLS)
    ]
    return storage.materialize(
        table(spark, TABLES["ohlcv_responses"], rows), "responses"
    )


def test_response_bodies_are_not_broadcast(responses, assets, capsys):
    profile = training_tables.HOURLY_PROFILE
    fetches_df = training_tables._classify_responses(responses, profile)
    latest_fetches_df = training_tables._get_latest_usable_fetches(
        fetches_df, assets, profile
    )
    features_df = training_tables._build_feature_rows(
        responses, latest_fetches_df, len(SYMBOLS), profile
    )
    features_df.explain()
    [join_line] = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Join [fetch_id" in line
    ]
    assert "Broadcast" not in join_line
    assert features_df.count() == 180


def test_writes_one_file_per_asset(spark, tmp_path):
    schema = "crypto_id string, ts timestamp, price double"
    df = table(
        spark,
        schema,
        [(asset, timestamp_at(hours=n), n / 3) for asset in "abc" for n in range(4)],
    )
    for input_df in (df, df.where("crypto_id <> 'c'")):
        csv_tables.write_csv_per_asset(input_df.repartition("crypto_id"), str(tmp_path))
        assert_same_rows(csv_tables.read_csv(spark, str(tmp_path), schema), input_df)
    assert [
        len(list(partition_dir.iterdir())) for partition_dir in tmp_path.glob("asset=*")
    ] == [1, 1]


def test_training_table_is_materialized_concurrently_with_per_asset_write(
    spark, responses, assets, tmp_path, monkeypatch
):
    barrier = Barrier(2, timeout=20)
    original_write = csv_tables.write_csv_per_asset

    def write_after_barrier(df, path):
        barrier.wait()
        original_write(df, path)

    def materialize_after_barrier(df):
        barrier.wait()
        return storage.materialize(df, "kept")

    monkeypatch.setattr(csv_tables, "write_csv_per_asset", write_after_barrier)
    training_df = training_tables.build_training_table(
        responses, assets, str(tmp_path), keep=materialize_after_barrier
    )
    assert training_df.count() == 180
    for subdir in ("combined", "by_asset"):
        assert_same_rows(
            csv_tables.read_csv(spark, str(tmp_path / subdir), training_df.schema),
            training_df,
        )
    reports = {file.parent.name for file in tmp_path.glob("reports/*/_SUCCESS")}
    assert reports == {"skipped_responses", "summary", "targets"}
