"""Tests for the physical plans that queries should produce on a cluster."""

import re

import pytest
from tickwright.plans import drift, hourly, ingest, live, monitoring
from tickwright.sources.tables import read_table


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain_query(query):
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        hourly.features_hourly,
        live.tick_history_macd,
        monitoring.scraped_latency_rate,
        drift.drift_by_column,
        drift.drift_history,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    plan_of, short_slices, query
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan_of(query)
    )


def test_indicator_uses_one_shuffle_and_prunes_unused_columns(plan_of):
    plan = plan_of(live.live_rsi)
    assert (
        extract_operators(plan).count("Exchange"),
        extract_operators(plan).count("Sort"),
    ) == (1, 1)
    assert "ReadSchema: struct<seq:bigint,crypto_id:string,price_usd:double>" in plan
    assert "SQRT" in plan_of(live.live_volatility) and "SQRT" not in plan


def test_latest_prices_limit_is_applied_before_shuffle(plan_of):
    assert "15, Partial" in plan_of(live.asset_gauges)


def test_trailing_range_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(ts,", plan_of(monitoring.latest_signals)
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.ohlcv_payload_flatten,
        ingest.ohlc_array_flatten,
        ingest.quote_snapshot_flatten,
    ],
)
def test_response_body_is_reparsed_only_on_failure(plan_of, query):
    first, second = re.findall(
        r"(coalesce\()?static_invoke\(\w+\.parseJson", plan_of(query)
    )
    assert first and not second


@pytest.mark.parametrize("query", [drift.drift_by_column, drift.drift_history])
def test_sliced_drift_queries_do_not_rescan_source_tables(plan_of, short_slices, query):
    assert not re.search("training_rows|price_points", plan_of(query))


def test_sample_profile_merges_sketches_in_two_stages(plan_of):
    shuffle_keys = re.findall(
        r"hashpartitioning\(side#\d+, (\w+)", plan_of(drift.drift_sample_profile)
    )
    assert shuffle_keys == ["group", "feature"]
