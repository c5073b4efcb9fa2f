"""Small test cases with hand-calculated expected results."""

import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.support import timestamp_at, collect_records, table
from tickwright.plans import hourly, ingest, live, monitoring, training
from tickwright.sources.schemas import MODEL_FEATURES, TABLES
from tickwright.sources.tables import table_path


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a helper that queries the given tables and returns selected columns as sorted tuples."""

    def run_query(query, columns, **tables):
        for name, rows in tables.items():
            path = table_path(str(tmp_path), name)
            pq.write_table(table(spark, TABLES[name], rows).toArrow(), path)
        result_df = query(spark, str(tmp_path)).select(*columns.split())
        return [
            tuple(row.values())
            for row in collect_records(result_df.sort(*result_df.columns))
        ]

    return run_query


def make_numbered_rows(columns, *values, number="seq"):
    return [
        {number: n, **dict(zip(columns.split(), row))} for n, row in enumerate(values)
    ]


def candles(columns, *values):
    timestamped_values = ((timestamp_at(hours=hour), *rest) for hour, *rest in values)
    rows = make_numbered_rows(f"ts {columns}", *timestamped_values, number="load_id")
    return [{"symbol": "A", **row} for row in rows]


def test_class_distribution_and_weights(answer):
    values = (1, 5), (1, 5), (1, 5), (-1, 5), (0, None), (None, 5)
    rows = make_numbered_rows("target rsi", *values, number="row_id")
    rows = [dict.fromkeys(MODEL_FEATURES, 0.0) | row for row in rows]
    distribution = answer(
        training.class_distribution, "label pct_rows pct_complete", training_rows=rows
    )
    assert distribution == [("DOWN", 20, 25), ("NEUTRAL", 20, 0), ("UP", 60, 75)]
    weights = answer(training.balanced_class_weights, "target weight")
    assert weights == [(-1, 2), *[(1, approx(2 / 3))] * 3]


def test_true_range_and_atr(answer):
    flat_prices = ((hour, 11, 9, 10) for hour in range(13))
    candle_rows = candles(
        "high low close", *flat_prices, (13, 26, 25, 25), (14, None, 2, 2)
    )
    ranges = answer(hourly.hourly_atr, "true_range atr", hourly_candles=candle_rows)
    assert ranges == [(2, None)] * 13 + [(16, 3), (23, 4.5)]


def test_volume_features(answer):
    candle_rows = candles(
        "close volume", *((n, 1, v) for n, v in enumerate((0, 2, 4, 6, 18, None, 9)))
    )
    columns = "ts volume_sma_5 volume_ratio volume_change"
    features = answer(
        hourly.hourly_volume_features, columns, hourly_candles=candle_rows
    )
    assert [row[3] for row in features] == [None, None, 1, 0.5, 2, 0, -0.5]
    assert [row[1:3] for row in features] == [(None, None)] * 4 + [(6, 3)] + [
        (None, None)
    ] * 2


def test_series_with_mostly_null_volume_is_sliced(
    answer, spark, tmp_path, short_slices
):
    candle_rows = candles(
        "close volume", *((n, 1, {3: 2, 900: 5}.get(n)) for n in range(1000))
    )
    changes = answer(
        hourly.hourly_volume_features, "ts volume_change", hourly_candles=candle_rows
    )
    assert [change for _, change in changes] == [None] * 4 + [0] * 896 + [1.5] + [
        0
    ] * 99
    partition_ids_df = hourly.hourly_volume_features(spark, str(tmp_path)).selectExpr(
        "spark_partition_id()"
    )
    assert partition_ids_df.distinct().count() > 1


def test_training_serving_skew(answer):
    # Prices double each step, gaining 3,100% over 5 steps but only 1,500% over the live profile's 4.
    candle_rows = candles("high low close", *((n, 2**n, 2**n, 2**n) for n in range(7)))
    columns = "feature n_compared max_abs_gap"
    skew_rows = answer(
        hourly.training_serving_skew, columns, hourly_candles=candle_rows
    )
    assert ("roc_5", 2, 1600) in skew_rows


def test_ticks_are_validated_counted_and_resampled_to_candles(answer):
    ticks = make_numbered_rows(
        "crypto_id price_usd fetch_timestamp",
        ("a", 5, "2025-03-01T00:00:20Z"),
        ("a", 3, "2025-03-01T01:00:10+01:00"),
        ("a", -1, "2025-03-01T00:00:15Z"),
        ("a", 7, "2025-03-01T01:00:00Z"),
        ("a", 9, "yesterday"),
        ("a", 0, None),
        ("a", None, None),
        ("", 1, None),
    )
    validation_statuses = [
        status for _, status in answer(ingest.tick_validate, "seq verdict", ticks=ticks)
    ]
    assert validation_statuses == ["valid"] * 5 + [
        "zero_price",
        "missing_price",
        "missing_id",
    ]
    assert answer(ingest.candle_resample, "ts open high low close n_ticks") == [
        (timestamp_at(), 3, 5, -1, 5, 3),
        (timestamp_at(hours=1), 7, 7, 7, 7, 1),
    ]
    assert answer(live.message_counts, "bucket_end n_messages messages_total") == [
        (timestamp_at(seconds=15), 1, 1),
        (timestamp_at(seconds=30), 2, 3),
        (timestamp_at(hours=1, seconds=15), 1, 4),
    ]
    gauges = answer(live.asset_gauges, "n_messages buffer_size current_price rsi")
    assert gauges == [(5, 5, 9, None)]


def test_candles_are_rolled_up_numbered_and_upserted(answer):
    candle_rows = candles(
        "open high close", (0, 1, 9, 2), (1, 2, 4, 3), (1, 2, 5, 4), (96, 6, 6, 6)
    )
    columns = "ts open high close n_candles"
    rollup_rows = answer(
        ingest.candle_rollup_four_day, columns, hourly_candles=candle_rows
    )
    assert rollup_rows == [
        (timestamp_at(), 1, 9, 4, 2),
        (timestamp_at(days=4), 6, 6, 6, 1),
    ]
    assets = [("a", "A"), ("unlisted", "B")]
    numbered_rows = answer(
        ingest.tracked_trailing_history, "crypto_id row_no close", assets=assets
    )
    assert numbered_rows == [("a", 1, 2), ("a", 2, 4), ("a", 3, 6)]

    json_candles = (
        f'{{"time": {timestamp_at(hours=hour).timestamp():.0f}, "open": 6, "high": 6, "close": 6}}'
        for hour in (1, 2, 96)
    )
    body = f'{{"Response": "Success", "Data": {{"Data": [{", ".join(json_candles)}]}}}}'
    responses = [(1, "A", timestamp_at(), 200, body)]
    columns = "ts close merge_action"
    merged_rows = answer(
        ingest.candle_history_upsert, columns, ohlcv_responses=responses
    )
    expected = [(2, "kept"), (6, "updated"), (6, "inserted"), (6, "unchanged")]
    assert [row[1:] for row in merged_rows] == expected


def test_gaps_start_after_listing_and_can_be_open_ended(answer):
    candle_rows = candles(
        "close", (0, 0), (2, 5), (2.5, 6), (4, 9), (4, None), (6, 7), (7, 8), (9, 0)
    )
    columns = "gap_start n_hours n_unusable is_open close_before close_after"
    assert answer(ingest.candle_gap_report, columns, hourly_candles=candle_rows) == [
        (timestamp_at(hours=3), 3, 1, False, 6, 7),
        (timestamp_at(hours=8), 2, 1, True, 8, None),
    ]


def test_field_pivot_uses_last_written_value(answer):
    writes = make_numbered_rows(
        "measurement field value",
        ("crypto_price", "rsi", 40),
        ("crypto_indicators", "rsi", 45),
        ("crypto_indicators", "momentum", 2),
        ("other", "price", 1),
    )
    field_rows = [{"ts": timestamp_at(), **write} for write in writes]
    columns = "crypto_id price rsi momentum_5 is_complete"
    pivoted_rows = answer(monitoring.field_pivot, columns, point_fields=field_rows)
    assert pivoted_rows == [("", None, 45, 2, False)]


def test_threshold_bands_prediction_distribution_and_traffic_split(answer):
    points = make_numbered_rows(
        "crypto_id rsi latency_seconds prediction_label model_variant",
        ("a", 29.9, 0.049, "UP", "champion"),
        ("a", 30, 0.05, "UP", "champion"),
        ("b", 70, 0.1, "DOWN", "champion"),
        ("b", None, None, "UP", "challenger"),
    )
    columns = "seq rsi_signal_band latency_band"
    assert answer(monitoring.threshold_bands, columns, price_points=points) == [
        (0, "red", "green"),
        (1, "yellow", "yellow"),
        (2, "green", "red"),
        (3, None, None),
    ]
    assert answer(
        monitoring.prediction_distribution, "crypto_id prediction_label share"
    ) == [
        ("", "DOWN", 0.25),
        ("", "UP", 0.75),
        ("a", "UP", 1),
        ("b", "DOWN", 0.5),
        ("b", "UP", 0.5),
    ]
    traffic_split = answer(
        monitoring.variant_traffic_split, "model_variant n_down n_up actual_ratio"
    )
    assert traffic_split == [("challenger", 0, 1, 0.25), ("champion", 1, 2, 0.75)]
