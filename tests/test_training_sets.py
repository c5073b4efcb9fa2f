"""Tests for exact ranking, train/test splits and feature scaling."""

import math
import random
from collections import Counter

import pytest

from tests.support import timestamp_at, collect_column, collect_records, table
from tickwright.models.scaler import Scaler
from tickwright.operators import training_sets
from tickwright.plans.training import stratified_split


def test_holdout_fraction_increases_at_100_rows():
    sizes = (0, 1, 20, 99, 100, 101, 10**17 + 1)
    expected = [0, 1, 3, 15, 20, 21, 2 * 10**16 + 1]
    assert [training_sets.compute_holdout_size(size) for size in sizes] == expected


def test_stratified_split_is_exact_proportional_and_shuffled(spark, odd_dir):
    rows = collect_records(stratified_split(spark, odd_dir), "row_id")
    holdout_rows = [row for row in rows if row["split_name"] == "test"]
    assert len(holdout_rows) == math.ceil(len(rows) / 5)
    holdout_counts = Counter(row["target"] for row in holdout_rows)
    for target, class_count in Counter(row["target"] for row in rows).items():
        assert (
            abs(holdout_counts[target] - class_count * len(holdout_rows) / len(rows))
            < 1
        )
    n_holdout_in_first_half = sum(
        row["split_name"] == "test" for row in rows[: len(rows) // 2]
    )
    assert 0.35 < n_holdout_in_first_half / len(holdout_rows) < 0.65


def test_stratified_split_ignores_row_order_and_handles_rare_class(spark):
    rows = [(row_id, 1 if row_id else -1) for row_id in range(40)]

    def assign_splits(input_rows, n_partitions):
        df = table(spark, "row_id bigint, target int", input_rows).repartition(
            n_partitions
        )
        split_df = training_sets.with_stratified_split(df, ["row_id"])
        return collect_column(split_df, "split_name", "row_id")

    split_names = assign_splits(rows, 1)
    assert (split_names[0], split_names.count("test")) == ("train", 6)
    assert assign_splits(rows[::-1], 5) == split_names


def test_chronological_split_keeps_equal_timestamps_together(spark):
    hours = [*range(16), 20, 20, 20, 21]
    df = table(spark, "ts timestamp", [(timestamp_at(hours=hour),) for hour in hours])
    split_names = collect_column(
        training_sets.with_chronological_split(df), "split_name", "ts"
    )
    assert split_names == ["train"] * 16 + ["test"] * 4


def test_training_matrix_uses_available_features_and_requires_valid_row(spark):
    schema = "row_id int, atr double, rsi double, target double"
    invalid_rows = [(1, math.nan, 1.0, 1.0), (2, math.inf, 1.0, 0.0)]
    invalid_rows += [(3, 1.0, None, 0.0), (4, 1.0, 1.0, 0.5)]
    matrix_df = training_sets.build_training_matrix(
        table(spark, schema, [*invalid_rows, (5, 2.0, 3.0, -1.0)]), []
    )
    assert collect_records(matrix_df) == [{"features": [3.0, 2.0], "target": -1}]
    with pytest.raises(training_sets.NoTrainingRowsError):
        training_sets.build_training_matrix(table(spark, schema, invalid_rows), [])


def test_saved_scaler_transforms_unseen_data(spark, tmp_path):
    schema = "x double, constant double"
    path = str(tmp_path / "scaler.json")
    train_df = table(spark, schema, [(1.0, 0.1), (5.0, 0.1)] * 3)
    Scaler.fit(train_df, ["x", "constant"]).save(spark, path)
    scaled_df = Scaler.load(spark, path).transform(table(spark, schema, [(9.0, 0.1)]))
    assert collect_records(scaled_df) == [{"x": pytest.approx(3.0), "constant": 0.0}]
