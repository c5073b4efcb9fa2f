"""Tests that a rerun overwrites its own table but never unrelated files at the destination."""

import pytest

from tickwright.sources.csv_tables import write_csv
from tickwright.sources.storage import store


@pytest.mark.parametrize("write", [store, write_csv])
def test_rejects_destination_with_unrelated_files(spark, tmp_path, write):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("mine")
    for invalid_path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(spark.range(1), str(invalid_path))
    assert unrelated_file.read_text() == "mine"


def test_store_overwrites_existing_table(spark, tmp_path):
    store(spark.range(5), str(tmp_path))
    assert store(spark.range(2), str(tmp_path)).count() == 2
