"""Test that a stream bootstrapped from a batch backfill matches a full replay."""

import pytest

from tests.support import assert_same_rows, collect_column, delete_last_commit, table
from tickwright.operators.live_features import HISTORY_LENGTH, live_features
from tickwright.operators.ticks import filter_valid_ticks
from tickwright.sources import storage
from tickwright.sources.schemas import TICKS
from tickwright.streaming.features import LiveFeatures


def make_ticks(asset_ids):
    """Create one tick per entry in ``asset_ids``; every 13th has an invalid price of 0."""
    return [
        {
            "seq": seq,
            "crypto_id": asset_id,
            "price_usd": float(seq % 13 * (50 + seq % 7)),
        }
        for seq, asset_id in enumerate(asset_ids)
    ]


def assert_matches_batch(spark, job, ticks):
    actual_df = job.result(spark)
    expected_df = live_features(filter_valid_ticks(table(spark, TICKS, ticks)))
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns))


def test_stream_resumes_from_backfill_with_overlap_and_restart(spark, land, tmp_path):
    archived_ids = ["busy"] * 2000 + ["young"] * 2 + [None]
    ticks = make_ticks(archived_ids + ["busy", "young", "new"] * 40)
    job = LiveFeatures(str(tmp_path / "job"))
    job.start_from(table(spark, TICKS, ticks[: len(archived_ids)]))
    land(job, "ticks", ticks[1990:2050])
    assert collect_column(job.progress(spark), "n_rows") == [60 + HISTORY_LENGTH + 2]

    delete_last_commit(tmp_path / "job/checkpoint")
    restarted_job = LiveFeatures(job.destination)
    restarted_job.start_from(table(spark, TICKS, ticks))
    land(restarted_job, "ticks", ticks[2050:])
    assert_matches_batch(spark, restarted_job, ticks)


def test_interrupted_handover_exposes_no_rows_and_empty_archive_skips_no_ticks(
    spark, land, tmp_path, monkeypatch
):
    def raise_interrupted(*_args, **_kwargs):
        raise InterruptedError

    ticks = make_ticks(["a"] * 30)
    job = LiveFeatures(str(tmp_path / "job"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_text", raise_interrupted)
        job.start_from(table(spark, TICKS, ticks[:10]))
    assert job.result(spark).count() == 0
    job.start_from(table(spark, TICKS, []))
    land(job, "ticks", ticks)
    assert_matches_batch(spark, job, ticks)


def test_start_from_raises_if_stream_already_started(spark, land, tmp_path):
    ticks = make_ticks(["a"] * 3)
    job = LiveFeatures(str(tmp_path / "job"))
    land(job, "ticks", ticks)
    with pytest.raises(FileExistsError):
        job.start_from(table(spark, TICKS, ticks))
