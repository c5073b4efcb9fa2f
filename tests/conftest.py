import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from tests.odd_tables import write_edge_case_tables
from tests.support import START_TIME, delete_last_commit, table
from tickwright.operators.slicing import MIN_SLICE_ROWS_SETTING
from tickwright.session import build_session
from tickwright.sources.schemas import TABLES
from tickwright.sources.tables import stream_parquet, table_path
from tickwright.streaming.jobs import MicroBatchJob


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST and a half-hour offset exposes any dependence on local time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tickwright-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(data_dir, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def tiny_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture
def short_slices(spark):
    """Lower the minimum slice size so that series with only a few dozen rows are sliced."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "20")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture
def no_forest_in_the_driver(monkeypatch):
    """Fail the test if MLlib fits or loads a random forest."""

    def fail_on_call(*_):
        raise AssertionError("MLlib would build all trees in the driver")

    monkeypatch.setattr(RandomForestClassifier, "fit", fail_on_call)
    monkeypatch.setattr(RandomForestClassificationModel, "__init__", fail_on_call)


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    """Run a job on a table in three micro-batches, simulating a crash before the second commit."""

    def run_job(job, table_name, sort_by=None):
        source = pq.read_table(table_path(odd_dir, table_name))
        source = source.sort_by(sort_by) if sort_by else source
        landing_dir = tmp_path / "landing"
        batch_size = source.num_rows // 3 + 1
        landing_dir.mkdir()

        def ingest_batches(*batch_ids):
            for i in batch_ids:
                pq.write_table(
                    source.slice(i * batch_size, batch_size),
                    landing_dir / f"{i}.parquet",
                )
                os.utime(
                    landing_dir / f"{i}.parquet", (START_TIME.timestamp() + i,) * 2
                )
            job.run(
                stream_parquet(
                    spark, str(landing_dir), TABLES[table_name], files_per_batch=1
                )
            )

        def fail_before_commit(batch, batch_id):
            type(job).process(job, batch, batch_id)
            assert batch_id == 0, "stopped on purpose"

        if isinstance(job, MicroBatchJob):
            job.process = fail_before_commit
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                ingest_batches(0, 1)
            del job.process
        else:
            ingest_batches(0, 1)
            for checkpoint in Path(job.destination).glob("checkpoint*"):
                delete_last_commit(checkpoint)
        ingest_batches(2)
        return job.result(spark)

    return run_job


@pytest.fixture
def land(spark, tmp_path):
    """Write rows to a new file in the landing directory, then run the job if one is given."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_rows(job, table_name, rows, modified=None):
        path = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
        pq.write_table(table(spark, TABLES[table_name], rows).toArrow(), path)
        if modified:
            os.utime(path, (modified.timestamp(),) * 2)
        if job:
            job.run(stream_parquet(spark, str(landing_dir), TABLES[table_name]))

    return ingest_rows
