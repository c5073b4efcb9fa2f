"""Base classes that start, monitor and stop a job's streaming queries."""

import logging
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    flatten,
    get,
    map_entries,
    map_from_entries,
    map_values,
    transform,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickwright.functions.clock import MILLISECOND
from tickwright.sources import storage
from tickwright.sources.tables import create_small_dataframe

PROGRESS_REPORT_INTERVAL = timedelta(seconds=15)

_POLL_INTERVAL_SECONDS = 1
_FILE_MANAGER_CONFIG_KEY = "spark.sql.streaming.checkpointFileManagerClass"
_FILE_SYSTEM_MANAGER_CLASS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_PROGRESS_SCHEMA = (
    "batchId bigint, timestamp timestamp, numInputRows bigint, durationMs map<string, bigint>, "
    "stateOperators array<struct<numRowsTotal: bigint, numRowsUpdated: bigint>>, "
    "observedMetrics map<string, map<string, bigint>>"
)

Writers = dict[str, DataStreamWriter]

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that stores its tables, checkpoints and progress under ``destination``."""

    def __init__(self, destination: str):
        self.destination = destination
        self._last_logged = -1

    def run(
        self, stream_df: DataFrame, trigger_interval: timedelta | None = None
    ) -> None:
        """Process all data that has arrived since the last run, then return.

        If ``trigger_interval`` is set, keep running and trigger a micro-batch at that interval.
        """
        with self.running(stream_df, trigger_interval) as queries:
            self._watch(stream_df.sparkSession, queries)

    @contextmanager
    def running(
        self, stream_df: DataFrame, trigger_interval: timedelta | None
    ) -> Iterator[list[StreamingQuery]]:
        """Start and yield the job's queries, main query first, and stop them on exit."""
        spark, queries = stream_df.sparkSession, []

        def start_queries(writers: Writers, interval: timedelta | None) -> None:
            for name, writer in writers.items():
                checkpoint = f"{self.destination}/checkpoint{name and '-'}{name}"
                queries.append(
                    _start_query(
                        spark,
                        _with_processing_time_trigger(writer, interval),
                        checkpoint,
                    )
                )
                exit_stack.callback(queries[-1].stop)

        self.report(spark)
        with ExitStack() as exit_stack:
            start_queries(
                {"": self.writer(stream_df), **self.side_writers(stream_df)},
                trigger_interval,
            )
            exit_stack.callback(self._log_progress, spark, queries[0])
            if trigger_interval is None:
                self._watch(spark, queries)
            start_queries(
                self.followers(spark),
                None if trigger_interval is None else PROGRESS_REPORT_INTERVAL,
            )
            yield queries
        self.report(spark)

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return the writer for the job's main query."""

    def side_writers(self, stream_df: DataFrame) -> Writers:
        """Return writers for additional queries on the same stream, keyed by name."""
        return {}

    def followers(self, spark: SparkSession) -> Writers:
        """Return named writers that read the main query's committed output without blocking it."""
        return {}

    def report(self, spark: SparkSession) -> None:
        """Publish the job's status, if it has one; called before, during and after a run."""

    @abstractmethod
    def result(self, spark: SparkSession) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def progress(self, spark: SparkSession) -> DataFrame:
        """Return the main query's input rows, duration, state rows and observed metrics per batch.

        This adds no work to the stream, but the last few seconds are lost if the process is killed.
        """
        progress_dir = f"{self.destination}/progress"
        state_operator = get("stateOperators", 0)
        progress_df = create_small_dataframe(spark, _PROGRESS_SCHEMA)
        if storage.exists(spark, progress_dir):
            progress_df = spark.read.schema(_PROGRESS_SCHEMA).json(progress_dir)
        metric_entries = flatten(transform(map_values("observedMetrics"), map_entries))
        return progress_df.select(
            col("batchId").alias("batch_id"),
            col("timestamp").alias("started_at"),
            col("numInputRows").alias("n_rows"),
            (col("durationMs.triggerExecution") / 1000).alias("seconds"),
            state_operator.numRowsTotal.alias("n_state_rows"),
            state_operator.numRowsUpdated.alias("n_state_rows_updated"),
            map_from_entries(metric_entries).alias("counts"),
        )

    def _watch(self, spark: SparkSession, queries: list[StreamingQuery]) -> None:
        """Report progress periodically until all queries terminate, raising the first failure."""
        last_report_time = time.monotonic()
        for query in queries:
            while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
                for terminated_query in (
                    other for other in queries if not other.isActive
                ):
                    terminated_query.awaitTermination()
                if (
                    time.monotonic() - last_report_time
                    >= PROGRESS_REPORT_INTERVAL.total_seconds()
                ):
                    self._log_progress(spark, queries[0])
                    self.report(spark)
                    last_report_time = time.monotonic()

    def _log_progress(self, spark: SparkSession, query: StreamingQuery) -> None:
        executed_batches = (
            batch for batch in query.recentProgress if "addBatch" in batch.durationMs
        )
        if unlogged := [
            batch for batch in executed_batches if batch.batchId > self._last_logged
        ]:
            path = f"{self.destination}/progress/{unlogged[0].batchId}-{uuid.uuid4().hex[:8]}.json"
            storage.write_text(spark, path, "\n".join(batch.json for batch in unlogged))
            self._last_logged = unlogged[-1].batchId
            n_rows = sum(batch.numInputRows for batch in unlogged)
            log.info(
                "Took %d more rows, up to micro-batch %d", n_rows, self._last_logged
            )


class MicroBatchJob(StreamJob):
    """A job that processes each micro-batch as a static DataFrame using ``foreachBatch``."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.prepare(stream_df).writeStream.foreachBatch(self.process)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before micro-batches are passed to ``process``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""


class StatefulMicroBatchJob(MicroBatchJob):
    """A ``MicroBatchJob`` with a stateful ``prepare`` that must be evaluated once per micro-batch.

    The micro-batch is first materialized to storage. With caching, every action would run one task
    per state partition regardless of row count, and each task would report metrics for the entire
    upstream plan. The batch is read back with the caller's session because the streaming session
    does not coalesce small shuffle partitions.
    """

    output_mode = "append"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
            with storage.temporary_tables(
                stream_df.sparkSession, "micro-batch"
            ) as materialize:
                self.process(materialize(batch_df), batch_id)

        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(materialize_and_process)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> StreamingQuery:
    """Start a query, using the FileSystem-based checkpoint manager on mounted file systems.

    That manager commits with plain renames, which are atomic there. Without Hadoop's native
    library, Spark's default manager spawns several processes per rename. A query captures its
    config at startup, so the setting can be unset afterwards. A manager already configured on the
    session is not overridden.
    """
    if spark.conf.get(_FILE_MANAGER_CONFIG_KEY, None) or not storage.is_mounted(
        spark, checkpoint
    ):
        return writer.start(checkpointLocation=checkpoint)
    spark.conf.set(_FILE_MANAGER_CONFIG_KEY, _FILE_SYSTEM_MANAGER_CLASS)
    try:
        return writer.start(checkpointLocation=checkpoint)
    finally:
        spark.conf.unset(_FILE_MANAGER_CONFIG_KEY)


def _with_processing_time_trigger(
    writer: DataStreamWriter, interval: timedelta | None
) -> DataStreamWriter:
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{interval // MILLISECOND} milliseconds")
