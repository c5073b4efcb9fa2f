"""Optional filter that drops late and duplicate ticks before indicators are computed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tickwright.operators.ticks import filter_valid_ticks
from tickwright.streaming.batches import BatchLog
from tickwright.streaming.jobs import StatefulMicroBatchJob
from tickwright.streaming.state import with_time_reached


class TickCleanup(StatefulMicroBatchJob):
    """Keeps valid ticks newer than their asset's high-water mark and counts the other valid ones."""

    def __init__(self, destination: str):
        super().__init__(destination)
        self.counts = BatchLog(
            f"{destination}/counts",
            "n_passed bigint, n_not_newer bigint, n_without_time bigint",
        )
        self._passed = BatchLog(
            f"{destination}/ticks",
            "seq bigint, crypto_id string, ts timestamp, price double",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_time_reached(
            filter_valid_ticks(stream_df).select("seq", "crypto_id", "ts", "price")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        has_timestamp = col("ts").isNotNull()
        is_stale = (col("ts") <= col("reached")).eqNullSafe(True)
        self._passed.append(batch_df.where(has_timestamp & ~is_stale), batch_id)
        counts_df = batch_df.agg(
            count_if(has_timestamp & ~is_stale).alias("n_passed"),
            count_if(is_stale).alias("n_not_newer"),
            count_if(~has_timestamp).alias("n_without_time"),
        )
        self.counts.append(counts_df, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self._passed.read(spark)
