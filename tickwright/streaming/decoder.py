"""Decode the raw tick topic into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickwright.sources.schemas import TICK_FIELDS, TICK_MESSAGES, TICKS
from tickwright.sources.storage import cached
from tickwright.sources.tick_messages import decode_messages, decoding_fault
from tickwright.streaming.batches import BatchLog
from tickwright.streaming.deliveries import Deliveries, with_origin
from tickwright.streaming.jobs import MicroBatchJob


class TickDecoder(MicroBatchJob):
    """Appends each message exactly once: decoded to ``ticks``, or raw to ``quarantine``."""

    def __init__(self, destination: str):
        super().__init__(destination)
        self.ticks = BatchLog(f"{destination}/ticks", f"{TICKS}, ts timestamp")
        self.quarantine = BatchLog(
            f"{destination}/quarantine", f"{TICK_MESSAGES}, reason string"
        )
        self._deliveries = Deliveries.of_messages(f"{destination}/seen")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_origin(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            decode_messages(self._deliveries.unseen(batch_df, batch_id))
        ) as messages_df:
            self.ticks.append(messages_df.where(~col("malformed")), batch_id)
            malformed_df = messages_df.where("malformed").withColumn(
                "reason", decoding_fault()
            )
            self.quarantine.append(malformed_df, batch_id)
            self._deliveries.record(messages_df, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        """Return all processed messages; malformed messages have null tick fields."""
        decoded_df = self.ticks.read(spark).withColumn("malformed", lit(False))
        malformed_df = self.quarantine.read(spark).select(
            "seq", lit(True).alias("malformed")
        )
        messages_df = decoded_df.unionByName(malformed_df, allowMissingColumns=True)
        return messages_df.select("seq", "malformed", *TICK_FIELDS, "ts")
