"""Compute price histories and live features from the tick stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickwright.jobs.archives import backfill_live_features
from tickwright.sources import storage
from tickwright.sources.append_tables import AppendTable
from tickwright.sources.tables import read_parquet
from tickwright.streaming import state
from tickwright.streaming.handover import Handover, select_valid_prices
from tickwright.streaming.jobs import StreamJob


class _PriceHistoryJob(StreamJob):
    """Appends one row per valid tick, computed from its asset's price history state."""

    def __init__(self, destination: str, columns_ddl: str):
        super().__init__(destination)
        self._rows = AppendTable(
            f"{destination}/rows", f"seq bigint, crypto_id string, {columns_ddl}"
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self._rows.read(spark)


class PriceHistories(_PriceHistoryJob):
    """Emits every valid tick with its asset's last 100 prices, for use in custom indicators."""

    def __init__(self, destination: str):
        super().__init__(destination, state.HISTORY_COLUMNS)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._rows.writer(
            state.with_price_histories(select_valid_prices(stream_df))
        )


class LiveFeatures(_PriceHistoryJob):
    """Emits every valid tick with the live feature values."""

    def __init__(self, destination: str):
        super().__init__(destination, state.FEATURE_COLUMNS)
        self._handover = f"{destination}/handover"

    def start_from(self, archive_df: DataFrame) -> None:
        """Backfill features from archived ticks and record where the stream should continue.

        The archive must contain every tick up to its maximum ``seq``; the stream skips any overlap.
        An interrupted backfill reruns on the next call, and calls after a completed one are no-ops.
        Raises ``FileExistsError`` if the stream has already run without an archive.
        """
        spark = archive_df.sparkSession
        if Handover.find(spark, self._handover):
            return
        if storage.exists(spark, self._rows.path):
            raise FileExistsError(
                f"The stream at {self.destination} began without an archive"
            )
        backfill_live_features(archive_df, self._handover)
        Handover.record(archive_df, self._handover)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        prices_df = select_valid_prices(stream_df)
        handover = Handover.find(stream_df.sparkSession, self._handover)
        if handover is None:
            return self._rows.writer(state.with_live_features(prices_df))
        features_df = state.with_live_features(handover.seeded(prices_df))
        return self._rows.writer(features_df.where(handover.is_live))

    def result(self, spark: SparkSession) -> DataFrame:
        """Return the streamed rows together with any rows backfilled from the archive."""
        streamed_df = super().result(spark)
        if Handover.find(spark, self._handover) is None:
            return streamed_df
        backfilled_df = read_parquet(
            spark, f"{self._handover}/live_features", self._rows.schema
        )
        return backfilled_df.unionByName(streamed_df)
