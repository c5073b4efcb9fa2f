"""Bootstrap streaming state from a tick archive without replaying the full archive.

An asset's state is its last ``HISTORY_LENGTH`` prices. Those ticks are stored as seed rows and read
into the first micro-batch as a second source, where their sequence numbers sort before all live
ticks. This bounds the history a streaming task reads per asset, regardless of the archive size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tickwright.operators.live_features import TICK_SERIES, HISTORY_LENGTH
from tickwright.operators.series import get_last_n_rows
from tickwright.operators.ticks import filter_valid_ticks
from tickwright.sources import storage
from tickwright.sources.tables import stream_parquet

_INITIAL_STATE_SCHEMA = "seq bigint, crypto_id string, price double"
_MIN_SEQ = -(1 << 63)


@dataclass(frozen=True)
class Handover:
    """Initial state stored at ``path``, built from an archive of all ticks up to ``last_seq``."""

    path: str
    last_seq: int

    @classmethod
    def record(cls, archive_df: DataFrame, path: str) -> "Handover":
        """Write an archive's seed rows, then write ``last_seq`` as the commit marker."""
        last_seq = archive_df.agg(coalesce(F.max("seq"), lit(_MIN_SEQ))).first()[0]
        seed_df = get_last_n_rows(
            select_valid_prices(archive_df), TICK_SERIES, HISTORY_LENGTH
        )
        storage.store(seed_df, f"{path}/seeds")
        storage.write_text(
            archive_df.sparkSession, f"{path}/last_seq", str(last_seq), replace=True
        )
        return cls(path, last_seq)

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "Handover | None":
        """Return the committed handover at ``path``, or ``None`` if there is none."""
        last_seq = storage.read_text(spark, f"{path}/last_seq")
        return cls(path, int(last_seq)) if last_seq else None

    @property
    def is_live(self) -> Column:
        """Predicate matching rows whose sequence number is after the end of the archive."""
        return col("seq") > self.last_seq

    def seeded(self, prices_df: DataFrame) -> DataFrame:
        """Replace the archived rows of a ``select_valid_prices`` stream with the seed rows."""
        seed_df = stream_parquet(
            prices_df.sparkSession, f"{self.path}/seeds", _INITIAL_STATE_SCHEMA
        )
        return prices_df.where(self.is_live).unionByName(seed_df)


def select_valid_prices(ticks_df: DataFrame) -> DataFrame:
    """Select the price history columns (seq, crypto_id and price) from valid ticks."""
    return filter_valid_ticks(ticks_df).select("seq", "crypto_id", "price")
