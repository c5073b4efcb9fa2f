"""File sources that deliver ordered, bounded micro-batches, as stateful streams require.

A file stream reads the oldest files first and can end a micro-batch at any file boundary. Stored
tables have no ordering guarantee, so a table larger than one micro-batch is first range-partitioned
into files with increasing modification times.
"""

import math
import time

from pyspark.sql import DataFrame, SparkSession

from tickwright.sources import storage
from tickwright.sources.schemas import TABLES
from tickwright.sources.tables import read_parquet, stream_parquet, table_path

BATCH_BYTES_SETTING = "spark.tickwright.batchBytes"
DEFAULT_BATCH_BYTES = 128 << 20

_FILES_PER_BATCH = 8


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch for stateful streams."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))


def stream_landing_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a landing folder in bounded micro-batches. Files must arrive in order."""
    return stream_parquet(spark, path, schema, bytes_per_batch=get_batch_bytes(spark))


def replay(spark: SparkSession, path: str, schema: str, order_col: str) -> DataFrame:
    """Stream a stored table in bounded micro-batches, ordered across batches by ``order_col``."""
    n_batches = storage.get_size_bytes(spark, path) / get_batch_bytes(spark)
    if n_batches <= 1:
        return stream_parquet(spark, path, schema)
    folder = storage.new_scratch_path(spark, "replay")
    n_files = math.ceil(n_batches * _FILES_PER_BATCH)
    write_ordered_files(read_parquet(spark, path, schema), folder, order_col, n_files)
    return stream_landing_folder(spark, folder, schema)


def replay_table(
    spark: SparkSession, data_dir: str, name: str, order_col: str = "seq"
) -> DataFrame:
    """Replay a named table from ``data_dir`` with its declared schema. See ``replay``."""
    return replay(spark, table_path(data_dir, name), TABLES[name], order_col)


def write_ordered_files(
    df: DataFrame, folder: str, order_col: str, n_files: int
) -> None:
    """Range-partition ``df`` by ``order_col`` and publish the files to a new folder in order.

    A retry after an interruption publishes only the remaining files.
    """
    spark = df.sparkSession
    staging_dir = f"{folder}/_landing"
    if not storage.exists(spark, f"{staging_dir}/_SUCCESS"):
        df.repartitionByRange(n_files, order_col).write.mode("overwrite").parquet(
            staging_dir
        )
    mtime_ms = 0
    for name in sorted(
        storage.list_folder(spark, staging_dir),
        key=lambda part: int(part.split("-")[1]),
    ):
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
        storage.set_modification_time(spark, f"{staging_dir}/{name}", mtime_ms)
        storage.put_in_place(spark, {f"{staging_dir}/{name}": f"{folder}/{name}"})
