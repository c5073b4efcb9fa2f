"""Batch and streaming readers for Parquet tables with declared schemas."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwright.sources import storage
from tickwright.sources.schemas import TABLES

# By default a file stream silently skips files more than a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"
_COMMIT_LOG = "_spark_metadata"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table from ``data_dir`` with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a named table from ``data_dir`` with its declared schema."""
    return stream_parquet(spark, table_path(data_dir, name), TABLES[name])


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder with ``schema``; missing columns are read as null."""
    return spark.read.schema(schema).parquet(path)


def read_present_columns(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder, selecting only the ``schema`` columns present in the data."""
    present_cols = set(spark.read.parquet(path).columns)
    read_schema = StructType(
        [field for field in StructType.fromDDL(schema) if field.name in present_cols]
    )
    return spark.read.schema(read_schema).parquet(path).select(*read_schema.names)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or landing folder as a stream.

    Files are read oldest first, and backfilled files are included regardless of age. Without a
    file or byte limit, the backlog forms a single micro-batch, so file order does not matter.
    If another stream writes the table, only committed files are read.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    reader = reader.option("recursiveFileLookup", True)
    if storage.exists(spark, f"{path}/{_COMMIT_LOG}"):
        return reader.parquet(path)
    # File streams require a folder or a glob; using a glob also supports single-file paths.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def create_small_dataframe(
    spark: SparkSession, schema: str, *rows: Mapping[str, object]
) -> DataFrame:
    """Create a DataFrame from a few records, such as a job summary; missing fields become null."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )
