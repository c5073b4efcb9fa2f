"""Read and write training tables as CSV with headers, in a format that round-trips values."""

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    nanvl,
    regexp_replace,
    sha2,
    substring,
)
from pyspark.sql.types import StructType

from tickwright.sources import storage

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# IDs may contain newlines, so files are not splittable; this limit keeps them near 200 MB.
_ROWS_PER_FILE = 250_000
# On a mounted file system Hadoop writes a hidden checksum file per data file, which costs as much
# as writing a small table. Other file systems manage their own checksums.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the CSV table at ``path``. Null and NaN are both written as empty fields."""
    _writer(rows, path).csv(path)


def write_csv_per_asset(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one CSV table per asset.

    Each task writes a time-ordered file for every asset in its partition, so ``rows`` should
    already be partitioned by asset.
    """
    output_df = rows.withColumn("asset", _folder_name(col("crypto_id")))
    writer = _writer(output_df.sortWithinPartitions("asset", "ts"), path).partitionBy(
        "asset"
    )
    writer.options(partitionOverwriteMode="static", **_NO_CHECKSUM_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all CSV files under ``path``. Their headers must match ``schema``."""
    df = _reader(spark, path).schema(schema).option("enforceSchema", False).csv(path)
    # CSV cannot distinguish empty strings from nulls, and IDs and tickers are never null.
    return df.fillna("")


def read_present_csv_columns(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV table, selecting only the ``schema`` columns present in its header."""
    declared_schema = StructType.fromDDL(schema)
    header_schema = _reader(spark, path).csv(path).schema
    read_schema = StructType(
        [
            declared_schema[f.name] if f.name in declared_schema.names else f
            for f in header_schema
        ]
    )
    return read_csv(spark, path, read_schema).select(
        *(n for n in declared_schema.names if n in read_schema.names)
    )


def _reader(spark: SparkSession, path: str) -> DataFrameReader:
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No CSV table at {path}")
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )


def _writer(rows: DataFrame, path: str) -> DataFrameWriter:
    double_cols = (name for name, dtype in rows.dtypes if dtype == "double")
    cleaned_df = rows.withColumns(
        {name: nanvl(name, lit(None)) for name in double_cols}
    )
    return storage.table_writer(cleaned_df, path).options(
        **_CSV_OPTIONS,
        timestampFormat=_TIMESTAMP_FORMAT,
        maxRecordsPerFile=_ROWS_PER_FILE,
    )


def _folder_name(asset_id: Column) -> Column:
    """Build a readable, file-system-safe name with a hash suffix so similar IDs don't collide."""
    slug = substring(regexp_replace(asset_id, "[^A-Za-z0-9]+", "-"), 1, 40)
    return concat_ws("-", slug, substring(sha2(asset_id, 256), 1, 24))
