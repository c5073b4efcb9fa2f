"""Corpus table schemas and DataFrame helpers shared by several operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    max_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from tickwright.functions.numeric import without_whole_stage_codegen
from tickwright.sources.storage import PersistFn, temporary_tables
from tickwright.sources.tables import read_parquet, create_small_dataframe, table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

MAX_BROADCAST_IDS = 1_000_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


@contextmanager
def text_job(spark: SparkSession, name: str) -> Iterator[PersistFn]:
    """Open a ``temporary_tables`` context that sends text to Python in small Arrow batches.

    Spark's default batch size is 64 MB, and several copies of a batch are held off-heap. A batch
    size already set on the session is not overridden.
    """
    is_default = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None
    if is_default:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
    try:
        with temporary_tables(spark, name) as persist:
            yield persist
    finally:
        if is_default:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only ``doc_id`` (as bigint), ``text`` and ``extra_columns`` to avoid name collisions."""
    return docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), *extra_columns
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row whose text sorts last.

    Uniqueness is checked on the ids first, to avoid shuffling text when there are no duplicates.
    """
    docs_with_id = docs.where(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().where("count > 1").count() == 0:
        return docs_with_id
    max_row = max_by(struct("*"), struct("text", struct("*").cast("string")))
    return docs_with_id.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def row_digest(docs: DataFrame) -> Column:
    """Return a 64-bit hash of id and text, which distinguishes rows with null or duplicate ids."""
    return xxhash64(docs["doc_id"].cast("bigint"), docs["text"].cast("string"))


def exclude_by_key(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against ``excluded_keys``, a materialized one-column table."""
    if excluded_keys.count() <= MAX_BROADCAST_IDS:
        excluded_keys = broadcast(excluded_keys)
    return docs.join(excluded_keys, key == excluded_keys[0], "left_anti")


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``key`` so that Spark's skew join optimization can apply.

    Spark splits a hot key only if both sides come directly from a shuffle. Copying the aggregate's
    join key forces a reshuffle of that small side instead of reusing its existing partitioning.
    """
    return df.join(
        agg_df.withColumn(key, without_whole_stage_codegen(col(key))), key, how
    )


def with_offset(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, persist: PersistFn
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount`` over rows sorted by ``order_by``.

    Each range partition computes its own running sum, starting from the total of the preceding
    partitions, so only one value per partition is collected to the driver.
    """
    partitioned = persist(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = sorted(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    prefix_sums = accumulate((total for _, total in totals), initial=0)
    starts = (
        {"_range": partition_id, "_start": start}
        for (partition_id, _), start in zip(totals, prefix_sums)
    )
    starts = create_small_dataframe(
        df.sparkSession, "_range int, _start bigint", *starts
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("_start") + F.sum(amount).over(running_window) - amount
    result = partitioned.join(broadcast(starts), "_range").withColumn("offset", offset)
    return result.drop("_range", "_start")
