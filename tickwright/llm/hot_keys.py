"""Salted joins for tables with skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickwright.operators.slicing import DEFAULT_MIN_SLICE_ROWS, MIN_SLICE_ROWS_SETTING

# Any key beyond this limit accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_SALT_BUCKET = 20


def join_salted(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has few rows per ``join_key``, salting the hot keys.

    A hot key's rows are hashed into salt buckets on the ``salt_by`` column, and its ``lookup_df``
    rows are replicated to every bucket. Hot keys are detected from a small sample, which affects
    only the query plan. Sampling scans ``df`` an extra time, so ``df`` should be persisted.
    """
    spark = df.sparkSession
    rows_per_bucket = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    stride = max(1, rows_per_bucket // _SAMPLES_PER_SALT_BUCKET)
    sample_df = df.where(xxhash64(join_key, salt_by) % stride == 0)
    bucket_counts = sample_df.groupBy(join_key).agg(
        floor(count("*") * stride / rows_per_bucket).alias("_shares")
    )
    hot_keys = (
        bucket_counts.where("_shares > 1")
        .orderBy(desc("_shares"))
        .limit(_MAX_HOT_KEYS)
        .toArrow()
    )
    if not hot_keys.num_rows:
        return df.join(lookup_df, join_key, how)

    hot_keys_df = broadcast(spark.createDataFrame(hot_keys, bucket_counts.schema))
    n_buckets = coalesce("_shares", lit(1))
    salted_df = df.join(hot_keys_df, join_key, "left").withColumn(
        "_share", pmod(xxhash64(salt_by), n_buckets)
    )
    all_salts = explode(sequence(lit(0), n_buckets - 1))
    replicated_df = lookup_df.join(hot_keys_df, join_key, "left").withColumn(
        "_share", all_salts
    )
    return (
        salted_df.drop("_shares")
        .join(replicated_df.drop("_shares"), [join_key, "_share"], how)
        .drop("_share")
    )
