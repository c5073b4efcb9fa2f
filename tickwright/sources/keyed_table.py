"""A Parquet table with one current row per key, maintained by upserts."""

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    lit,
    pmod,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickwright.sources import storage
from tickwright.sources.tables import create_small_dataframe

BUCKETS_SETTING = "spark.tickwright.tableBuckets"
DEFAULT_BUCKETS = 8

PERIOD, BUCKET = "period", "bucket"
HASH_BUCKET = "_home_bucket"

_PARTITION_FILE = "rows.parquet"
_VERSION = "_version"
_ROWS_PER_PARTITION = 100_000
_ROWS_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path``, partitioned by ``period`` and hash bucket, with one file per partition.

    ``period`` is a timestamp derived from the key, and ``bucket_by`` optionally selects which key
    columns are hashed. The bucket count is fixed on the first write. Unless ``BUCKETS_SETTING`` is
    set, it scales with the initial row count so that each partition fits a reasonably sized file.

    An upsert reads and rewrites only the affected partitions. They are staged, a marker commits
    the change, and each partition file is then replaced atomically. An interrupted change is
    therefore either fully visible or not visible at all, and the next write finishes publishing
    it if it was committed. Concurrent writers are not supported.

    To avoid shuffling wide rows, apply ``with_home`` and ``sent_home`` to the narrow input first.
    Rows derived from it are then written by the tasks that computed them.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    period: Column | None = None
    bucket_by: tuple[str, ...] | None = None

    @property
    def data_path(self) -> str:
        """The plain Parquet folder exposed to external readers."""
        return f"{self.path}/data"

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        if self._unpublished():
            partition_files = self._files_in(self.data_path) | self._files_in(
                self._working("rows")
            )
            return self._read(list(partition_files.values()))
        return self._read([self.data_path])

    def cells_of(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that ``keys_df`` maps to. Writer only: publishes staged changes."""
        self._publish_staged()
        if not storage.exists(self.spark, self.data_path):
            return self._read([])
        segments = (
            concat(lit(f"/{name}="), value) for name, value in self._cell.items()
        )
        affected_partitions = keys_df.agg(collect_set(concat(*segments))).first()[0]
        return self._read(
            [self.data_path + partition for partition in affected_partitions]
        )

    def with_home(self, df: DataFrame) -> DataFrame:
        """Add the ``HASH_BUCKET`` column. A new table's bucket count is sized from ``df``."""
        self._choose_buckets(df)
        return df.withColumn(HASH_BUCKET, self._cell[BUCKET])

    def sent_home(self, df: DataFrame) -> DataFrame:
        """Repartition by ``HASH_BUCKET``, using enough tasks that few buckets share one."""
        return df.repartition(2 * self._n_buckets, HASH_BUCKET)

    def has_applied(self, change_id: str) -> bool:
        """Return whether ``change_id`` identifies the latest upsert."""
        self._publish_staged()
        return change_id == self._marker("published")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Keys must be unique; partitions may become empty."""
        self._publish_staged()
        staging_dir = self._working("rows")
        self._write(df, staging_dir)
        if (
            stale_partitions := self._files_in(self.data_path).keys()
            - self._files_in(staging_dir).keys()
        ):
            self._read([]).write.parquet(self._working("empty"), mode="overwrite")
            [empty_file] = storage.glob_paths(
                self.spark, self._working("empty"), "part-*"
            )
            for partition in stale_partitions:
                storage.copy_file(
                    self.spark,
                    empty_file,
                    f"{staging_dir}/{partition}/{_PARTITION_FILE}",
                )
        self._set_marker("staged", uuid.uuid4().hex)
        self._publish_staged()

    def upsert(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        change_id: str | None = None,
    ) -> None:
        """Merge ``updates_df`` into the table.

        By default an update replaces the existing row with the same key. If given, ``merge_fn``
        reduces the union of existing rows and updates to one row per key. Repeating the latest
        ``change_id`` is a no-op, so retries are idempotent even with an additive ``merge_fn``.
        """
        change_id = change_id or uuid.uuid4().hex
        if self.has_applied(change_id):
            return

        existing_df = self.cells_of(updates_df)
        projected_df = updates_df.select(*existing_df.columns)
        if merge_fn:
            merged_df = merge_fn(existing_df.unionByName(projected_df))
        elif HASH_BUCKET in updates_df.columns:
            versioned_df = updates_df.select(
                *existing_df.columns, HASH_BUCKET, lit(1).alias(_VERSION)
            )
            merged_df = versioned_df.union(
                self.sent_home(self.with_home(existing_df)).select("*", lit(0))
            )
        else:
            merged_df = projected_df.unionByName(
                existing_df.join(projected_df, list(self.keys), "left_anti")
            )

        self._write(merged_df, self._working("rows"))
        self._set_marker("staged", change_id)
        self._publish_staged()

    @property
    def _cell(self) -> dict[str, Column]:
        """The partition column expressions, keyed by column name."""
        period_cols = {} if self.period is None else {PERIOD: unix_seconds(self.period)}
        key_hash = xxhash64(*(self.bucket_by or self.keys))
        return period_cols | {BUCKET: pmod(key_hash, lit(self._n_buckets))}

    @property
    def _n_buckets(self) -> int:
        return int(self._marker("buckets") or DEFAULT_BUCKETS)

    def _choose_buckets(self, df: DataFrame) -> None:
        if self._marker("buckets"):
            return
        n_buckets = self.spark.conf.get(BUCKETS_SETTING, None)
        if not n_buckets:
            counts_df = df.groupBy(
                *([] if self.period is None else [self.period])
            ).count()
            max_period_rows, total_rows = (
                n or 0 for n in counts_df.agg(F.max("count"), F.sum("count")).first()
            )
            required_buckets = max(
                max_period_rows / _ROWS_PER_PARTITION, total_rows / _ROWS_PER_BUCKET
            )
            n_buckets = max(DEFAULT_BUCKETS, math.ceil(required_buckets))
        self._set_marker("buckets", str(int(n_buckets)))

    def _read(self, paths: list[str]) -> DataFrame:
        existing_paths = [path for path in paths if storage.exists(self.spark, path)]
        if not existing_paths:
            return create_small_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*existing_paths)

    def _files_in(self, folder: str) -> dict[str, str]:
        """Map each partition under ``folder`` to its data file."""
        depth = 1 if self.period is None else 2
        files = storage.glob_paths(self.spark, folder, "*=*/" * depth + "*.parquet")
        return {"/".join(file.split("/")[-depth - 1 : -1]): file for file in files}

    def _write(self, df: DataFrame, folder: str) -> None:
        self._choose_buckets(df)
        n_tasks = max(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), self._n_buckets
        )
        projected_df = df.select(*StructType.fromDDL(self.schema).names)
        partition_cols = self._cell
        if HASH_BUCKET in df.columns:
            partitioned_df = self._newest_by_cell(df).select(
                *projected_df.columns, *partition_cols
            )
        else:
            partitioned_df = projected_df.withColumns(partition_cols).repartition(
                n_tasks, *partition_cols
            )
        writer = partitioned_df.write.options(
            partitionOverwriteMode="static", maxRecordsPerFile=0
        )
        writer.parquet(
            folder,
            mode="overwrite",
            partitionBy=list(partition_cols),
            compression="zstd",
        )

    def _newest_by_cell(self, df: DataFrame) -> DataFrame:
        """Keep the highest ``_VERSION`` per key, with each table partition in a single task.

        The window triggers a shuffle only if ``df`` is not already partitioned by ``HASH_BUCKET``.
        """
        period_cols = {
            name: value for name, value in self._cell.items() if name != BUCKET
        }
        version = col(_VERSION) if _VERSION in df.columns else lit(0)
        key_window = (
            Window.partitionBy(*period_cols, HASH_BUCKET)
            .orderBy(*self.keys)
            .rangeBetween(0, 0)
        )
        windowed_df = df.withColumns(period_cols).withColumn(
            "_newest", F.max(version).over(key_window)
        )
        return windowed_df.where(version == col("_newest")).withColumnRenamed(
            HASH_BUCKET, BUCKET
        )

    def _unpublished(self) -> str:
        """Return the ID of a committed but not fully published change, or an empty string."""
        staged_id = self._marker("staged")
        return "" if staged_id == self._marker("published") else staged_id

    def _publish_staged(self) -> None:
        if change_id := self._unpublished():
            self._publish()
            self._set_marker("published", change_id)

    def _publish(self) -> None:
        staged_files = self._files_in(self._working("rows")).items()
        targets = {
            file: f"{self.data_path}/{partition}/{_PARTITION_FILE}"
            for partition, file in staged_files
        }
        storage.put_in_place(self.spark, targets)

    def _working(self, name: str) -> str:
        return f"{self.path}/_upsert/{name}"

    def _marker(self, name: str) -> str:
        return storage.read_text(self.spark, self._working(name))

    def _set_marker(self, name: str, value: str) -> None:
        storage.write_text(self.spark, self._working(name), value, replace=True)
