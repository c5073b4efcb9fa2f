"""Utilities for folders and small files on any file system Spark is configured to access."""

import itertools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_WRITE_SALT_BUCKETS = 16
_MAX_CONCURRENT_MOVES = 16
_TABLE_ENTRY_PATTERN = re.compile(r"part-\d|\w+=")

PersistFn = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured folder that is accessible to all executors.

    It may be unset only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickwright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder, namespaced by Spark application ID."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_shared_folder(spark)}/tickwright-{app_id}/{name}-{uuid.uuid4().hex[:12]}"
    )


def table_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` is safe to overwrite.

    To guard against typos, raise if it contains anything but Spark part files and partitions.
    """
    unexpected_entries = [
        name
        for name in list_folder(rows.sparkSession, path)
        if not _TABLE_ENTRY_PATTERN.match(name)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]}, which is not part of a table"
        )
    return rows.write.mode("overwrite")


def store(
    rows: DataFrame, path: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back.

    The read uses ``read_session``, which defaults to the session of ``rows``.
    """
    table_writer(rows, path).parquet(path)
    return (read_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` in the shared folder so the result survives executor loss."""
    return store(rows, new_scratch_path(rows.sparkSession, name))


@contextmanager
def temporary_tables(spark: SparkSession, name: str) -> Iterator[PersistFn]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    folder = new_scratch_path(spark, name)
    counter = itertools.count()
    try:
        yield lambda rows: store(rows, f"{folder}/{next(counter)}", spark)
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def repartition_for_write(
    rows: DataFrame, partition_col: str, ids: Sequence[str]
) -> DataFrame:
    """Rebalance ``rows`` for a write partitioned by ``partition_col``.

    Small partitions produce few files. Large ones are spread by a salt hashed from ``ids``, and
    Spark splits them further as they grow.
    """
    salted_df = rows.withColumn("_lane", pmod(xxhash64(*ids), lit(_WRITE_SALT_BUCKETS)))
    return salted_df.hint("rebalance", partition_col, "_lane").drop("_lane")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``materialize``, this preserves partitions and row order."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits; lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time, which file streams use for ordering."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file to a new path."""
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a URI with scheme and host, for use by non-Spark clients."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if ``folder`` is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match the glob ``pattern``."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def put_in_place(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move staged files to their final paths, atomically replacing each existing file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path_cls = hadoop.Path
    file_context_cls = hadoop.FileContext
    hadoop_conf = spark._jsc.hadoopConfiguration()
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE

    def move_file(staged_path: str) -> None:
        source = path_cls(staged_path)
        target = path_cls(targets[staged_path])
        fs = target.getFileSystem(hadoop_conf)
        if fs.exists(target):
            file_context_cls.getFileContext(source.toUri(), hadoop_conf).rename(
                source, target, overwrite
            )
        elif not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
            raise OSError(f"Could not move {staged_path} to {targets[staged_path]}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(move_file, targets))


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a mounted file system rather than HDFS or an object store."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, *, replace: bool = False
) -> None:
    """Write a small text file; fails if it exists, unless ``replace`` is set."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, replace)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects, which PySpark does not wrap."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
