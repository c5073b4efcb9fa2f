"""SparkSession builder with settings tuned for these jobs. The settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, so time filters cannot prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Window buffers spill beyond this many rows, after which every frame reads its own copy.
    "spark.sql.windowExec.buffer.in.memory.threshold": "262144",
    # The JVM won't JIT-compile larger methods, so wide feature projections would be interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A micro-batch overflows the default 100-class cache, which would force full recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a call site for each expression in a feature profile slows every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tickwright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
