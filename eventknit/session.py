"""SparkSession setup for the CLI, and helpers for sizing jobs to the cluster."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let micro-batches and repeated passes reuse their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression doubles the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike Spark's default, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


# Input size per streaming task in a micro-batch, in rows or estimated Parquet bytes.
ROWS_PER_TASK = 400_000
BYTES_PER_ROW = 40
# A bucket is a group of keys that a task processes in a single Python function call.
ROWS_PER_BUCKET = 100_000


def build_session(
    app_name: str = "eventknit", settings: dict | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULTS` overridden by `settings`.

    The library itself works with any session.
    """
    config = {**DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    # Skip settings that already match: if another thread changed one, that thread restores it.
    previous = {key: value for key, value in previous.items() if value != settings[key]}
    for key in previous:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def stream_parallelism(spark: SparkSession) -> int:
    """Return tasks per streaming stage: one per core, allowing for executors not yet registered."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def max_batch_rows(spark: SparkSession) -> int:
    """The most rows in a micro-batch: `spark.eventknit.rowsPerTask` for each task."""
    return _rows_per_task(spark) * stream_parallelism(spark)


def stream_bucket_count(spark: SparkSession) -> int:
    """Return the number of key hash buckets, sized to keep each one small within a micro-batch."""
    return math.ceil(_rows_per_task(spark) / ROWS_PER_BUCKET) * stream_parallelism(
        spark
    )


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.eventknit.rowsPerTask", str(ROWS_PER_TASK)))
