"""Folders on the cluster's shared file system, and scratch space within it."""

from __future__ import annotations

import inspect
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from eventknit.session import configured, is_local

# Frees a job's shuffle files when it ends, rather than at some later garbage collection.
RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def _resolve_path(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, location = _resolve_path(spark, path)
    return file_system.isFile(location)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Whether `path` is reached through the operating system, as a disk or a network mount."""
    file_system, _ = _resolve_path(spark, path)
    return file_system.getUri().getScheme() == "file"


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, location = _resolve_path(spark, path)
    file_system.mkdirs(location)


def rename_folder(spark: SparkSession, path: str, target: str) -> None:
    """Give a folder that this run has just written its final name, which must be free."""
    file_system, location = _resolve_path(spark, path)
    _, destination = _resolve_path(spark, target)
    file_system.mkdirs(destination.getParent())
    if file_system.exists(destination) or not file_system.rename(location, destination):
        raise OSError(f"cannot move {path} to {target}")


def get_or_create_setting(spark: SparkSession, folder: str, value: str) -> str:
    """The setting that is noted in `folder`. If there is none yet, `value` is noted for good."""
    for note in glob(spark, f"{folder}/*"):
        return note.rpartition("/")[2]
    make_folder(spark, f"{folder}/{value}")
    return value


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match `pattern`, sorted by name."""
    file_system, location = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(location) or []
    )


def set_modified(spark: SparkSession, path: str, epoch_ms: int) -> bool:
    """Set a file's modification time, and tell whether the file system kept it."""
    file_system, location = _resolve_path(spark, path)
    file_system.setTimes(location, epoch_ms, -1)
    return file_system.getFileStatus(location).getModificationTime() == epoch_ms


def _shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="eventknit-"))
    return context.getCheckpointDir()


def create_unique_folder(spark: SparkSession, label: str) -> str:
    """Make a folder with a unique name under `spark.checkpoint.dir`."""
    folder = f"{_shared_root(spark).rstrip('/')}/eventknit/{label}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Make a new shared folder, and remove it again when the block ends."""
    folder = create_unique_folder(spark, label)
    try:
        yield folder
    finally:
        file_system, location = _resolve_path(spark, folder)
        file_system.delete(location, True)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Compute `rows` once into shared storage, where they outlive any executor."""
    spark = rows.sparkSession
    path = f"{folder or create_unique_folder(spark, 'rows')}/{uuid.uuid4().hex}"
    with configured(spark, RELEASE_SHUFFLES):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def with_scratch(
    query: Callable[[SparkSession, str, str], DataFrame],
) -> Callable[[SparkSession, str], DataFrame]:
    """Give a query a folder for its intermediate tables, and keep nothing but its result."""

    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        with scratch_folder(spark, query.__name__) as scratch:
            return materialize(query(spark, data_dir, scratch))

    run.__signature__ = inspect.signature(run)
    return wraps(query)(run)
