"""Start streaming queries and run them until all available input is processed."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventknit import storage
from eventknit.session import ROWS_PER_BUCKET, configured, stream_parallelism

# Applied only if not already set on the session.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataProgressEventInterval": "1s",
    # A bucket's full state is resent to Python with every Arrow batch that contains its rows.
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(2 * ROWS_PER_BUCKET),
}
# On mounted storage, the default checkpoint file manager forks several processes per file commit.
MOUNTED_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}
# Timers fire in no-data micro-batches, and `applyInArrow` cannot return large Arrow types.
REQUIRED_STREAM_CONFIG = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    "spark.sql.execution.arrow.useLargeVarTypes": "false",
    # This check guards against a watermark dropping rows, but no downstream operator here has one.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}

_start_lock = threading.Lock()


def start_parquet_sink(
    stream: DataFrame,
    checkpoint: str,
    path: str,
    partition_by: Sequence[str] = (),
    trigger: timedelta = timedelta(0),
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(stream.sparkSession, writer, checkpoint, trigger)


def start_batches(
    stream: DataFrame,
    checkpoint: str,
    write: Callable[[DataFrame, int], None],
    mode: str = "append",
    trigger: timedelta = timedelta(0),
) -> StreamingQuery:
    """Call `write` with each micro-batch and its ID. A batch may be replayed after a failure."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(write)
    return _start(stream.sparkSession, writer, checkpoint, trigger)


def start_with_backpressure(
    stream: DataFrame,
    checkpoint: str,
    write: Callable[[DataFrame, int], None],
    consumer: StreamingQuery,
    wall_clock: bool = False,
) -> StreamingQuery:
    """Like `start_batches`, but block each write until `consumer` has read the previous batch.

    The consumer can then read all available input at once, which preserves row order, without
    its micro-batches growing larger than the producer's.
    """

    def write_with_backpressure(batch_df: DataFrame, batch_id: int) -> None:
        _await_input_consumed(consumer, wall_clock)
        write(batch_df, batch_id)

    return start_batches(stream, checkpoint, write_with_backpressure)


def drain(queries: Sequence[StreamingQuery], wall_clock: bool = False) -> None:
    """Wait for each query to process its available input, upstream first, then stop them all.

    Set `wall_clock` if any query uses processing-time timers, since such a query never goes idle.
    """
    with stopping(queries):
        for query in queries:
            _await_input_consumed(query, wall_clock)


def await_all_closed(query: StreamingQuery) -> None:
    """Wait until a correlation query with no retention set has no input or open transactions."""

    def is_drained(progress: dict) -> bool:
        bucket_ops = (
            op for op in progress["stateOperators"] if op["operatorName"] != "dedupe"
        )
        return progress["numInputRows"] == 0 and not any(
            op["numRowsTotal"] for op in bucket_ops
        )

    _await_trigger(query, is_drained)


def _await_input_consumed(query: StreamingQuery, wall_clock: bool) -> None:
    if wall_clock:
        _await_trigger(query, lambda progress: progress["numInputRows"] == 0)
    else:
        query.processAllAvailable()


def _await_trigger(query: StreamingQuery, predicate: Callable[[dict], bool]) -> None:
    """Wait for a trigger that starts after this call and whose progress satisfies `predicate`."""
    called_at = datetime.now(UTC)
    while not query.awaitTermination(0.1):
        progress = query.lastProgress
        is_recent = (
            progress and datetime.fromisoformat(progress["timestamp"]) > called_at
        )
        if is_recent and predicate(progress):
            return


@contextmanager
def stopping(queries: Sequence[StreamingQuery]) -> Iterator[None]:
    try:
        yield
    finally:
        for query in queries:
            query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across writes. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: timedelta
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(
        processingTime=f"{trigger // timedelta(milliseconds=1)} milliseconds"
    )
    defaults = STREAM_DEFAULTS | (
        MOUNTED_DEFAULTS if storage.is_mounted(spark, checkpoint) else {}
    )
    # A query copies the session config on start, so the original can be restored immediately.
    with _start_lock:
        settings = {k: v for k, v in defaults.items() if not spark.conf.get(k, None)}
        settings |= REQUIRED_STREAM_CONFIG | {
            "spark.sql.shuffle.partitions": str(stream_parallelism(spark))
        }
        with configured(spark, settings):
            return writer.start()
