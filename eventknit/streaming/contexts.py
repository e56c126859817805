"""Join closed records with a stream of contexts, regardless of which stream is ahead.

    records -+-------------------------------------------+-> shuffle -> state function
    contexts -> watermark -> stream-stream join: matches -'

A context may arrive arbitrarily long before its record, so it is kept as one row in Spark's own
state store, written once and looked up by key. The state function buffers only the records that
are ahead of the context stream, in hash buckets to avoid one call per transaction. It is pickled
by value for the executors, so it must not depend on the rest of the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventknit import storage
from eventknit.functions.json_values import serialize_column, deserialize_column
from eventknit.session import ROWS_PER_BUCKET, stream_bucket_count
from eventknit.streaming.clock import with_clock
from eventknit.streaming.options import DEFAULT_OPTIONS, StreamOptions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each row in a bucket holds a record, a matching context, or both.
BUCKET_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "closed_us": pa.int64(),
        "record": pa.string(),
        "context_id": pa.int64(),
        "context": pa.string(),
    }
)
# Null sentinel that sorts below every ID; pandas would cast integers with nulls to floats.
NO_CONTEXT = -(2**63)


def with_streamed_context(
    records: DataFrame,
    contexts: DataFrame,
    *columns: str,
    checkpoint: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Enrich each record with `columns` from the latest context as of its `closed_at`.

    Start the query with `checkpoint` as its checkpoint location. `contexts` must be ordered by
    `recorded_at`, within the grace period in `options`. Each record is buffered until the context
    stream passes its `closed_at`, then emitted once. Like closed IDs, contexts and close times are
    kept in state indefinitely. A context without a transaction ID only advances the watermark.
    """
    watermarked_df, placeholder_clock = with_clock(contexts, "recorded_at", options)
    closed_df = records.select(
        F.col("transaction_id").alias("key"),
        F.unix_micros("closed_at").alias("closed_us"),
        F.struct("*").alias("record"),
    )
    # The explode blocks predicate pushdown. Otherwise the filter would run before the watermark,
    # and rows with a null key could not advance it.
    candidates_df = watermarked_df.select(
        F.explode(F.array("transaction_id")).alias("key"),
        F.unix_micros("recorded_at").alias("recorded_us"),
        "context_id",
        F.struct(*columns).alias("context"),
    ).filter(F.isnotnull("key"))
    record_field = closed_df.schema["record"]
    context_field = candidates_df.schema["context"]
    matches_df = (
        closed_df.drop("record")
        .join(candidates_df, "key")
        .filter(F.col("recorded_us") <= F.col("closed_us"))
        .select(
            "key",
            "closed_us",
            "context_id",
            serialize_column(context_field).alias("context"),
        )
    )

    n_buckets = stream_bucket_count(records.sparkSession)
    n_buckets = int(
        storage.get_or_create_setting(
            records.sparkSession, f"{checkpoint}/lanes", str(n_buckets)
        )
    )
    joined_df = (
        closed_df.withColumns(
            {"record": serialize_column(record_field), "context_id": F.lit(NO_CONTEXT)}
        )
        .unionByName(matches_df, allowMissingColumns=True)
        .withColumn("key", serialize_column(closed_df.schema["key"]))
        .select(
            "*",
            placeholder_clock,
            F.pmod(F.xxhash64("key"), F.lit(n_buckets)).alias("lane"),
        )
        .groupBy("lane")
        .applyInPandasWithState(
            _release,
            "record STRING, context STRING",
            "waiting BINARY",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return joined_df.select(
        deserialize_column(F.col("record"), record_field).alias("record"),
        deserialize_column(F.col("context"), context_field).alias("context"),
    ).select("record.*", "context.*")


def _release(
    _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Process a micro-batch or timeout for one bucket, emitting records behind the watermark."""
    table = BUCKET_SCHEMA.empty_table()
    if state.exists:
        table = pa.ipc.open_stream(state.get[0]).read_all()
    n_compacted_rows = table.num_rows
    for chunk in chunks:
        table = pa.concat_tables(
            [table, pa.Table.from_pandas(chunk, BUCKET_SCHEMA, nthreads=1)]
        )
        # Compact periodically to bound memory when a transaction matches many contexts.
        if table.num_rows > 2 * max(n_compacted_rows, ROWS_PER_BUCKET):
            table = _get_latest_context_per_record(table)
            n_compacted_rows = table.num_rows
    # Drop matches with no buffered record: they arrived after the record was emitted.
    table = _get_latest_context_per_record(table)
    table = table.filter(table["record"].is_valid())

    # The watermark is in microseconds here, despite the method name.
    is_ready = pc.less(table["closed_us"], state.getCurrentWatermarkMs())
    ready = table.filter(is_ready)
    pending = table.filter(pc.invert(is_ready))
    if pending.num_rows:
        state.update((_serialize_table(pending),))
        state.setTimeoutTimestamp(max(pc.min(pending["closed_us"]).as_py(), 1))
    else:
        state.remove()
    if ready.num_rows:
        yield ready.select(["record", "context"]).to_pandas(use_threads=False)


def _get_latest_context_per_record(table: pa.Table) -> pa.Table:
    """Return one row per key and close time, with its record and highest-ID context, if any."""
    value_cols = ("record", "context_id", "context")
    return (
        table.sort_by("context_id")
        .group_by(["key", "closed_us"], use_threads=False)
        .aggregate([(name, "last") for name in value_cols])
        .rename_columns({f"{name}_last": name for name in value_cols})
        .select(BUCKET_SCHEMA.names)
    )


def _serialize_table(table: pa.Table) -> bytes:
    buffer = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(buffer, table.schema, options=options) as writer:
        writer.write_table(table)
    return buffer.getvalue().to_pybytes()
