"""Streaming jobs that monitor event traffic and write their results to tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventknit import storage
from eventknit.functions.times import duration_to_micros, period_start
from eventknit.jobs.outputs import Outputs
from eventknit.operators.enrich import max_row_per_key
from eventknit.operators.events import count_status
from eventknit.sinks.tables import KeyedTable, append_deduplicated
from eventknit.spec import COMPLETE, EXPIRED, CorrelationSpec
from eventknit.streaming.correlate import correlate_stream, stall_warnings
from eventknit.streaming.heavy_hitters import build_frequent_key_sketches
from eventknit.streaming.late import stream_events_and_markers, find_late_events
from eventknit.streaming.options import DEFAULT_OPTIONS, StreamOptions
from eventknit.streaming.runner import cached, start_batches, start_parquet_sink


def start_late_events(
    rows: DataFrame,
    spec: CorrelationSpec,
    outputs: Outputs,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Append deduplicated late events, with their payloads, to a date-partitioned table."""
    checkpoint = outputs.checkpoint()
    storage.make_folder(rows.sparkSession, outputs.results)

    def write_late_events(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch) as cached_batch, cached(
            find_late_events(cached_batch, spec)
        ) as late_events:
            dedup_keys = [spec.key, spec.time, *spec.tie_break]
            append_deduplicated(
                late_events, outputs.results, dedup_keys, spec.time, "event_date"
            )

    stream = stream_events_and_markers(rows, spec, checkpoint, options)
    return start_batches(
        stream, checkpoint, write_late_events, "update", options.trigger
    )


def start_stall_warnings(
    rows: DataFrame,
    spec: CorrelationSpec,
    outputs: Outputs,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Append a warning whenever an open transaction reaches half of its timeout."""
    checkpoint = outputs.checkpoint()
    warnings = stall_warnings(
        rows, replace(spec, payload=None), checkpoint, spec.ttl / 2, options
    )
    return start_parquet_sink(
        warnings, checkpoint, outputs.results, trigger=options.trigger
    )


def get_outcome_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of completion and expiry counts per period, summed across micro-batches."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_complete", "n_expired"))
        return counts.groupBy("period_start").agg(*sums)

    schema = "period_start TIMESTAMP, n_complete BIGINT, n_expired BIGINT"
    return KeyedTable(spark, path, schema, ["period_start"], sum_counts)


def start_outcome_counts(
    rows: DataFrame,
    spec: CorrelationSpec,
    outputs: Outputs,
    options: StreamOptions = DEFAULT_OPTIONS,
    period: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Update the outcome count table, counting each transaction in the period it closed in."""
    checkpoint = outputs.checkpoint()
    table = get_outcome_count_table(rows.sparkSession, outputs.results)
    outcomes = correlate_stream(
        rows, replace(spec, payload=None), checkpoint, options
    ).select(
        period_start("closed_at", duration_to_micros(period)).alias("period_start"),
        "status",
    )

    def upsert_counts(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("period_start").agg(
            count_status(COMPLETE), count_status(EXPIRED)
        )
        table.upsert(counts, batch_id)

    return start_batches(outcomes, checkpoint, upsert_counts, trigger=options.trigger)


def get_latest_log_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of the latest log per transaction and event type, accepting any type."""

    def get_latest_logs(logs: DataFrame) -> DataFrame:
        return max_row_per_key(
            logs, ["transaction_id", "event_type"], ["arrived_at", "log_id"]
        )

    schema = (
        "transaction_id STRING, event_type STRING, payload STRING, arrived_at TIMESTAMP, "
        "log_id BIGINT"
    )
    return KeyedTable(
        spark, path, schema, ["transaction_id", "event_type"], get_latest_logs
    )


def start_latest_log_upsert(logs: DataFrame, outputs: Outputs) -> StreamingQuery:
    """Upsert service logs, which may arrive out of order, into the latest log table."""
    table = get_latest_log_table(logs.sparkSession, outputs.results)
    keyed_logs = logs.filter(F.isnotnull("transaction_id")).select(
        "transaction_id", "event_type", "payload", "arrived_at", "log_id"
    )
    return start_batches(keyed_logs, outputs.checkpoint("upsert"), table.upsert)


def get_heavy_hitter_sketch_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each daily sketch's latest frequent items, for `find_heavy_hitters`."""

    def get_latest_sketches(sketches: DataFrame) -> DataFrame:
        return max_row_per_key(sketches, ["day", "shard"], ["n_rows"])

    schema = "day DATE, shard BIGINT, n_rows BIGINT, leaders ARRAY<STRUCT<item: STRING, count: BIGINT>>"
    return KeyedTable(spark, path, schema, ["day"], get_latest_sketches)


def start_heavy_hitter_monitor(logs: DataFrame, outputs: Outputs) -> StreamingQuery:
    """Update the heavy hitter sketch table from service logs, which may arrive out of order."""
    table = get_heavy_hitter_sketch_table(logs.sparkSession, outputs.results)
    sketches = build_frequent_key_sketches(logs, "transaction_id", "arrived_at")
    return start_batches(
        sketches, outputs.checkpoint("sketches"), table.upsert, mode="update"
    )
