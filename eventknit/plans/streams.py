"""Replay the service logs through the streaming jobs and return their output."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventknit.functions.times import get_max_timestamp, start_of_day
from eventknit.jobs.correlator import (
    read_log_records,
    start_correlator,
    start_out_of_order_correlator,
)
from eventknit.jobs.enrichment import read_enriched_outcomes, start_enrichment
from eventknit.jobs.monitors import (
    get_latest_log_table,
    get_outcome_count_table,
    start_late_events,
    start_latest_log_upsert,
    start_outcome_counts,
    start_stall_warnings,
)
from eventknit.jobs.outputs import Outputs
from eventknit.operators.events import expired_share, has_status
from eventknit.sources.replay import replaying
from eventknit.sources.tables import read_table, stream_table
from eventknit.spec import COMPLETE, EXPIRED, SERVICE_LOGS, CorrelationSpec
from eventknit.streaming.options import StreamOptions
from eventknit.streaming.runner import drain
from eventknit.streaming.state import read_state

SLOTS = SERVICE_LOGS.slots
OUTCOMES_ONLY = replace(SERVICE_LOGS, payload=None)

MAX_DELIVERY_DELAY = timedelta(minutes=10)
RAISED_TIMEOUT = timedelta(minutes=5)
RETENTION = timedelta(hours=1)

StartJob = Callable[
    [DataFrame, CorrelationSpec, Outputs, StreamOptions], StreamingQuery
]


def _read_service_logs(
    spark: SparkSession, data_dir: str, spec: CorrelationSpec
) -> DataFrame:
    return read_table(spark, data_dir, "service_logs").select(*spec.columns)


def _run_replay_job(
    start: StartJob,
    spark: SparkSession,
    data_dir: str,
    spec: CorrelationSpec,
    **options,
) -> Outputs:
    outputs = Outputs.fresh(spark, "stream")
    with replaying(_read_service_logs(spark, data_dir, spec), spec.order) as replay:
        drain([start(replay.stream(), spec, outputs, StreamOptions(**options))])
    return outputs


def stream_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed records, each emitted in the micro-batch where its last type arrives."""
    outputs = _run_replay_job(start_correlator, spark, data_dir, SERVICE_LOGS)
    records = read_log_records(spark, outputs)
    return records.filter(has_status(COMPLETE)).select(
        "transaction_id",
        *SLOTS,
        "closed_at",
        F.col("position.log_id").alias("closing_log_id"),
    )


def stream_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partial records, each emitted when its transaction's inactivity timer fires."""
    outputs = _run_replay_job(start_correlator, spark, data_dir, SERVICE_LOGS)
    records = read_log_records(spark, outputs)
    return records.filter(has_status(EXPIRED)).select(
        "transaction_id", *SLOTS, "missing_types", "closed_at"
    )


def stream_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state: full records for open transactions, tombstones for closed ones."""
    outputs = _run_replay_job(start_correlator, spark, data_dir, SERVICE_LOGS)
    return read_state(spark, SERVICE_LOGS, outputs.checkpoint()).drop("last_ts")


def stream_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all outcomes with one-hour state retention, after which a closed ID can reopen."""
    outputs = _run_replay_job(
        start_correlator, spark, data_dir, OUTCOMES_ONLY, retention=RETENTION
    )
    return read_log_records(spark, outputs).select(
        "transaction_id", "first_ts", "status", "closed_at", "n_accepted", "n_types"
    )


def stream_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate by event time, allowing events to arrive up to ten minutes late."""
    spec = replace(SERVICE_LOGS, time="event_ts")
    logs = read_table(spark, data_dir, "service_logs").select(
        *spec.columns, "arrived_at"
    )
    max_event_ts = get_max_timestamp(logs, "event_ts")
    outputs = Outputs.fresh(spark, "out-of-order")
    with replaying(logs, SERVICE_LOGS.order) as replay:
        # The first heartbeat advances the correlator's clock to the latest event time. The second
        # is never emitted: it only signals to the reorder buffer that no earlier event can arrive.
        heartbeat_times = (max_event_ts, max_event_ts + 2 * MAX_DELIVERY_DELAY)
        replay.heartbeat(
            *({"event_ts": ts, "arrived_at": ts} for ts in heartbeat_times)
        )
        drain(
            start_out_of_order_correlator(
                replay.stream(), spec, "arrived_at", MAX_DELIVERY_DELAY, outputs
            )
        )
    return read_log_records(spark, outputs).select(
        "transaction_id", "status", *SLOTS, "closed_at"
    )


def stream_restart_new_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcomes of a job restarted at the last midnight with a five-minute timeout."""
    logs = _read_service_logs(spark, data_dir, OUTCOMES_ONLY)
    midnight = start_of_day(get_max_timestamp(logs, "arrived_at"))
    is_before_stop = F.col("arrived_at") <= midnight
    outputs = Outputs.fresh(spark, "restart")
    with replaying(logs, SERVICE_LOGS.order, first=is_before_stop) as replay:
        replay.heartbeat({"arrived_at": midnight})
        drain([start_correlator(replay.stream(), OUTCOMES_ONLY, outputs)])
        replay.deliver(~is_before_stop)
        longer_ttl_spec = replace(OUTCOMES_ONLY, ttl=RAISED_TIMEOUT)
        drain([start_correlator(replay.stream(), longer_ttl_spec, outputs, run_no=2)])
    return read_log_records(spark, outputs).select(
        "transaction_id", "status", "run_no", "n_types", "last_ts"
    )


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the side output of events that arrived after their transaction closed.

    `was_missing` flags events whose type was missing from the transaction.
    """
    outputs = _run_replay_job(start_late_events, spark, data_dir, SERVICE_LOGS)
    return spark.read.schema(
        "log_id BIGINT, transaction_id STRING, event_type STRING, arrived_at TIMESTAMP, "
        "reason STRING, was_missing BOOLEAN"
    ).parquet(outputs.results, recursiveFileLookup=True)


def stream_stall_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning for each one-minute stall of an open transaction, with its missing types."""
    outputs = _run_replay_job(start_stall_warnings, spark, data_dir, OUTCOMES_ONLY)
    schema = (
        "log_id BIGINT, transaction_id STRING, warn_at TIMESTAMP, missing_types STRING"
    )
    return spark.read.schema(schema).parquet(outputs.results)


def stream_outcome_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live monitoring table of completed and expired counts per five-minute window."""
    outputs = _run_replay_job(start_outcome_counts, spark, data_dir, OUTCOMES_ONLY)
    return (
        get_outcome_count_table(spark, outputs.results)
        .read()
        .select("*", expired_share())
    )


def stream_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest log per transaction and event type, upserted from an unordered stream."""
    outputs = Outputs.fresh(spark, "latest-logs")
    drain(
        [
            start_latest_log_upsert(
                stream_table(spark, data_dir, "service_logs"), outputs
            )
        ]
    )
    return get_latest_log_table(spark, outputs.results).read()


def stream_enriched_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outcome enriched with its tenant, channel and tier as of its close time."""
    logs = _read_service_logs(spark, data_dir, OUTCOMES_ONLY)
    contexts = read_table(spark, data_dir, "txn_contexts")
    tenants = read_table(spark, data_dir, "tenants")
    outputs = Outputs.fresh(spark, "enriched")
    with (
        replaying(logs, SERVICE_LOGS.order) as log_replay,
        replaying(contexts, ("recorded_at", "context_id")) as context_replay,
    ):
        # Signal the end of the context stream so the final records do not wait for more context.
        heartbeat_ts = get_max_timestamp(logs, "arrived_at") + timedelta.resolution
        context_replay.heartbeat({"recorded_at": heartbeat_ts})
        drain(
            start_enrichment(
                log_replay.stream(), context_replay.stream(), tenants, outputs
            )
        )
    return read_enriched_outcomes(spark, outputs.results)
