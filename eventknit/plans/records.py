"""Batch plans for correlated transaction records and per-event views."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventknit.functions.json_values import (
    get_integer_field,
    get_string_field,
    with_json_object,
)
from eventknit.functions.times import get_max_timestamp, start_of_day
from eventknit.jobs.outcome_log import store_outcome_log
from eventknit.jobs.outputs import Outputs
from eventknit.operators.completeness import latest_per_type
from eventknit.operators.contexts import get_latest_contexts
from eventknit.operators.correlate import (
    correlate,
    find_late_events,
    label_events,
    label_events_with_measures,
)
from eventknit.operators.events import has_status, is_closed
from eventknit.operators.flows import correlate_flows
from eventknit.operators.outcomes import outcomes
from eventknit.operators.sequences import (
    bit_or_preceding,
    lead_monotonic,
    sum_preceding,
)
from eventknit.sources.tables import read_table
from eventknit.spec import COMPLETE, EXPIRED, PENDING, SERVICE_LOGS, CorrelationSpec

SLOTS = SERVICE_LOGS.slots

USER_ACTIONS = CorrelationSpec(
    types=("click", "error", "purchase", "signup", "view"),
    ttl=timedelta(hours=24),
    key="user_id",
    payload="props",
    time="ts",
    tie_break=("event_id", "event_type", "props"),
    topic_prefix="",
)

# Sample one in this many completed transactions as a trace.
COMPLETE_TRACE_WEIGHT = 10


def transaction_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's status (complete, expired or pending) and missing event types."""
    return _status_columns(
        correlate(read_table(spark, data_dir, "service_logs"), SERVICE_LOGS)
    )


def status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the status table as of the midnight before the latest arrival."""
    logs = read_table(spark, data_dir, "service_logs")
    midnight = start_of_day(get_max_timestamp(logs, "arrived_at"))
    return _status_columns(correlate(logs, SERVICE_LOGS, as_of=midnight))


def _status_columns(records: DataFrame) -> DataFrame:
    return records.select(
        "transaction_id", "status", *SLOTS, "missing_types", "last_ts", "closed_at"
    )


def completed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of transactions that received all five event types without timing out."""
    records = correlate(read_table(spark, data_dir, "service_logs"), SERVICE_LOGS)
    return records.filter(has_status(COMPLETE)).select(
        "transaction_id", *SLOTS, "first_ts", "closed_at"
    )


def expired_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partial record and missing event types of each transaction that timed out."""
    records = correlate(read_table(spark, data_dir, "service_logs"), SERVICE_LOGS)
    return records.filter(has_status(EXPIRED)).select(
        "transaction_id", *SLOTS, "n_types", "missing_types", "last_ts", "closed_at"
    )


def latest_payload_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's latest payload per event type, including late events."""
    return latest_per_type(
        read_table(spark, data_dir, "service_logs"), SERVICE_LOGS
    ).select(
        "transaction_id", *SLOTS, "n_types", "has_all_types", "missing_types", "last_ts"
    )


def worker_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status table of a worker that never evicts state. Each transaction has an
    `is_closed` flag, and late events continue to update its slots and last activity time.
    """
    logs = read_table(spark, data_dir, "service_logs")
    closed_flags = outcomes(logs, SERVICE_LOGS).select(
        "transaction_id", is_closed().alias("is_closed")
    )
    return (
        latest_per_type(logs, SERVICE_LOGS)
        .join(closed_flags, "transaction_id")
        .select("transaction_id", "is_closed", *SLOTS, "n_types", "last_ts")
    )


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events dropped because their transaction had already closed, with their lateness."""
    logs = read_table(spark, data_dir, "service_logs").drop("event_ts", "instance_id")
    return find_late_events(logs, SERVICE_LOGS)


def outcome_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit table: an INFO entry per completion and a WARNING per expiry."""
    transactions = outcomes(read_table(spark, data_dir, "service_logs"), SERVICE_LOGS)
    path = Outputs.fresh(spark, "outcome-log").outcome_log
    entries, _ = store_outcome_log(transactions, SERVICE_LOGS, path)
    return entries


def state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's state history: one version per event, with its validity period."""
    versions = label_events_with_measures(
        read_table(spark, data_dir, "service_logs"),
        SERVICE_LOGS,
        with_late=True,
        n_before=sum_preceding(F.lit(1)),
        seen_before=bit_or_preceding("type_bit"),
        valid_to=lead_monotonic("arrived_at"),
    )
    seen_mask = F.col("seen_before").bitwiseOR(F.col("type_bit"))
    is_still_open = F.col("accepted") & (seen_mask != SERVICE_LOGS.all_types)
    return versions.select(
        "log_id",
        "transaction_id",
        "event_type",
        (F.col("n_before") + 1).alias("version_no"),
        F.bit_count(seen_mask).alias("n_types"),
        F.when(is_still_open, PENDING).otherwise(F.col("status")).alias("status"),
        F.col("arrived_at").alias("valid_from"),
        "valid_to",
    )


def combine_nested_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fields across the JSON object payloads of each closed transaction."""
    logs = read_table(spark, data_dir, "service_logs")
    records = correlate(logs, SERVICE_LOGS).filter(is_closed())
    body_cols = [f"{slot}_body" for slot in SLOTS]
    for slot, body in zip(SLOTS, body_cols):
        records = with_json_object(records, F.col(slot), body)

    n_nested = sum(F.isnotnull(body).cast("int") for body in body_cols)
    n_non_null = sum(F.isnotnull(slot).cast("int") for slot in SLOTS)
    took_ms = F.array_compact(
        F.array(*(get_integer_field(body, "took_ms") for body in body_cols))
    )
    total_took_ms = F.aggregate(
        took_ms, F.lit(None).cast("decimal(38,0)"), lambda acc, x: F.zeroifnull(acc) + x
    )
    desks = F.array(*(get_string_field(body, "detail", "desk") for body in body_cols))
    return records.select(
        "transaction_id",
        "status",
        n_nested.alias("n_nested"),
        (F.col("n_types") - n_non_null).alias("n_null"),
        (n_non_null - n_nested).alias("n_text"),
        total_took_ms.try_cast("long").alias("total_took_ms"),
        F.greatest(*(get_integer_field(body, "code") for body in body_cols)).alias(
            "max_code"
        ),
        F.array_join(F.sort_array(F.array_distinct(desks)), ",").alias("desks"),
    )


def sample_whole_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample traces: the accepted events of all expired transactions and 10% of completed ones.
    Hashing the transaction ID makes sampling deterministic and keeps each trace intact.
    """
    logs = read_table(spark, data_dir, "service_logs")
    is_sampled = F.pmod(F.xxhash64("transaction_id"), F.lit(COMPLETE_TRACE_WEIGHT)) == 0
    should_keep = has_status(EXPIRED) | (has_status(COMPLETE) & is_sampled)
    weight = (
        F.when(has_status(EXPIRED), 1).otherwise(COMPLETE_TRACE_WEIGHT).alias("weight")
    )
    sampled_events = (
        label_events(logs, SERVICE_LOGS).filter(F.col("accepted") & should_keep).union()
    )
    return sampled_events.select(
        "log_id", "transaction_id", "event_type", "payload", "status", weight
    )


def correlate_by_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate events using each flow's expected types and timeout from `flow_specs`."""
    return correlate_flows(
        read_table(spark, data_dir, "service_logs"),
        get_latest_contexts(read_table(spark, data_dir, "txn_contexts"), "flow_name"),
        read_table(spark, data_dir, "flow_specs"),
        default=SERVICE_LOGS,
    )


def correlate_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate events by user and join customer details. A user is complete after performing
    all five actions with no inactivity gap longer than a day.
    """
    users = correlate(read_table(spark, data_dir, "events"), USER_ACTIONS).select(
        "user_id", "status", *USER_ACTIONS.slots, "missing_types", "closed_at"
    )
    customers = read_table(spark, data_dir, "customer").withColumnRenamed(
        "c_custkey", "user_id"
    )
    return users.join(customers, "user_id", "left")


def daily_user_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the five action types are present or missing per user and day."""
    actions = read_table(spark, data_dir, "events").withColumn(
        "event_date", F.to_date("ts")
    )
    return latest_per_type(actions, USER_ACTIONS, by=["event_date"]).select(
        "user_id",
        "event_date",
        "n_types",
        "has_all_types",
        "seen_types",
        "missing_types",
    )
