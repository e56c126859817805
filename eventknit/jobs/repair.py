"""Repair stored partial records with late events that arrived after expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventknit.functions.type_sets import has_type
from eventknit.jobs.persist import best_records
from eventknit.operators.completeness import latest_per_type
from eventknit.operators.decode import decode_results
from eventknit.operators.enrich import filter_by_keys
from eventknit.operators.events import has_status
from eventknit.sinks.tables import read_current, replace_table
from eventknit.spec import EXPIRED, SERVICE_LOGS, CorrelationSpec


def store_partial_records(
    result_messages: DataFrame, path: str, spec: CorrelationSpec = SERVICE_LOGS
) -> DataFrame:
    """Store the latest record for each transaction that was only ever sent as expired."""
    partials = best_records(decode_results(result_messages, spec)).filter(
        has_status(EXPIRED)
    )
    sent_records = partials.select(
        F.col("transaction_id").alias(spec.key),
        *spec.slots,
        "seen",
        F.col("seen").alias("seen_when_sent"),
    )
    return replace_table(sent_records, path)


def merge_late_events(
    logs: DataFrame, path: str, spec: CorrelationSpec = SERVICE_LOGS
) -> DataFrame:
    """Fill or overwrite slots in the stored partial records with the latest event of each type.

    The merge is idempotent and does not insert rows or send messages.
    """
    partials = read_current(logs.sparkSession, path)
    matching_logs = filter_by_keys(logs, partials.select(spec.key), spec.key)
    latest_events = latest_per_type(matching_logs, spec).select(
        spec.key, F.struct("seen", *spec.slots).alias("new")
    )
    incoming = F.col("new")
    updates = {
        slot: F.when(has_type(incoming["seen"], index), incoming[slot]).otherwise(
            F.col(slot)
        )
        for index, slot in enumerate(spec.slots)
    }
    updates["seen"] = F.col("seen").bitwiseOR(F.coalesce(incoming["seen"], F.lit(0)))
    merged = (
        partials.join(latest_events, spec.key, "left").withColumns(updates).drop("new")
    )
    return replace_table(merged, path)
