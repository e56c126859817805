"""Publish service events as keyed JSON messages, routed to topics by event type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventknit.jobs.outputs import Outputs
from eventknit.operators.encode import encode_events
from eventknit.sinks.tables import append_deduplicated
from eventknit.sinks.topics import send_messages
from eventknit.spec import SERVICE_LOGS, CorrelationSpec


def publish_events(
    logs: DataFrame, outputs: Outputs, spec: CorrelationSpec = SERVICE_LOGS
) -> None:
    """Publish each distinct row, quarantining rows with a null key.

    Reruns are idempotent for a topic folder, but resend the messages to a broker.
    """
    has_key = F.isnotnull(spec.key)
    rejected_logs = logs.filter(~has_key).withColumn("reason", F.lit("no_transaction"))
    append_deduplicated(
        rejected_logs, outputs.quarantine, spec.tie_break, spec.time, "log_date"
    )
    send_messages(encode_events(logs.filter(has_key), spec), outputs.results)
