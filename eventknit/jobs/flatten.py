"""Flatten the logs in result messages into one path/value table, regardless of their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventknit.functions.json_values import extract_json_leaves
from eventknit.jobs.outputs import Outputs
from eventknit.jobs.quarantine import store_rejects
from eventknit.operators.decode import (
    MESSAGE_BODY,
    MESSAGE_ID,
    get_rejected_messages,
    get_valid_messages,
)
from eventknit.sinks.tables import append_deduplicated
from eventknit.spec import RESULT_TOPICS, TOPIC_MESSAGES, CorrelationSpec


def store_log_leaves(
    messages: DataFrame, outputs: Outputs, spec: CorrelationSpec = TOPIC_MESSAGES
) -> DataFrame:
    """Append one row per JSON leaf in each message slot and return the full table.

    A leaf is a scalar or an empty container, with its `json_path` within the slot, its `json_type`
    and its `value_text`. Invalid messages are quarantined, and already stored messages are skipped.
    """
    store_rejects(get_rejected_messages(messages, RESULT_TOPICS), outputs.quarantine)
    slots = (
        F.when(
            MESSAGE_BODY.has(field),
            F.struct(
                F.lit(event_type).alias("event_type"),
                MESSAGE_BODY.string(field).alias("text"),
                MESSAGE_BODY.other(field).alias("json"),
            ),
        )
        for event_type, field in zip(spec.types, spec.slot_fields)
    )
    present_slots = F.array_compact(F.array(*slots))
    string_or_null_leaf = F.struct(
        F.lit("").alias("json_path"),
        F.when(F.isnull("text"), "null").otherwise("string").alias("json_type"),
        F.col("text").alias("value_text"),
    )
    leaves = (
        get_valid_messages(messages, RESULT_TOPICS)
        .select(*MESSAGE_ID, "transaction_id", "broker_ts", F.inline(present_slots))
        .select(
            "*",
            F.inline(
                F.coalesce(extract_json_leaves("json"), F.array(string_or_null_leaf))
            ),
        )
        .drop("text", "json")
    )
    append_deduplicated(leaves, outputs.results, MESSAGE_ID, "broker_ts", "broker_date")
    return messages.sparkSession.read.schema(leaves.schema).parquet(
        outputs.results, recursiveFileLookup=True
    )
