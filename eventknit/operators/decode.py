"""Decode raw broker messages and saved states into typed rows. All functions support streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventknit.functions.json_values import (
    JsonObject,
    get_string_field,
    with_json_object,
)
from eventknit.functions.times import parse_iso
from eventknit.functions.type_sets import build_type_mask
from eventknit.spec import (
    COMPLETE,
    COMPLETED_TOPIC,
    EXPIRED,
    RESULT_TOPICS,
    CorrelationSpec,
)

# Rows that are equal in these columns are deliveries of the same message.
MESSAGE_ID = ("topic", "partition_no", "msg_offset")
MESSAGE_BODY = JsonObject("msg_value")
STATE_BODY = JsonObject("state_json")


def parse_and_validate_messages(
    messages: DataFrame, topics: Sequence[str]
) -> DataFrame:
    """Parse `MESSAGE_BODY`, and add its `transaction_id` and the `reason` for rejection, if any.

    The transaction ID is read from the body because the broker's message key is not trusted.
    """
    reason = (
        F.when(~F.col("topic").isin(*topics), "unexpected_topic")
        .when(~MESSAGE_BODY.is_valid(), "malformed")
        .when(F.col("transaction_id").isNull(), "no_transaction")
    )
    return (
        MESSAGE_BODY.parse(messages)
        .withColumn("transaction_id", MESSAGE_BODY.string("transaction"))
        .withColumn("reason", reason)
    )


def get_valid_messages(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Return the parsed messages on `topics` that have a `transaction_id`."""
    topic_messages = messages.filter(F.col("topic").isin(*topics))
    return (
        parse_and_validate_messages(topic_messages, topics)
        .filter(F.isnotnull("transaction_id"))
        .drop("reason")
    )


def get_rejected_messages(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Return invalid messages unmodified, with the first rejection `reason` that applies."""
    # Pre-filter with Spark's parser: the slower exact parser never rejects an ID that Spark finds.
    parsed = with_json_object(messages, F.col("msg_value").cast("string"), "_body")
    needs_validation = (
        ~F.col("topic").isin(*topics)
        | get_string_field("_body", "transaction").isNull()
    )
    validated = parse_and_validate_messages(
        parsed.filter(needs_validation).drop("_body"), topics
    )
    return validated.filter(F.isnotnull("reason")).select(*messages.columns, "reason")


def decode_events(
    messages: DataFrame, spec: CorrelationSpec, as_json: bool = False
) -> DataFrame:
    """Decode each message into a row, deriving the event type from its topic.

    Rejected messages get a null key, so correlation skips them but they still advance event time.

    The payload is the message's `log`: strings are unquoted and objects become compact JSON. With
    `as_json`, strings stay quoted so that both can be forwarded with their original JSON type.
    """
    payload = MESSAGE_BODY.json("log") if as_json else MESSAGE_BODY.text("log")
    return parse_and_validate_messages(messages, spec.topics).select(
        *messages.columns,
        F.when(F.isnull("reason"), F.col("transaction_id")).alias(spec.key),
        F.substr("topic", F.lit(len(spec.topic_prefix) + 1)).alias(spec.type),
        payload.alias(spec.payload),
        "reason",
    )


def decode_results(messages: DataFrame, spec: CorrelationSpec) -> DataFrame:
    """Decode each valid message on the result topics into a combined record.

    The `status` is derived from the topic, since the `completed` flag is true on both topics.
    """
    status = F.when(F.col("topic") == COMPLETED_TOPIC, COMPLETE).otherwise(EXPIRED)
    return get_valid_messages(messages, RESULT_TOPICS).select(
        "transaction_id",
        status.alias("status"),
        *record_columns(MESSAGE_BODY, spec),
        *MESSAGE_ID,
        "broker_ts",
    )


def decode_states(
    states: DataFrame, spec: CorrelationSpec, as_json: bool = False
) -> DataFrame:
    """Decode a worker's saved states into records, with `is_closed` and a `reason` if invalid."""
    reason = F.when(~F.col("is_valid"), "malformed").when(
        F.isnull("last_ts"), "no_timestamp"
    )
    records = STATE_BODY.parse(states).select(
        *states.columns,
        *record_columns(STATE_BODY, spec, as_json),
        STATE_BODY.is_true("completed").alias("is_closed"),
        STATE_BODY.is_valid().alias("is_valid"),
    )
    return records.withColumn("reason", reason).drop("is_valid")


def record_columns(
    body: JsonObject, spec: CorrelationSpec, as_json: bool = False
) -> list[Column]:
    """Build the slot, `seen` and `last_ts` columns. A slot with an explicit null counts as seen."""
    read_field = body.json if as_json else body.text
    return [
        *(
            read_field(name).alias(slot)
            for name, slot in zip(spec.slot_fields, spec.slots)
        ),
        build_type_mask(map(body.has, spec.slot_fields)).alias("seen"),
        parse_iso(body.string("timestamp")).alias("last_ts"),
    ]
