"""Decode, encode, archive and audit the raw messages of the event and result topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventknit.functions.json_values import decode_json_string
from eventknit.functions.times import floor_to_multiple
from eventknit.jobs.archive import build_manifest, start_archiver
from eventknit.jobs.flatten import store_log_leaves
from eventknit.jobs.outputs import Outputs
from eventknit.jobs.publish import publish_events
from eventknit.jobs.quarantine import read_rejects, store_rejects
from eventknit.jobs.rekey import read_rekeyed, rekey_topics
from eventknit.operators.correlate import correlate
from eventknit.operators.decode import (
    MESSAGE_ID,
    decode_events,
    decode_states,
    get_rejected_messages,
    get_valid_messages,
)
from eventknit.operators.encode import encode_results, encode_states
from eventknit.operators.sequences import lag_monotonic, with_running_measures
from eventknit.sources.replay import replaying
from eventknit.sources.tables import read_table, stream_table
from eventknit.sources.topics import read_topics
from eventknit.spec import EVENT_TOPICS, RESULT_TOPICS, SERVICE_LOGS, TOPIC_MESSAGES
from eventknit.streaming.runner import drain

OFFSETS_PER_SLICE = 2**16


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and deduplicate valid event messages, deriving the event type from the topic."""
    return (
        decode_events(read_table(spark, data_dir, "topic_messages"), TOPIC_MESSAGES)
        .filter(F.isnull("reason"))
        .select(*MESSAGE_ID, "transaction_id", "event_type", "payload", "broker_ts")
        .distinct()
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with their rejection reason and raw bytes; return the table."""
    rejected = get_rejected_messages(
        read_table(spark, data_dir, "topic_messages"), EVENT_TOPICS
    )
    path = Outputs.fresh(spark, "quarantine").quarantine
    store_rejects(rejected, path)
    quarantined = read_rejects(spark, path)
    return quarantined.select(
        *MESSAGE_ID, "reason", "msg_key", "msg_value", "broker_ts"
    )


def publish_events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the service logs to one topic per event type and read the messages back."""
    outputs = Outputs.fresh(spark, "publish")
    publish_events(read_table(spark, data_dir, "service_logs"), outputs)
    value = F.col("msg_value").cast("string")
    return read_topics(spark, outputs.results, EVENT_TOPICS).select(
        F.col("msg_offset").alias("log_id"),
        "topic",
        F.col("msg_key").cast("string"),
        value,
        F.json_tuple(value, "transaction", "log").alias("transaction_id", "payload"),
    )


def encode_result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each closed transaction as a keyed JSON message for its result topic."""
    records = correlate(read_table(spark, data_dir, "service_logs"), SERVICE_LOGS)
    value = F.col("msg_value").cast("string")
    return encode_results(records, SERVICE_LOGS).select(
        F.col("msg_key").cast("string"),
        "topic",
        value,
        F.get_json_object(value, "$.timestamp").alias("timestamp_text"),
        F.size(F.json_object_keys(value)).alias("n_fields"),
    )


def export_saved_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the status table a worker would hold after processing all service logs.

    A streaming job can bootstrap from this batch backfill instead of replaying the history.
    """
    records = correlate(read_table(spark, data_dir, "service_logs"), SERVICE_LOGS)
    return encode_states(records, SERVICE_LOGS)


def archive_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topics into a deduplicated archive and return its manifest."""
    outputs = Outputs.fresh(spark, "archive")
    drain([start_archiver(stream_table(spark, data_dir, "topic_messages"), outputs)])
    return build_manifest(read_topics(spark, outputs.results, EVENT_TOPICS))


def rekey_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey, repartition and assign sequence numbers to valid event messages by transaction."""
    outputs = Outputs.fresh(spark, "rekey")
    with replaying(
        read_table(spark, data_dir, "topic_messages"), TOPIC_MESSAGES.order
    ) as replay:
        drain(rekey_topics(spark, replay.stream(), outputs))
    return read_rekeyed(spark, outputs.results)


def flatten_result_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten result topic logs to one row per leaf value, with its path, type and exact text."""
    messages = read_table(spark, data_dir, "result_messages")
    return store_log_leaves(messages, Outputs.fresh(spark, "leaves")).drop("broker_ts")


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count message keys per topic by format: missing, bare ID, JSON-quoted ID or other.
    This shows whether partitioning by key reliably co-locates a transaction's messages.
    """
    key = F.col("msg_key")
    transaction_id = F.col("transaction_id")
    key_form = (
        F.when(key.isNull(), "missing")
        .when(key == transaction_id.cast("binary"), "bare")
        .when(decode_json_string(key.cast("string")) == transaction_id, "quoted")
        .otherwise("other")
    )
    return (
        get_valid_messages(read_table(spark, data_dir, "topic_messages"), EVENT_TOPICS)
        .select(*MESSAGE_ID, transaction_id, key_form.alias("key_form"))
        .distinct()
        .groupBy("topic", "key_form")
        .agg(
            F.count("*").alias("n_messages"),
            F.countDistinct(transaction_id).alias("n_transactions"),
        )
    )


def partition_spread_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by how many distinct partition numbers their messages span.

    A consumer can correlate its partitions without a shuffle only if every transaction spans one.
    """
    return (
        get_valid_messages(read_table(spark, data_dir, "topic_messages"), EVENT_TOPICS)
        .select("transaction_id", "partition_no")
        .distinct()
        .groupBy("transaction_id")
        .agg(F.count("*").alias("n_partitions"))
        .groupBy("n_partitions")
        .agg(F.count("*").alias("n_transactions"))
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges, which would cause transactions to expire during a replay."""
    offset = F.col("msg_offset")
    prev_message = F.col("before")
    messages_with_prev = with_running_measures(
        read_table(spark, data_dir, "topic_messages")
        .select(*MESSAGE_ID, "broker_ts")
        .distinct(),
        by=["topic", "partition_no"],
        order=["msg_offset"],
        slice_of=floor_to_multiple(offset, OFFSETS_PER_SLICE),
        before=lag_monotonic(F.struct("msg_offset", "broker_ts")),
    )
    return messages_with_prev.filter(offset > prev_message["msg_offset"] + 1).select(
        "topic",
        "partition_no",
        (prev_message["msg_offset"] + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_message["msg_offset"] - 1).alias("n_missing"),
        prev_message["broker_ts"].alias("before_ts"),
        F.col("broker_ts").alias("after_ts"),
    )


def double_emission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions emitted more than once, on one result topic or across both."""
    completed_topic, expired_topic = RESULT_TOPICS
    n_aggregated = F.col("n_aggregated")
    n_expired = F.col("n_expired")
    finding = F.when((n_aggregated > 0) & (n_expired > 0), "both_topics").otherwise(
        "same_topic"
    )
    emission_stats = (
        get_valid_messages(
            read_table(spark, data_dir, "result_messages"), RESULT_TOPICS
        )
        .withColumn("digest", F.sha2("msg_value", 256))
        .select(*MESSAGE_ID, "transaction_id", "broker_ts", "digest")
        .distinct()
        .groupBy("transaction_id")
        .agg(
            F.count_if(F.col("topic") == completed_topic).alias("n_aggregated"),
            F.count_if(F.col("topic") == expired_topic).alias("n_expired"),
            F.countDistinct("digest").alias("n_versions"),
            F.min("broker_ts").alias("first_sent"),
            F.max("broker_ts").alias("last_sent"),
        )
    )
    return emission_stats.filter(n_aggregated + n_expired > 1).select(
        "transaction_id", finding.alias("finding"), *emission_stats.columns[1:]
    )


def reconcile_state_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a crashed worker's status table with its emitted results, reporting malformed
    states, lost records and records that would be emitted again.
    """
    emission_stats = (
        get_valid_messages(
            read_table(spark, data_dir, "result_messages"), RESULT_TOPICS
        )
        .groupBy("transaction_id")
        .agg(
            F.countDistinct(*MESSAGE_ID).alias("n_sent"),
            F.max("broker_ts").alias("last_sent"),
        )
    )
    is_closed = F.col("is_closed")
    was_sent = F.isnotnull("n_sent")
    finding = (
        F.when(F.col("reason") == "malformed", "unreadable")
        .when(is_closed & ~was_sent, "closed_not_sent")
        .when(~is_closed & was_sent, "sent_not_closed")
    )
    return (
        decode_states(read_table(spark, data_dir, "saved_states"), TOPIC_MESSAGES)
        .join(emission_stats, "transaction_id", "left")
        .select(
            "transaction_id",
            finding.alias("finding"),
            F.coalesce("n_sent", F.lit(0)).alias("n_sent"),
            "last_sent",
        )
        .filter(F.isnotnull("finding"))
    )
