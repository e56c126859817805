"""Data quality audits that check the service logs against the assumptions of correlation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventknit.functions.times import to_utc_date
from eventknit.operators.correlate import label_events
from eventknit.operators.events import (
    count_status,
    late_reason,
    get_rejected_rows,
    get_valid_events,
)
from eventknit.operators.outcomes import outcomes, aggregate_time_slices
from eventknit.operators.skew import chain_aggregations_by_key
from eventknit.sources.tables import read_table
from eventknit.spec import COMPLETE, EXPIRED, SERVICE_LOGS

HOTTEST = 100


def event_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, rejected, accepted and late rows per arrival date and event type."""
    logs = read_table(spark, data_dir, "service_logs")
    group_cols = [to_utc_date("arrived_at").alias("arrival_date"), "event_type"]
    label = F.when(F.col("accepted"), "accepted").otherwise(late_reason())
    rejected = (
        get_rejected_rows(logs, SERVICE_LOGS).select(*group_cols, "log_id").distinct()
    )
    categorized = (
        logs.select(*group_cols, F.lit("delivered").alias("fate"))
        .unionByName(rejected.drop("log_id").withColumn("fate", F.lit("rejected")))
        .unionByName(
            label_events(logs, SERVICE_LOGS)
            .union()
            .select(*group_cols, label.alias("fate"))
        )
    )
    category = F.col("fate")
    n_rows = F.count_if(category == "delivered")
    return categorized.groupBy("arrival_date", "event_type").agg(
        n_rows.alias("n_rows"),
        (n_rows - F.count_if(category != "delivered")).alias("n_copies"),
        *(
            F.count_if(category == name).alias(f"n_{name}")
            for name in ("rejected", "accepted", "after_complete", "after_expiry")
        ),
    )


def repeated_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event types logged more than once per transaction, and whether the payload changed."""
    events = get_valid_events(read_table(spark, data_dir, "service_logs"), SERVICE_LOGS)
    return chain_aggregations_by_key(
        events.select(*SERVICE_LOGS.columns),
        "transaction_id",
        _aggregate_repeated_events,
    )


def _aggregate_repeated_events(events: DataFrame) -> DataFrame:
    sort_key = F.struct(*SERVICE_LOGS.order)
    return (
        events.distinct()
        .groupBy("transaction_id", "event_type", "payload")
        .agg(
            F.count("*").alias("n"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
        .groupBy("transaction_id", "event_type")
        .agg(
            F.sum("n").alias("n_events"),
            F.count("*").alias("n_payloads"),
            F.min_by("payload", "first").alias("first_payload"),
            F.max_by("payload", "last").alias("last_payload"),
            F.min("first.arrived_at").alias("first_ts"),
            F.max("last.arrived_at").alias("last_ts"),
        )
        .filter(F.col("n_events") > 1)
    )


def reused_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions (bursts) of each id that reappears after a gap longer than the timeout."""
    events = get_valid_events(read_table(spark, data_dir, "service_logs"), SERVICE_LOGS)
    projected = events.select("transaction_id", "log_id", "at_us", "type_bit")
    return chain_aggregations_by_key(
        projected, "transaction_id", _sessionize_reused_ids
    )


def _sessionize_reused_ids(events: DataFrame) -> DataFrame:
    ttl_us = SERVICE_LOGS.ttl_us
    transaction_window = Window.partitionBy("transaction_id")
    preceding_window = transaction_window.orderBy("slice_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_session_ends = F.count_if(F.col("quiet_us") > ttl_us)
    slice_aggs = F.count("*").alias("n"), F.bit_or("type_bit").alias("types")
    return (
        aggregate_time_slices(
            events.distinct(), ["transaction_id"], ttl_us, *slice_aggs
        )
        .withColumn("burst_no", n_session_ends.over(preceding_window) + 1)
        .withColumn("n_bursts", n_session_ends.over(transaction_window))
        .filter(F.col("n_bursts") > 1)
        .groupBy("transaction_id", "burst_no")
        .agg(
            F.timestamp_micros(F.min("from_us")).alias("first_ts"),
            F.timestamp_micros(F.max("to_us")).alias("last_ts"),
            F.sum("n").alias("n_events"),
            F.bit_count(F.bit_or("types")).alias("n_types"),
            (F.bit_or("types") == SERVICE_LOGS.all_types).alias("is_full_set"),
        )
    )


def split_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions split across ids that differ only in case or padding, and compare the
    outcomes of the variants with the outcome under the normalized id.
    """
    logs = read_table(spark, data_dir, "service_logs")
    normalized_id = F.lower(F.trim("transaction_id"))
    variant_counts = (
        outcomes(logs, SERVICE_LOGS)
        .groupBy(normalized_id.alias("tidy_id"))
        .agg(
            F.count("*").alias("n_spellings"),
            count_status(COMPLETE),
            count_status(EXPIRED),
        )
        .filter(F.col("n_spellings") > 1)
    )
    merged_outcomes = outcomes(
        logs.withColumn("tidy_id", normalized_id), replace(SERVICE_LOGS, key="tidy_id")
    )
    return variant_counts.join(
        merged_outcomes.select("tidy_id", F.col("status").alias("merged_status")),
        "tidy_id",
    )


def hot_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 ids by log count, to help detect placeholder ids and retry loops."""
    logs = read_table(spark, data_dir, "service_logs").filter(
        F.isnotnull("transaction_id")
    )
    event_counts = logs.groupBy("transaction_id").agg(
        F.countDistinct("log_id").alias("n_events")
    )
    order = [F.desc("n_events"), "transaction_id"]
    top_ids = (
        event_counts.orderBy(*order)
        .limit(HOTTEST)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))
    )
    # Compute detailed metrics only for the top ids.
    details = (
        logs.join(F.broadcast(top_ids), "transaction_id")
        .withColumn("n_bytes", F.coalesce(F.octet_length("payload"), F.lit(0)))
        .select(*top_ids.columns, "log_id", "event_type", "instance_id", "n_bytes")
        .distinct()
        .groupBy(*top_ids.columns, "event_type", "instance_id")
        .agg(F.sum("n_bytes").alias("n_bytes"))
        .groupBy(*top_ids.columns)
        .agg(
            F.countDistinct("event_type").cast("int").alias("n_types"),
            F.countDistinct("instance_id").alias("n_instances"),
            F.sum("n_bytes").alias("payload_bytes"),
        )
    )
    event_share = F.col("n_events") / event_counts.agg(F.sum("n_events")).scalar()
    return details.select(
        "transaction_id",
        "rank_no",
        "n_events",
        event_share.alias("event_share"),
        *details.columns[3:],
    )
