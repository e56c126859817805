"""Queries that enrich the service logs with contexts, tenants and deployments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventknit.jobs.enrichment import (
    refresh_contexts,
    store_enriched_records,
    store_with_context_at_close,
)
from eventknit.jobs.outputs import Outputs
from eventknit.operators.contexts import with_active_deployment, with_latest_context
from eventknit.operators.correlate import label_events
from eventknit.operators.enrich import enrich
from eventknit.operators.events import count_status, has_status, is_closed, position
from eventknit.operators.outcomes import outcomes
from eventknit.operators.reports import fill_missing_groups
from eventknit.sources.tables import read_table
from eventknit.spec import COMPLETE, EXPIRED, PENDING, SERVICE_LOGS

SLOWEST_PER_TENANT = 5


def enrich_and_store_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return closed records enriched with context and tenant, partitioned by day."""
    return store_enriched_records(
        read_table(spark, data_dir, "service_logs"),
        read_table(spark, data_dir, "txn_contexts"),
        read_table(spark, data_dir, "tenants"),
        Outputs.fresh(spark, "enriched"),
    )


def refresh_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late and corrected contexts into the stored records and return the changes."""
    path = Outputs.fresh(spark, "refresh").results
    contexts = read_table(spark, data_dir, "txn_contexts")
    store_with_context_at_close(
        read_table(spark, data_dir, "service_logs"), contexts, path
    )
    return refresh_contexts(contexts, path)


def enrich_events_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each log with its service, host, zone and the build deployed as of the event time."""
    log_cols = ["log_id", "transaction_id", "event_type", "instance_id"]
    logs = (
        read_table(spark, data_dir, "service_logs")
        .select(*log_cols, "event_ts")
        .distinct()
    )
    enriched_logs = enrich(
        logs, read_table(spark, data_dir, "service_instances"), "instance_id"
    )
    return with_active_deployment(
        enriched_logs, read_table(spark, data_dir, "deployments"), "event_ts"
    ).select(
        *log_cols, "service_name", "host_name", "zone_name", "build", "deployed_at"
    )


def unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction ids that have a context but no logs, or logs but no context."""

    def read_transaction_refs(table: str, id_col: str, time_col: str) -> DataFrame:
        return read_table(spark, data_dir, table).select(
            "transaction_id",
            F.col(id_col).alias("row_id"),
            F.col(time_col).alias("time"),
            F.lit(table == "service_logs").alias("is_log"),
        )

    log_refs = read_transaction_refs("service_logs", "log_id", "arrived_at")
    context_refs = read_transaction_refs("txn_contexts", "context_id", "recorded_at")
    finding = F.when(F.col("n_logs") == 0, "no_events").when(
        F.col("n_logs") == F.col("n_rows"), "no_context"
    )
    return (
        log_refs.filter(F.isnotnull("transaction_id"))
        .distinct()
        .unionByName(context_refs)
        .groupBy("transaction_id")
        .agg(
            F.count_if("is_log").alias("n_logs"),
            F.count("*").alias("n_rows"),
            F.min("time").alias("first_ts"),
            F.max("time").alias("last_ts"),
        )
        .select(
            "transaction_id", finding.alias("finding"), "n_rows", "first_ts", "last_ts"
        )
        .filter(F.isnotnull("finding"))
    )


def _outcomes_with_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    transactions = outcomes(read_table(spark, data_dir, "service_logs"), SERVICE_LOGS)
    contexts = read_table(spark, data_dir, "txn_contexts")
    return with_latest_context(transactions, contexts, "tenant_id")


def tenant_outcome_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up outcome counts and the completion rate per tenant, per tier and overall."""
    statuses = (COMPLETE, EXPIRED, PENDING)
    count_cols = [f"n_{status}" for status in statuses]
    transactions = _outcomes_with_tenant(spark, data_dir)
    tenant_counts = transactions.groupBy("tenant_id").agg(*map(count_status, statuses))
    grain = (
        F.when(F.grouping("tier") == 1, "all")
        .when(F.grouping("tenant_id") == 1, "tier")
        .otherwise("tenant")
    )
    completion_rate = F.try_divide(
        "n_complete", F.col("n_complete") + F.col("n_expired")
    )
    report = (
        tenant_counts.join(read_table(spark, data_dir, "tenants"), "tenant_id", "left")
        .rollup("tier", "tenant_id")
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in count_cols))
        .select(
            "grain",
            "tier",
            "tenant_id",
            *count_cols,
            completion_rate.alias("complete_share"),
        )
    )
    return fill_missing_groups(report, ["grain", "tier", "tenant_id"], ["all"])


def slowest_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's five slowest completed transactions and their closing event types.

    Spark applies the limit before the shuffle, so a large tenant does not overload one task.
    """
    rank_window = Window.partitionBy("tenant_id").orderBy(
        F.desc("duration_us"), "transaction_id"
    )
    return (
        _outcomes_with_tenant(spark, data_dir)
        .filter(has_status(COMPLETE) & F.isnotnull("tenant_id"))
        .withColumns(
            {
                "duration_us": F.col("last_us") - F.col("first_us"),
                "closing_type": F.array_max("firsts")["event_type"],
            }
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= SLOWEST_PER_TENANT)
        .select("tenant_id", "rank_no", "transaction_id", "duration_us", "closing_type")
    )


def expiry_by_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per build, the expired transactions it handled and those whose last accepted event
    it logged. High values for both indicate a release that drops transactions.
    """
    deployments = read_table(spark, data_dir, "deployments")

    def get_builds_per_transaction(events: DataFrame) -> DataFrame:
        transaction_last_event = F.max("last_event").over(
            Window.partitionBy("transaction_id")
        )
        return (
            with_active_deployment(events, deployments, "event_ts")
            .groupBy("transaction_id", "status", "build")
            .agg(F.max(position(SERVICE_LOGS)).alias("last_event"))
            .withColumn("is_last", F.col("last_event") == transaction_last_event)
        )

    n_expired = F.count_if(has_status(EXPIRED))
    return (
        label_events(read_table(spark, data_dir, "service_logs"), SERVICE_LOGS)
        .filter(F.col("accepted") & is_closed())
        .map(get_builds_per_transaction)
        .union()
        .filter(F.isnotnull("build"))
        .groupBy("build")
        .agg(
            F.count("*").alias("n_closed"),
            n_expired.alias("n_expired"),
            (n_expired / F.count("*")).alias("expired_share"),
            F.count_if(has_status(EXPIRED) & F.col("is_last")).alias("n_last_seen"),
        )
    )
