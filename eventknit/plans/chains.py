"""Cross-transaction correlation: retry chains and groups of linked transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventknit.functions.json_values import get_string_field, with_json_object
from eventknit.operators.contexts import get_latest_contexts
from eventknit.operators.events import count_status, has_status, is_valid_event
from eventknit.operators.links import find_connected_components, resolve_roots
from eventknit.operators.outcomes import outcomes
from eventknit.operators.skew import skew_join
from eventknit.sources.tables import read_table
from eventknit.spec import COMPLETE, EXPIRED, SERVICE_LOGS


def retry_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's root attempt and retry depth, or flag its chain as cyclic."""
    retries = get_latest_contexts(
        read_table(spark, data_dir, "txn_contexts"), "retry_of"
    )
    return resolve_roots(retries.toDF("node", "parent")).select(
        F.col("node").alias("transaction_id"),
        "root_id",
        F.col("n_links").cast("int"),
        F.isnull("root_id").alias("is_cyclic"),
    )


def retry_chain_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempt counts and the first completion time for each chain with at least one retry."""
    attempts = retry_chain_roots(spark, data_dir).filter(~F.col("is_cyclic"))
    transaction_outcomes = outcomes(
        read_table(spark, data_dir, "service_logs"), SERVICE_LOGS
    )
    return (
        attempts.join(transaction_outcomes, "transaction_id", "left")
        .groupBy("root_id")
        .agg(
            F.count("*").alias("n_attempts"),
            count_status(COMPLETE),
            count_status(EXPIRED),
            F.min(F.when(has_status(COMPLETE), F.col("closed_at"))).alias(
                "first_complete_at"
            ),
        )
        .filter(F.col("n_attempts") > 1)
    )


def linked_transaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of transactions linked by the `related` payload field."""
    events = read_table(spark, data_dir, "service_logs").filter(
        is_valid_event(SERVICE_LOGS)
    )
    edges = with_json_object(events, F.col("payload"), "body").select(
        F.col("transaction_id").alias("a"),
        get_string_field("body", "related").alias("b"),
    )
    components = find_connected_components(edges.filter(F.isnotnull("b")))
    component_sizes = components.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    return skew_join(components, component_sizes, "group_id").select(
        F.col("node").alias("transaction_id"), "group_id", "group_size"
    )
