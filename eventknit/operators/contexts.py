"""Enrich transactions with context and deployment metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventknit.operators.enrich import enrich_as_of, max_row_per_key
from eventknit.operators.skew import hot_key_test


def with_active_deployment(
    df: DataFrame, deployments: DataFrame, time_col: str
) -> DataFrame:
    """Add the deployment that each row's instance was running as of `time_col`."""
    return enrich_as_of(
        df, deployments, "instance_id", time_col, "deployed_at", "deployment_id"
    )


def get_latest_contexts(contexts: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each transaction's latest context."""
    selected = contexts.select("transaction_id", "context_id", *columns)
    return max_row_per_key(selected, ["transaction_id"], ["context_id"]).drop(
        "context_id"
    )


def with_latest_context(
    transactions: DataFrame, contexts: DataFrame, *columns: str
) -> DataFrame:
    """Add columns of the latest context to a table with one row per transaction."""
    return transactions.join(
        get_latest_contexts(contexts, *columns), "transaction_id", "left"
    )


def with_context_as_of(
    transactions: DataFrame, contexts: DataFrame, time_col: str, *columns: str
) -> DataFrame:
    """Add columns of the latest context recorded at or before each transaction's `time_col`.

    `transactions` must have one row per transaction. To avoid skew, each hot key's contexts are
    pre-aggregated to the latest eligible one before the main join.
    """
    key = "transaction_id"
    candidates = contexts.select(key, "context_id", "recorded_at", *columns)
    is_eligible = F.col("recorded_at") <= F.col(time_col)
    is_hot = hot_key_test(candidates, key)
    if is_hot is not None:
        cutoff_times = F.broadcast(transactions.filter(is_hot).select(key, time_col))
        hot_candidates = (
            candidates.filter(is_hot)
            .join(cutoff_times, key)
            .filter(is_eligible)
            .drop(time_col)
        )
        candidates = candidates.filter(~is_hot).unionByName(
            max_row_per_key(hot_candidates, [key], ["context_id"])
        )
    candidates = candidates.withColumnRenamed(key, "_key")
    recency_window = Window.partitionBy(key).orderBy(F.desc("context_id"))
    return (
        transactions.join(
            candidates, (F.col(key) == F.col("_key")) & is_eligible, "left"
        )
        .withColumn("_rank", F.row_number().over(recency_window))
        .filter(F.col("_rank") == 1)
        .select(*transactions.columns, *columns)
    )
