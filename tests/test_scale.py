"""Test the physical plan properties and partition balance that queries need to scale."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventknit import correlate, outcomes
from eventknit.operators.correlate import label_events
from eventknit.operators.skew import skew_join, split_hot_keys
from eventknit.plans import enrichment, messages, records
from eventknit.sources.tables import read_table
from eventknit.spec import SERVICE_LOGS
from tests.support.model import case_logs
from tests.support.tables import log, write_tables


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    """Write a skewed dataset in which one transaction ID accounts for a third of the rows."""
    rows = [
        log(n, f"t{n // 9}" if n % 3 else "hot", "ABCDE"[n % 5], n / 4)
        for n in range(30_000)
    ]
    return write_tables(tmp_path_factory.mktemp("skewed"), service_logs=rows)


@pytest.fixture
def plain_shuffles(spark) -> Iterator[None]:
    """Disable AQE and auto-broadcast to simulate data too large to broadcast or coalesce."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def plan_of(capsys, plain_shuffles):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def max_partition_share(df: DataFrame) -> float:
    sizes = df.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()
    return max(sizes) / sum(sizes)


def test_unskewed_keys_use_one_shuffle_and_one_sort(spark, tmp_path, plan_of):
    logs = read_table(
        spark, write_tables(tmp_path, service_logs=case_logs()), "service_logs"
    )
    plan = plan_of(correlate(logs, SERVICE_LOGS))
    assert (count_nodes(plan, "Exchange"), count_nodes(plan, "Sort")) == (1, 1)
    assert "Python" not in plan
    assert "instance_id" not in plan
    assert re.search(r"PushedFilters: .*In\(event_type", plan)


def test_outcomes_prune_payload_and_use_partial_aggregation(spark, skewed_dir, plan_of):
    outcomes_df = outcomes(read_table(spark, skewed_dir, "service_logs"), SERVICE_LOGS)
    plan = plan_of(outcomes_df.select("transaction_id", "status", "closed_at"))
    assert "payload" not in plan
    assert "partial_min" in plan
    assert count_nodes(plan, "SortAggregate") == 0


def test_hot_key_is_detected_and_bypasses_window(spark, skewed_dir, plain_shuffles):
    logs = read_table(spark, skewed_dir, "service_logs")
    assert split_hot_keys(logs, "transaction_id").hot.count() == 10_000
    labelled = label_events(logs, SERVICE_LOGS)
    assert max_partition_share(labelled.ordinary) < 0.2
    assert max_partition_share(labelled.hot) < 0.2


def test_hot_key_history_is_sorted_across_partitions(spark, skewed_dir, plain_shuffles):
    assert max_partition_share(records.state_history(spark, skewed_dir)) < 0.15


def test_same_timestamp_burst_is_split_across_partitions(
    spark, tmp_path, plain_shuffles
):
    rows = [log(n, "hot", "ABC"[n % 3], 0) for n in range(30_000)]
    history = records.state_history(spark, write_tables(tmp_path, service_logs=rows))
    assert history.filter("version_no = log_id + 1").count() == len(rows)
    assert max_partition_share(history) < 0.25


def test_skew_join_does_not_shuffle_hot_key_rows(spark, plain_shuffles):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(30_000, numPartitions=8).select(join_key)
    joined = skew_join(
        df, spark.range(20_000).select(F.col("id").alias("key"), "id"), "key"
    )
    assert joined.count() == 30_000
    assert max_partition_share(joined) < 0.15


def test_skew_join_salts_hot_keys_above_broadcast_limit(spark, plan_of, monkeypatch):
    monkeypatch.setattr("eventknit.operators.skew.MAX_BROADCAST_BYTES", 0)
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined = skew_join(
        df, spark.range(20_000).selectExpr("id AS key", "'wide' AS text"), "key"
    )
    assert "Broadcast" not in plan_of(joined)
    assert (joined.count(), joined.filter("key = 0 AND text = 'wide'").count()) == (
        30_000,
        10_000,
    )
    assert max_partition_share(joined) < 0.15


def test_top_transactions_are_limited_before_shuffle(spark, skewed_dir, plan_of):
    plan = plan_of(enrichment.slowest_per_tenant(spark, skewed_dir))
    assert "row_number(), 5, Partial" in plan


def test_message_is_parsed_once(spark, skewed_dir, plan_of):
    assert plan_of(messages.decode_messages(spark, skewed_dir)).count("parseJson") == 1
