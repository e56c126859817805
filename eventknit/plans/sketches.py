"""Approximate aggregations using mergeable sketches whose size is independent of data volume."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.functions.times import DAY, HOUR, period_start, to_utc_date
from eventknit.jobs.monitors import (
    get_heavy_hitter_sketch_table,
    start_heavy_hitter_monitor,
)
from eventknit.jobs.outputs import Outputs
from eventknit.operators.correlate import label_events_with_measures
from eventknit.operators.events import get_valid_events
from eventknit.operators.reports import fill_missing_groups
from eventknit.operators.sequences import bit_or_preceding, lag_monotonic
from eventknit.sources.tables import read_table, stream_table
from eventknit.spec import SERVICE_LOGS
from eventknit.streaming.heavy_hitters import find_heavy_hitters
from eventknit.streaming.runner import drain

# Distinct counts with 2^14 buckets have a standard error of 0.8%.
DISTINCT_LOG_BUCKETS = 14
# A quantile sketch of this size has a normalized rank error below 0.01%.
QUANTILE_SKETCH_SIZE = 40_000
MERGE_BRANCHES = 256
GAP_PER_MILLES = (500, 900, 990, 999)
NO_TIMEOUT = timedelta(days=365 * 10_000)


def _merge_salt() -> Column:
    """Return a salt for merging sketches in two stages, so no single task merges them all."""
    return F.spark_partition_id() % MERGE_BRANCHES


def _hourly_hashed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival hour, event type and hashed transaction ID of each valid event.

    IDs are hashed because sketches ignore empty strings, which are valid IDs.
    """
    return get_valid_events(
        read_table(spark, data_dir, "service_logs"), SERVICE_LOGS
    ).select(
        period_start("arrived_at", HOUR).alias("hour"),
        "event_type",
        F.xxhash64("transaction_id").alias("id"),
    )


def approx_active_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active transactions per hour, per day and overall from hourly sketches."""
    grain = (
        F.when(F.grouping("day") == 1, "all")
        .when(F.grouping("hour") == 1, "day")
        .otherwise("hour")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    report = (
        _hourly_hashed_ids(spark, data_dir)
        .groupBy("hour")
        .agg(F.hll_sketch_agg("id", DISTINCT_LOG_BUCKETS).alias("sketch"))
        .withColumn("day", period_start("hour", DAY))
        .rollup("day", "hour")
        .agg(grain.alias("grain"), estimate.alias("est_transactions"))
        .select(
            "grain", F.coalesce("hour", "day").alias("period_start"), "est_transactions"
        )
    )
    return fill_missing_groups(report, ["grain", "period_start"], ["all"])


def approx_type_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily transaction overlap of each service pair without running correlation."""
    event_types = sorted(SERVICE_LOGS.types)
    daily_sketches = (
        _hourly_hashed_ids(spark, data_dir)
        .withColumn("branch", _merge_salt())
        .groupBy(to_utc_date("hour").alias("arrival_date"), "event_type", "branch")
        .agg(F.theta_sketch_agg("id", DISTINCT_LOG_BUCKETS).alias("sketch"))
        .groupBy("arrival_date", "event_type")
        .agg(F.theta_union_agg("sketch", DISTINCT_LOG_BUCKETS).alias("sketch"))
        .groupBy("arrival_date")
        .pivot("event_type", event_types)
        .agg(F.first("sketch"))
    )
    pairs = []
    for type_1, type_2 in combinations(event_types, 2):
        union_size = F.theta_sketch_estimate(
            F.theta_union(type_1, type_2, DISTINCT_LOG_BUCKETS)
        )
        intersection_size = F.theta_sketch_estimate(
            F.theta_intersection(type_1, type_2)
        )
        pairs.append(
            F.struct(
                F.lit(type_1).alias("type_1"),
                F.lit(type_2).alias("type_2"),
                F.least(intersection_size, union_size).alias("est_both"),
                union_size.alias("est_either"),
            )
        )
    return daily_sketches.select("arrival_date", F.inline(F.array(*pairs))).filter(
        F.isnotnull("est_either")
    )


@storage.with_scratch
def approx_gap_quantiles(spark: SparkSession, data_dir: str, scratch: str) -> DataFrame:
    """Estimate quantiles of the gap before each event type first occurs in a transaction.

    Useful for tuning the timeout.
    """
    events = label_events_with_measures(
        read_table(spark, data_dir, "service_logs").drop(
            "payload", "event_ts", "instance_id"
        ),
        replace(SERVICE_LOGS, ttl=NO_TIMEOUT),
        with_late=False,
        scratch=scratch,
        before_us=lag_monotonic("at_us"),
        seen_before=bit_or_preceding("type_bit"),
    )
    is_new_type = F.col("seen_before").bitwiseAND(F.col("type_bit")) == 0
    gap_us = F.col("at_us") - F.col("before_us")
    ranks = F.lit([per_mille / 1000 for per_mille in GAP_PER_MILLES])
    quantiles = F.map_from_arrays(
        F.lit(list(GAP_PER_MILLES)), F.kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    return (
        events.filter(is_new_type & F.isnotnull("before_us"))
        .withColumn("branch", _merge_salt())
        .groupBy("event_type", "branch")
        .agg(F.kll_sketch_agg_bigint(gap_us, QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("event_type")
        .agg(F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select(
            "event_type",
            F.kll_sketch_get_n_bigint("sketch").alias("n_gaps"),
            F.explode(quantiles).alias("per_mille", "gap_us"),
        )
        .select("event_type", "per_mille", "n_gaps", "gap_us")
    )


def approx_heavy_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter transaction IDs without keeping a counter per transaction."""
    outputs = Outputs.fresh(spark, "floods")
    drain(
        [
            start_heavy_hitter_monitor(
                stream_table(spark, data_dir, "service_logs"), outputs
            )
        ]
    )
    sketches = get_heavy_hitter_sketch_table(spark, outputs.results).read()
    return find_heavy_hitters(sketches, "transaction_id").withColumnRenamed(
        "day", "arrival_date"
    )
