"""Duration, latency and clock skew reports for tuning the timeout and finding bottlenecks."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    get_max_timestamp,
    period_start,
)
from eventknit.operators.correlate import label_events, label_events_with_measures
from eventknit.operators.events import (
    close_time_micros,
    count_status,
    has_status,
    position,
    status_at,
    get_valid_events,
)
from eventknit.operators.intervals import range_join
from eventknit.operators.outcomes import MAX_TIME_US, outcomes, aggregate_time_slices
from eventknit.operators.quantiles import exact_percentiles
from eventknit.operators.reports import fill_missing_groups
from eventknit.operators.sequences import (
    lead_monotonic,
    max_preceding,
    lag_monotonic,
    with_running_measures,
)
from eventknit.operators.slicing import TimeSlicing
from eventknit.sources.tables import read_table
from eventknit.spec import COMPLETE, EXPIRED, PENDING, SERVICE_LOGS

CANDIDATE_TTL_MINUTES = (1, 2, 5, 10, 30, 60)


def completion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of completion latency, grouped by completion hour."""
    percentiles = {"p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100}
    durations = (
        outcomes(read_table(spark, data_dir, "service_logs"), SERVICE_LOGS)
        .filter(has_status(COMPLETE))
        .select(
            period_start("last_ts", HOUR).alias("hour_start"),
            (F.col("last_us") - F.col("first_us")).alias("duration_us"),
        )
    )
    return exact_percentiles(
        durations, ["hour_start"], "duration_us", percentiles
    ).select(
        "hour_start",
        F.col("n_values").alias("n_complete"),
        *percentiles,
        F.col("mean").alias("mean_us"),
    )


@storage.with_scratch
def type_handoff_delays(spark: SparkSession, data_dir: str, scratch: str) -> DataFrame:
    """Compute handoff counts and delays between consecutive services within transactions."""
    handoffs = label_events_with_measures(
        read_table(spark, data_dir, "service_logs").drop(
            "payload", "event_ts", "instance_id"
        ),
        SERVICE_LOGS,
        with_late=False,
        scratch=scratch,
        before=lag_monotonic(position(SERVICE_LOGS, ["event_type"])),
        next_us=lead_monotonic("at_us"),
    ).filter(F.isnotnull("before"))
    delay_us = F.col("at_us") - F.col("before.at_us")
    return handoffs.groupBy(
        F.col("before.event_type").alias("from_type"),
        F.col("event_type").alias("to_type"),
    ).agg(
        F.count("*").alias("n_handoffs"),
        F.count_if(has_status(COMPLETE) & F.isnull("next_us")).alias("n_completing"),
        F.avg(delay_us).alias("mean_us"),
        F.max(delay_us).alias("max_us"),
    )


def timeout_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outcomes, late events and mean open duration across six candidate timeouts.

    Correlation runs once, with the longest timeout. A shorter timeout accepts the same events up
    to the first gap that exceeds it.
    """
    logs = read_table(spark, data_dir, "service_logs")
    as_of = get_max_timestamp(logs, "arrived_at")
    max_ttl_spec = replace(
        SERVICE_LOGS, ttl=timedelta(minutes=max(CANDIDATE_TTL_MINUTES))
    )
    ttl_us = F.col("ttl_minutes").cast("long") * MINUTE
    report = (
        label_events(logs, max_ttl_spec, as_of)
        .map(_aggregate_progress_by_timeout)
        .union()
        .withColumn("status", status_at(as_of, max_ttl_spec.all_types, ttl_us))
        .groupBy("ttl_minutes")
        .agg(
            *map(count_status, (COMPLETE, EXPIRED, PENDING)),
            F.sum(F.col("n_events") - F.col("n_accepted")).alias("n_late"),
            (F.avg(close_time_micros(ttl_us) - F.col("first_us")) / SECOND).alias(
                "mean_open_seconds"
            ),
        )
    )
    return fill_missing_groups(report, ["ttl_minutes"], CANDIDATE_TTL_MINUTES)


def _aggregate_progress_by_timeout(events: DataFrame) -> DataFrame:
    slices = aggregate_time_slices(
        events,
        ["transaction_id", "accepted"],
        min(CANDIDATE_TTL_MINUTES) * MINUTE,
        F.count("*").alias("n_events"),
        F.bit_or("type_bit").alias("types"),
    )
    running_window = Window.partitionBy("transaction_id", "accepted").orderBy(
        "slice_no"
    )
    progress = F.struct(
        F.col("to_us").alias("last_us"),
        F.sum("n_events").over(running_window).alias("n_accepted"),
        F.bit_or("types").over(running_window).alias("seen"),
    )
    cutoff_entries = []
    for minutes in CANDIDATE_TTL_MINUTES:
        exceeds_timeout = F.col("accepted") & (F.col("quiet_us") > minutes * MINUTE)
        cutoff_entries += [
            F.lit(minutes),
            F.min(F.when(exceeds_timeout, F.col("progress"))),
        ]
    return (
        slices.withColumn("progress", progress)
        .groupBy("transaction_id")
        .agg(
            F.min("from_us").alias("first_us"),
            F.sum("n_events").alias("n_events"),
            F.create_map(*cutoff_entries).alias("stops"),
        )
        .select("first_us", "n_events", F.explode("stops").alias("ttl_minutes", "stop"))
        .select("ttl_minutes", "first_us", "n_events", "stop.*")
    )


@storage.with_scratch
def service_silences(spark: SparkSession, data_dir: str, scratch: str) -> DataFrame:
    """Find service inactivity gaps over the timeout and count other services' events in each."""
    events = get_valid_events(read_table(spark, data_dir, "service_logs"), SERVICE_LOGS)
    gaps = _find_inactivity_gaps(events, scratch)
    other_event_counts = (
        range_join(events.select("log_id", "at_us"), gaps, HOUR)
        .groupBy("event_type", "start_us")
        .agg(F.countDistinct("log_id").alias("n_other_events"))
    )
    return gaps.join(other_event_counts, ["event_type", "start_us"], "left").select(
        *_inactivity_gap_columns(),
        (F.col("end_us") - F.col("start_us")).alias("silence_us"),
        F.coalesce("n_other_events", F.lit(0)).alias("n_other_events"),
    )


@storage.with_scratch
def expiries_during_silences(
    spark: SparkSession, data_dir: str, scratch: str
) -> DataFrame:
    """For each service inactivity gap, count the transactions that expired during it while missing
    that service's event, and how many of them were missing only that event.
    """
    logs = read_table(spark, data_dir, "service_logs")
    missing_events = (
        outcomes(logs, SERVICE_LOGS)
        .filter(has_status(EXPIRED))
        .select(
            F.unix_micros("closed_at").alias("at_us"),
            (F.col("n_types") == len(SERVICE_LOGS.types) - 1).alias("lacks_one"),
            F.explode(F.split("missing_types", ",")).alias("event_type"),
        )
    )
    gaps = _find_inactivity_gaps(get_valid_events(logs, SERVICE_LOGS), scratch)
    expiry_counts = (
        range_join(missing_events, gaps, HOUR, on=["event_type"])
        .groupBy("event_type", "start_us")
        .agg(
            F.count("*").alias("n_expired"),
            F.count_if("lacks_one").alias("n_sole_cause"),
        )
    )
    return gaps.join(expiry_counts, ["event_type", "start_us"], "left").select(
        *_inactivity_gap_columns(),
        *(F.zeroifnull(name).alias(name) for name in expiry_counts.columns[2:]),
    )


def _find_inactivity_gaps(events: DataFrame, scratch: str) -> DataFrame:
    gap_us = F.col("quiet_us")
    start_us = F.col("to_us")
    return storage.materialize(
        aggregate_time_slices(events, ["event_type"], SERVICE_LOGS.ttl_us)
        .filter((gap_us > SERVICE_LOGS.ttl_us) & (gap_us != MAX_TIME_US))
        .select(
            "event_type",
            start_us.alias("start_us"),
            (start_us + gap_us).alias("end_us"),
        ),
        scratch,
    )


def _inactivity_gap_columns() -> list[Column]:
    return [
        F.col("event_type"),
        F.timestamp_micros("start_us").alias("silent_from"),
        F.timestamp_micros("end_us").alias("silent_until"),
    ]


@storage.with_scratch
def delivery_lag_by_instance(
    spark: SparkSession, data_dir: str, scratch: str
) -> DataFrame:
    """Compute delivery lag and clock skew indicators for each service instance."""
    logs = read_table(spark, data_dir, "service_logs").select(
        "instance_id",
        "log_id",
        F.unix_micros("arrived_at").alias("arrived_us"),
        F.unix_micros("event_ts").alias("logged_us"),
    )
    logs = storage.materialize(logs.distinct(), scratch)
    deliveries = logs.withColumn("lag_us", F.col("arrived_us") - F.col("logged_us"))
    order_cols = ["arrived_us", "log_id"]
    slice_no = TimeSlicing().fitted_to(logs, order_cols).number(logs, order_cols)
    with_running_max = with_running_measures(
        deliveries,
        ["instance_id"],
        order_cols,
        slice_no,
        newest_before=max_preceding("logged_us"),
    )
    counts = with_running_max.groupBy("instance_id").agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("lag_us") < 0).alias("n_clock_ahead"),
        F.count_if(F.col("lag_us") > SERVICE_LOGS.ttl_us).alias("n_over_timeout"),
        F.count_if(F.col("newest_before") > F.col("logged_us")).alias("n_overtaken"),
    )
    percentiles = {"median_lag_us": 50, "max_lag_us": 100}
    lag_stats = exact_percentiles(
        deliveries, ["instance_id"], "lag_us", percentiles
    ).select(F.col("instance_id").alias("lagging_id"), *percentiles)
    return (
        counts.join(lag_stats, F.col("instance_id").eqNullSafe(F.col("lagging_id")))
        .join(read_table(spark, data_dir, "service_instances"), "instance_id", "left")
        .select("instance_id", "service_name", *counts.columns[1:], *percentiles)
    )


def clock_choice_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose outcome differs between event-time and arrival-time correlation."""
    logs = read_table(spark, data_dir, "service_logs")

    def compute_outcomes(time_col: str, alias: str) -> DataFrame:
        return outcomes(logs, replace(SERVICE_LOGS, time=time_col)).select(
            "transaction_id", F.struct("status", "missing_types").alias(alias)
        )

    arrival_outcome = F.col("arrival")
    event_outcome = F.col("event")
    return (
        compute_outcomes("arrived_at", "arrival")
        .join(compute_outcomes("event_ts", "event"), "transaction_id")
        .filter(arrival_outcome != event_outcome)
        .select(
            "transaction_id",
            arrival_outcome["status"].alias("arrival_status"),
            event_outcome["status"].alias("event_status"),
            arrival_outcome["missing_types"].alias("arrival_missing"),
            event_outcome["missing_types"].alias("event_missing"),
        )
    )
