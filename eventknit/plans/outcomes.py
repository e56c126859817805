"""Reports on transaction outcomes and the factors associated with expiry."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventknit.functions.times import DAY, HOUR, MINUTE, floor_to_multiple, period_start
from eventknit.functions.type_sets import format_types
from eventknit.operators.correlate import label_events
from eventknit.operators.events import (
    count_status,
    expired_share,
    has_status,
    is_closed,
)
from eventknit.operators.outcomes import outcomes
from eventknit.operators.sequences import with_running_measures, sum_preceding
from eventknit.sources.tables import read_table
from eventknit.spec import COMPLETE, EXPIRED, SERVICE_LOGS

BASELINE_HOURS = 24
ALERT_FACTOR = Fraction(3, 2)


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes(read_table(spark, data_dir, "service_logs"), SERVICE_LOGS)


def _pattern_share(count_col: str) -> Column:
    """Return each row's share of the column total. Expects one row per pattern of five types."""
    return (F.col(count_col) / F.sum(count_col).over(Window.partitionBy())).alias(
        "pattern_share"
    )


def hourly_expiry_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly expiry rates and flag those above 1.5 times the trailing 24-hour baseline."""
    hourly_counts = (
        _outcomes(spark, data_dir)
        .filter(is_closed())
        .groupBy(floor_to_multiple(F.unix_micros("closed_at"), HOUR).alias("hour_us"))
        .agg(
            F.count("*").alias("closed"),
            F.count_if(has_status(EXPIRED)).alias("expired"),
        )
    )
    # Each hour contributes to its own totals and to the baselines of the following hours.
    hours_ahead = F.col("hours_ahead")
    totals = (
        hourly_counts.withColumn(
            "hours_ahead", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_HOURS)))
        )
        .groupBy(
            F.timestamp_micros(F.col("hour_us") + hours_ahead * HOUR).alias(
                "hour_start"
            )
        )
        .agg(
            F.sum(F.when(hours_ahead == 0, F.col("closed"))).alias("n_closed"),
            F.sum(F.when(hours_ahead == 0, F.col("expired"))).alias("n_expired"),
            F.sum(F.when(hours_ahead > 0, F.col("closed"))).alias("base_closed"),
            F.sum(F.when(hours_ahead > 0, F.col("expired"))).alias("base_expired"),
        )
    )
    observed = F.col("n_expired").cast("decimal(19,0)") * F.col("base_closed")
    baseline = F.col("n_closed").cast("decimal(19,0)") * F.col("base_expired")
    is_alert = observed * ALERT_FACTOR.denominator > baseline * ALERT_FACTOR.numerator
    return totals.filter(F.isnotnull("n_closed")).select(
        "hour_start",
        "n_closed",
        "n_expired",
        (F.col("n_expired") / F.col("n_closed")).alias("expired_share"),
        (F.col("base_expired") / F.col("base_closed")).alias("baseline_share"),
        is_alert.eqNullSafe(True).alias("is_alert"),
    )


def missing_type_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expired transactions by missing event types, separating lost events from late ones."""
    all_arrived = F.col("seen_ever") == SERVICE_LOGS.all_types
    none_arrived = F.col("seen_ever") == F.col("seen")
    patterns = (
        _outcomes(spark, data_dir)
        .filter(has_status(EXPIRED))
        .groupBy("missing_types")
        .agg(
            F.count("*").alias("n_expired"),
            F.count_if(all_arrived).alias("n_all_came"),
            F.count_if(~all_arrived & ~none_arrived).alias("n_some_came"),
            F.count_if(none_arrived).alias("n_none_came"),
        )
    )
    return patterns.select(
        "missing_types", "n_expired", _pattern_share("n_expired"), *patterns.columns[2:]
    )


def type_order_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by event type arrival order and status."""
    types = F.col("types")
    return (
        _outcomes(spark, data_dir)
        .groupBy(F.col("steps.event_type").alias("types"), "status")
        .agg(F.count("*").alias("n_transactions"))
        .select(
            F.array_join(types, ">").alias("type_order"),
            "status",
            "n_transactions",
            _pattern_share("n_transactions"),
            (types == F.sort_array(types)).alias("in_order"),
        )
    )


def completion_odds_by_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completion rate and mean remaining time for each set of types seen so far."""
    seen_bits = F.slice("steps.type_bit", 1, F.col("step_no") + 1)
    seen_mask = F.aggregate(
        seen_bits, F.lit(0).cast("long"), lambda acc, bit: acc + bit
    )
    remaining_us = F.when(has_status(COMPLETE), F.col("last_us") - F.col("reached_us"))
    return (
        _outcomes(spark, data_dir)
        .filter(is_closed())
        .select("*", F.posexplode("steps.at_us").alias("step_no", "reached_us"))
        .groupBy(seen_mask.alias("reached"))
        .agg(
            F.count("*").alias("n_reached"),
            count_status(COMPLETE),
            F.avg(remaining_us).alias("mean_remaining_us"),
        )
        .filter(F.col("reached") != SERVICE_LOGS.all_types)
        .select(
            format_types(F.col("reached"), SERVICE_LOGS.types).alias("seen_types"),
            "n_reached",
            "n_complete",
            (F.col("n_complete") / F.col("n_reached")).alias("complete_share"),
            "mean_remaining_us",
        )
    )


def log_patterns_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed and expired transactions per event type and log pattern.

    A text log's pattern is its first line, before any stack trace, with numbers masked.
    """
    payload = F.col("payload")
    pattern = F.regexp_replace(F.substring_index(payload, "\n", 1), "[0-9]+", "#")
    logs = read_table(spark, data_dir, "service_logs").withColumn(
        "log_pattern", F.when(~payload.startswith("{"), pattern)
    )
    dedup_cols = ["transaction_id", "status", "event_type", "log_pattern"]
    return (
        label_events(logs, SERVICE_LOGS)
        .filter(F.col("accepted") & is_closed() & F.isnotnull("log_pattern"))
        .map(lambda df: df.select(*dedup_cols).distinct())
        .union()
        .groupBy("event_type", "log_pattern")
        .agg(count_status(COMPLETE), count_status(EXPIRED))
        .select("*", expired_share())
    )


def open_backlog_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the job's state size per minute: open transactions and closed-transaction markers."""
    transitions = F.posexplode(F.array("first_ts", "closed_at")).alias(
        "end_no", "moment"
    )
    is_closing = F.col("end_no") == 1
    minute_counts = (
        _outcomes(spark, data_dir)
        .select(transitions)
        .filter(F.isnotnull("moment"))
        .groupBy(period_start("moment", MINUTE).alias("minute_start"))
        .agg(
            F.count_if(~is_closing).alias("n_opened"),
            F.count_if(is_closing).alias("n_closed"),
        )
    )
    running_totals = with_running_measures(
        minute_counts,
        by=[],
        order=["minute_start"],
        slice_of=period_start("minute_start", DAY),
        opened_before=sum_preceding("n_opened"),
        closed_before=sum_preceding("n_closed"),
    )
    cumulative_closed = F.col("closed_before") + F.col("n_closed")
    return running_totals.select(
        *minute_counts.columns,
        (F.col("opened_before") + F.col("n_opened") - cumulative_closed).alias(
            "n_open"
        ),
        cumulative_closed.alias("n_remembered"),
    )
