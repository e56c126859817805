"""Correlate transactions using per-flow expected types and timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventknit.functions.times import (
    MINUTE,
    epoch_micros,
    floor_to_multiple,
    from_micros,
    get_max_timestamp,
    to_micros,
)
from eventknit.operators.enrich import enrich
from eventknit.operators.events import close_time_micros
from eventknit.operators.skew import skew_join
from eventknit.spec import COMPLETE, EXPIRED, PENDING, CorrelationSpec


def correlate_flows(
    df: DataFrame,
    flow_lookup: DataFrame,
    flow_specs: DataFrame,
    default: CorrelationSpec,
) -> DataFrame:
    """Compute each transaction's outcome under its flow's rules, for all flows in one pass.

    `flow_lookup` has at most one `flow_name` per key. `flow_specs` has each flow's
    `expected_types` (any number) and `ttl_minutes`. `default` names the columns of `df` and
    supplies the rules for unknown flows. Types that a flow does not expect are ignored.
    """
    key = default.key
    time_type = df.schema[default.time].dataType
    rules = flow_specs.select(
        "flow_name",
        F.sort_array(F.array_distinct(F.array_compact("expected_types"))).alias(
            "types"
        ),
        (F.greatest("ttl_minutes", F.lit(0)).cast("long") * MINUTE).alias("ttl_us"),
    )
    expected_types = F.coalesce("types", F.lit(sorted(default.types)))
    non_null_rows = df.select(key, default.type, default.time).dropna()
    events = (
        enrich(skew_join(non_null_rows, flow_lookup, key), rules, "flow_name")
        .filter(F.array_contains(expected_types, F.col(default.type)))
        .select(
            key,
            "flow_name",
            F.coalesce("ttl_us", F.lit(default.ttl_us)).alias("ttl_us"),
            F.col(default.type).alias("type"),
            to_micros(default.time, time_type).alias("at_us"),
        )
    )

    missing_types = F.array_except(expected_types, "seen")
    is_complete = F.size(missing_types) == 0
    ttl_us = F.col("ttl_us")
    is_timed_out = F.col("alive_until") + ttl_us < epoch_micros(
        get_max_timestamp(df, default.time)
    )
    outcome_cols = {
        "status": F.when(is_complete, COMPLETE)
        .when(is_timed_out, EXPIRED)
        .otherwise(PENDING),
        "last_us": F.when(is_complete, F.col("last_new_type_us")).otherwise(
            F.col("alive_until")
        ),
    }
    progress = enrich(
        _aggregate_until_timeout(events, key), rules.drop("ttl_us"), "flow_name"
    )
    return progress.withColumns(outcome_cols).select(
        key,
        "flow_name",
        "status",
        F.size("seen").alias("n_types"),
        F.array_join(missing_types, ",").alias("missing_types"),
        from_micros(close_time_micros(ttl_us), time_type).alias("closed_at"),
    )


def _aggregate_until_timeout(events: DataFrame, key: str) -> DataFrame:
    """Collect the types `seen` per transaction before its first gap longer than the timeout.

    A timeout cannot occur within a time slice of the same length, so events are pre-aggregated to
    min and max times per type and slice before being partitioned by transaction.
    """
    group_cols = [key, "flow_name", "ttl_us"]
    ttl_us = F.col("ttl_us")
    slices = events.groupBy(
        *group_cols, "type", floor_to_multiple(F.col("at_us"), ttl_us + 1)
    ).agg(F.min("at_us").alias("from_us"), F.max("at_us").alias("to_us"))
    ordered_window = Window.partitionBy(key).orderBy("from_us", "type")
    active_until = F.max("to_us").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slices.withColumn("gap_us", F.zeroifnull(F.col("from_us") - active_until))
        .withColumn("is_alive", F.max("gap_us").over(ordered_window) <= ttl_us)
        .filter("is_alive")
        .groupBy(*group_cols, "type")
        .agg(F.min("from_us").alias("from_us"), F.max("to_us").alias("to_us"))
        .groupBy(*group_cols)
        .agg(
            F.collect_list("type").alias("seen"),
            F.max("from_us").alias("last_new_type_us"),
            F.max("to_us").alias("alive_until"),
        )
    )
