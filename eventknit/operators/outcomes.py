"""Compute transaction outcomes using only aggregations.

Events do not need sorting, for two reasons. A transaction can only complete at the first event of
one of its types. And a timeout cannot elapse within a time slice no longer than the timeout, so
only a slice's first and last timestamps matter. Both reduce to min/max aggregates, which are
partially aggregated before the shuffle and unaffected by duplicates. Regardless of how many events
a key has, the task that computes its outcome sees one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventknit.functions.times import floor_to_multiple, get_max_timestamp
from eventknit.functions.type_sets import build_type_mask
from eventknit.operators.events import (
    position,
    status_at,
    get_valid_events,
    with_outcome_columns,
)
from eventknit.spec import CorrelationSpec

MAX_TIME_US = 2**63 - 1


def aggregate_time_slices(
    events: DataFrame, by: Sequence[str], max_span_us: Column | int, *aggregates: Column
) -> DataFrame:
    """Aggregate each group into time slices whose events are at most `max_span_us` apart.

    A slice spans `from_us` to `to_us`. `quiet_us` is the gap until the next slice, or
    `MAX_TIME_US` for a group's last slice.
    """
    slices = events.groupBy(
        *by, floor_to_multiple(F.col("at_us"), max_span_us + 1).alias("slice_no")
    ).agg(F.min("at_us").alias("from_us"), F.max("at_us").alias("to_us"), *aggregates)
    next_us = F.lead("from_us").over(Window.partitionBy(*by).orderBy("slice_no"))
    return slices.withColumn(
        "quiet_us", F.coalesce(next_us - F.col("to_us"), F.lit(MAX_TIME_US))
    )


def compute_transaction_progress(
    events: DataFrame,
    by: Sequence[str],
    n_types: int,
    ttl_us: Column | int,
    sort_key: Column,
) -> DataFrame:
    """Compute each transaction's progress from events with `at_us` and `type_bit` columns.

    Returns bitmasks of the accepted types (`seen`) and all observed types (`seen_ever`), the first
    event time, and `firsts`: the minimum `sort_key` per type, or null if the type was not
    accepted. `alive_until` is the start of the first inactivity gap longer than the timeout.
    """
    first_time_cols = [f"first_us_{index}" for index in range(n_types)]
    first_key_cols = [f"first_{index}" for index in range(n_types)]
    type_bit = F.col("type_bit")
    at_us = F.col("at_us")
    type_aggs = []
    for index in range(n_types):
        is_type = type_bit == 1 << index
        type_aggs.append(F.min(F.when(is_type, at_us)).alias(first_time_cols[index]))
        type_aggs.append(F.min(F.when(is_type, sort_key)).alias(first_key_cols[index]))

    transactions = (
        aggregate_time_slices(events, by, ttl_us, *type_aggs)
        .groupBy(*by)
        .agg(
            F.min("from_us").alias("first_us"),
            F.min(F.when(F.col("quiet_us") > ttl_us, F.col("to_us"))).alias(
                "alive_until"
            ),
            *(F.min(name).alias(name) for name in first_time_cols + first_key_cols),
        )
    )
    alive_until = F.col("alive_until")
    accepted_flags = [F.col(name) <= alive_until for name in first_time_cols]
    return transactions.select(
        *by,
        "first_us",
        "alive_until",
        F.array_max(F.array(*first_time_cols)).alias("last_new_type_us"),
        build_type_mask(accepted_flags).alias("seen"),
        build_type_mask(F.isnotnull(name) for name in first_time_cols).alias(
            "seen_ever"
        ),
        F.array(
            *(
                F.when(is_accepted, F.col(name))
                for is_accepted, name in zip(accepted_flags, first_key_cols)
            )
        ).alias("firsts"),
    )


def with_status(
    progress: DataFrame,
    as_of: datetime,
    expected_mask: Column | int,
    ttl_us: Column | int,
) -> DataFrame:
    """Add `last_us` (last accepted event time) and `status` to `compute_transaction_progress` rows."""
    last_us = F.when(
        F.col("seen") == expected_mask, F.col("last_new_type_us")
    ).otherwise(F.col("alive_until"))
    return (
        progress.withColumn("last_us", last_us)
        .withColumn("status", status_at(as_of, expected_mask, ttl_us))
        .drop("alive_until", "last_new_type_us")
    )


def outcomes(
    df: DataFrame, spec: CorrelationSpec, as_of: datetime | None = None
) -> DataFrame:
    """Return one row per transaction with its outcome at `as_of`, without reading payloads.

    `as_of` defaults to the latest timestamp in `df`; later events are ignored. The result has the
    key, `status`, `n_types`, `missing_types`, `first_ts`, `last_ts` and `closed_at`. `steps` lists
    the first event of each accepted type in order, with its position and type.
    """
    events = get_valid_events(df, spec, until=as_of)
    sort_key = position(spec, ["type_bit", spec.type])
    progress = compute_transaction_progress(
        events, [spec.key], len(spec.types), spec.ttl_us, sort_key
    )
    transactions = with_status(
        progress, as_of or get_max_timestamp(df, spec.time), spec.all_types, spec.ttl_us
    )
    with_steps = transactions.withColumn(
        "steps", F.sort_array(F.array_compact("firsts"))
    )
    return with_outcome_columns(with_steps, spec, df.schema[spec.time].dataType)
