"""Batch correlation: label each transaction's accepted events and aggregate them into a record.

Regular keys are shuffled once and processed with window functions. Hot keys are never shuffled
to a single partition: their outcome is computed by aggregation and broadcast back to their events.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.functions.times import from_micros, get_max_timestamp
from eventknit.operators.events import (
    close_time_micros,
    event_order,
    late_reason,
    position,
    status_at,
    get_valid_events,
    with_outcome_columns,
)
from eventknit.operators.outcomes import compute_transaction_progress, with_status
from eventknit.operators.sequences import WindowMeasure, with_running_measures
from eventknit.operators.skew import KeySplit, split_hot_keys
from eventknit.operators.slicing import TimeSlicing
from eventknit.spec import CorrelationSpec

LABEL_COLUMNS = ("accepted", "status", "seen", "last_us")


def correlate(
    df: DataFrame,
    spec: CorrelationSpec,
    as_of: datetime | None = None,
    count_events: bool = False,
) -> DataFrame:
    """Return one combined record per transaction, reflecting its state at `as_of`.

    `as_of` defaults to the latest time in `df`; later events are ignored. A record has the key,
    `status`, one column per slot, `n_types`, `missing_types`, `first_ts`, `last_ts` and
    `closed_at`. `count_events` adds `n_accepted` and `n_late`.
    """
    cutoff_time = as_of or get_max_timestamp(df, spec.time)
    events = get_valid_events(df.select(*spec.columns), spec, until=as_of)
    unused_cols = {spec.type, spec.time} - {spec.payload, *spec.tie_break}
    events = _add_labels(events.drop(*unused_cols), spec, cutoff_time)
    accepted = F.col("accepted")
    aggregates = [
        *latest_slots(spec, accepted),
        F.bit_or(F.when(accepted, F.col("type_bit"))).alias("seen"),
        F.min("at_us").alias("first_us"),
        F.max(F.when(accepted, F.col("at_us"))).alias("last_us"),
    ]
    if count_events:
        events = _deduplicate_events(events, spec)
        aggregates.append(F.count_if(accepted).alias("n_accepted"))
        aggregates.append(F.count_if(~accepted).alias("n_late"))
    else:
        events = events.filter(accepted)
    records = events.map(lambda part: part.groupBy(spec.key).agg(*aggregates)).union()
    records_with_status = records.withColumn(
        "status", status_at(cutoff_time, spec.all_types, spec.ttl_us)
    )
    return with_outcome_columns(
        records_with_status, spec, df.schema[spec.time].dataType
    )


def label_events(
    df: DataFrame, spec: CorrelationSpec, as_of: datetime | None = None
) -> KeySplit:
    """Return deduplicated events with an `accepted` flag and their transaction's state at `as_of`.

    The state consists of `status`, `seen` (the bitmask of accepted types) and `last_us`.
    """
    events = get_valid_events(df, spec, until=as_of)
    return _deduplicate_events(
        _add_labels(events, spec, as_of or get_max_timestamp(df, spec.time)), spec
    )


def find_late_events(df: DataFrame, spec: CorrelationSpec) -> DataFrame:
    """Return events that arrived after their transaction closed, with `reason` and `late_us`."""
    closed_us = close_time_micros(spec.ttl_us)
    return (
        label_events(df, spec)
        .filter(~F.col("accepted"))
        .union()
        .select(
            *df.columns,
            late_reason().alias("reason"),
            from_micros(closed_us, df.schema[spec.time].dataType).alias("closed_at"),
            (F.col("at_us") - closed_us).alias("late_us"),
        )
    )


def label_events_with_measures(
    df: DataFrame,
    spec: CorrelationSpec,
    with_late: bool,
    scratch: str | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add per-transaction running measures to the output of `label_events`.

    Late events are included only if `with_late` is set. Hot keys are sorted per time slice, which
    reads their labelled events twice. Pass a `scratch` folder to avoid recomputing them.
    """
    partition_cols = [spec.key]
    order_cols = event_order(spec)

    def add_measures_by_slice(hot_events: DataFrame) -> DataFrame:
        hot_events = storage.materialize(hot_events, scratch) if scratch else hot_events
        slicing = TimeSlicing().fitted_to(
            hot_events if scratch else get_valid_events(df, spec), order_cols
        )
        return with_running_measures(
            hot_events,
            partition_cols,
            order_cols,
            slicing.number(hot_events, order_cols),
            **measures,
        )

    events = label_events(df, spec)
    if not with_late:
        events = events.filter("accepted")
    return events.map(
        lambda part: with_running_measures(
            part, partition_cols, order_cols, None, **measures
        ),
        add_measures_by_slice,
    ).union()


def latest_slots(spec: CorrelationSpec, condition: Column) -> list[Column]:
    """Build aggregates for each type's latest payload, even if null, where `condition` is true."""
    if spec.payload is None:
        return []
    event_position = F.when(condition, position(spec))
    type_bit = F.col("type_bit")
    return [
        F.max_by(spec.payload, F.when(type_bit == 1 << index, event_position)).alias(
            slot
        )
        for index, slot in enumerate(spec.slots)
    ]


def _add_labels(events: DataFrame, spec: CorrelationSpec, as_of: datetime) -> KeySplit:
    if conflicts := set(LABEL_COLUMNS) & set(events.columns):
        raise ValueError(
            f"rename the columns {sorted(conflicts)}, which the labels would overwrite"
        )
    labelled = split_hot_keys(events, spec.key).map(
        lambda regular_events: _label_with_windows(regular_events, spec, as_of),
        lambda hot_events: _label_by_outcome(hot_events, spec, as_of),
    )
    return labelled.map(lambda part: part.select(*events.columns, *LABEL_COLUMNS))


def _label_with_windows(
    events: DataFrame, spec: CorrelationSpec, as_of: datetime
) -> DataFrame:
    """Deduplicate and label each transaction's events using windows that share a single sort."""
    ordered_window = Window.partitionBy(spec.key).orderBy(*event_order(spec))
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    key_window = Window.partitionBy(spec.key)
    accepted = F.col("accepted")
    matches_previous = (
        F.lag(name).over(ordered_window).eqNullSafe(F.col(name))
        for name in event_order(spec)
    )
    within_ttl = (
        F.coalesce(F.max("gap_us").over(running_window), F.lit(0)) <= spec.ttl_us
    )
    return (
        events.withColumns(
            {
                "is_copy": reduce(and_, matches_previous),
                "gap_us": F.col("at_us") - F.lag("at_us").over(ordered_window),
                "had_all_types": F.bit_or("type_bit")
                .over(preceding_window)
                .eqNullSafe(spec.all_types),
            }
        )
        .filter(~F.col("is_copy"))
        .withColumn("accepted", within_ttl & ~F.col("had_all_types"))
        .withColumns(
            {
                "seen": F.bit_or(F.when(accepted, F.col("type_bit"))).over(key_window),
                "last_us": F.max(F.when(accepted, F.col("at_us"))).over(key_window),
            }
        )
        .withColumn("status", status_at(as_of, spec.all_types, spec.ttl_us))
    )


def _label_by_outcome(
    hot_events: DataFrame, spec: CorrelationSpec, as_of: datetime
) -> DataFrame:
    """Label hot-key events by comparing each with its transaction's acceptance cutoff."""
    event_position = position(spec)
    progress = compute_transaction_progress(
        hot_events, [spec.key], len(spec.types), spec.ttl_us, event_position
    )
    completion_position = F.when(F.col("seen") == spec.all_types, F.array_max("firsts"))
    hot_key_outcomes = with_status(progress, as_of, spec.all_types, spec.ttl_us).select(
        spec.key, "status", "seen", "last_us", completion_position.alias("completing")
    )
    accepted = F.coalesce(
        event_position <= F.col("completing"), F.col("at_us") <= F.col("last_us")
    )
    return hot_events.join(F.broadcast(hot_key_outcomes), spec.key).withColumn(
        "accepted", accepted
    )


def _deduplicate_events(events: KeySplit, spec: CorrelationSpec) -> KeySplit:
    # Include the labels in the deduplication key so filters on them are pushed below the shuffle.
    dedup_cols = [spec.key, *event_order(spec), "accepted", "status"]
    return events.map(
        lambda regular_events: regular_events,
        lambda hot_events: hot_events.dropDuplicates(dedup_cols),
    )
