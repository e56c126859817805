"""Event validation, ordering and outcome helpers shared by all correlation operators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from eventknit.functions.times import epoch_micros, from_micros, to_micros
from eventknit.functions.type_sets import (
    has_type,
    format_missing_types,
    singleton_type_mask,
    type_index,
)
from eventknit.spec import COMPLETE, EXPIRED, PENDING, CorrelationSpec


def is_valid_event(spec: CorrelationSpec) -> Column:
    """Return whether a row has a key, a timestamp and an expected type."""
    has_key_and_time = F.col(spec.key).isNotNull() & F.col(spec.time).isNotNull()
    return has_key_and_time & F.col(spec.type).isin(*spec.types)


def get_valid_events(
    df: DataFrame, spec: CorrelationSpec, until: datetime | None = None
) -> DataFrame:
    """Return valid events, with their time as `at_us` and their type as `type_bit`."""
    time_type = df.schema[spec.time].dataType
    if until is not None:
        df = df.filter(
            F.col(spec.time) <= from_micros(F.lit(epoch_micros(until)), time_type)
        )
    return df.filter(is_valid_event(spec)).withColumns(
        {
            "at_us": to_micros(spec.time, time_type),
            "type_bit": singleton_type_mask(type_index(F.col(spec.type), spec.types)),
        }
    )


def get_rejected_rows(df: DataFrame, spec: CorrelationSpec) -> DataFrame:
    """Return the rows that cannot be correlated, with a rejection `reason`."""
    reason = (
        F.when(F.col(spec.key).isNull(), "no_transaction")
        .when(F.col(spec.time).isNull(), "no_time")
        .otherwise("unexpected_type")
    )
    return df.filter(~is_valid_event(spec).eqNullSafe(True)).withColumn(
        "reason", reason
    )


def event_order(spec: CorrelationSpec) -> list[str]:
    """Return the columns of `get_valid_events` used to sort a transaction's events."""
    return ["at_us", *spec.tie_break]


def position(spec: CorrelationSpec, extra_cols: Sequence[str] = ()) -> Column:
    """Return an event's sort key within its transaction as a struct, with `extra_cols` appended."""
    return F.struct(*dict.fromkeys([*event_order(spec), *extra_cols]))


def status_at(
    as_of: datetime, expected_mask: Column | int, ttl_us: Column | int
) -> Column:
    """Derive a transaction's status at `as_of` from its `seen` bitmask and `last_us`."""
    return (
        F.when(F.col("seen") == expected_mask, COMPLETE)
        .when(F.col("last_us") + ttl_us < epoch_micros(as_of), EXPIRED)
        .otherwise(PENDING)
    )


def close_time_micros(ttl_us: Column | int) -> Column:
    """Derive a transaction's close time from `status` and `last_us`, or null if it is pending."""
    status = F.col("status")
    last_us = F.col("last_us")
    return F.when(status == COMPLETE, last_us).when(status == EXPIRED, last_us + ttl_us)


def with_outcome_columns(
    transactions: DataFrame, spec: CorrelationSpec, time_type: DataType
) -> DataFrame:
    """Add human-readable columns derived from `status`, `seen`, `first_us` and `last_us`."""
    return transactions.withColumns(
        {
            "n_types": F.bit_count("seen"),
            "missing_types": format_missing_types("seen", spec.types),
            "first_ts": from_micros(F.col("first_us"), time_type),
            "last_ts": from_micros(F.col("last_us"), time_type),
            "closed_at": from_micros(close_time_micros(spec.ttl_us), time_type),
        }
    )


def slot_map(spec: CorrelationSpec) -> Column:
    """Return a record's slots as a map from type to payload, omitting unseen types."""
    entries = (
        F.when(
            has_type("seen", index), F.struct(F.lit(name), F.col(slot).alias("payload"))
        )
        for index, (name, slot) in enumerate(zip(spec.types, spec.slots))
    )
    return F.map_from_entries(F.array_compact(F.array(*entries)))


def is_closed() -> Column:
    return F.col("status") != PENDING


def has_status(status: str) -> Column:
    return F.col("status") == status


def count_status(status: str) -> Column:
    """Count the rows with the given status, aliased as `n_<status>`."""
    return F.count_if(has_status(status)).alias(f"n_{status}")


def expired_share() -> Column:
    """Return the fraction of closed transactions that expired, using `count_status` columns."""
    return (F.col("n_expired") / (F.col("n_complete") + F.col("n_expired"))).alias(
        "expired_share"
    )


def late_reason() -> Column:
    """Return the reason an event is late, based on its transaction's `status`."""
    return F.when(has_status(COMPLETE), "after_complete").otherwise("after_expiry")
