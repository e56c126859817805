"""Time arithmetic in microseconds since the Unix epoch, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ISO_UTC_PATTERN = r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|\+00:00)?\z"


def duration_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return duration_to_micros((dt if dt.tzinfo else dt.replace(tzinfo=UTC)) - EPOCH)


def to_micros(column: str, timestamp_type: DataType) -> Column:
    if isinstance(timestamp_type, TimestampNTZType):
        seconds = (F.col(column) - F.expr(_EPOCH_NTZ)).cast("decimal(18,6)")
        return (seconds * SECOND).cast("long")
    return F.unix_micros(column)


def from_micros(micros: Column, timestamp_type: DataType) -> Column:
    if isinstance(timestamp_type, TimestampNTZType):
        return F.expr(_EPOCH_NTZ) + micros * F.expr("INTERVAL '0.000001' SECOND")
    return F.timestamp_micros(micros)


def floor_to_multiple(value: Column, step: Column | int) -> Column:
    """Round `value` down to the nearest multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def period_start(timestamp: Column | str, period_us: int) -> Column:
    """Truncate `timestamp` to the start of its UTC minute, hour or other fixed period."""
    return F.timestamp_micros(floor_to_multiple(F.unix_micros(timestamp), period_us))


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        (floor_to_multiple(F.unix_micros(timestamp), DAY) / DAY).cast("int")
    )


def format_iso(timestamp: Column | str) -> Column:
    """UTC text like `2025-01-31T08:05:09.120000`, without the fraction when that is zero."""
    # Unlike `date_format`, the JSON writer accepts an explicit time zone.
    options = {"timestampFormat": ISO_PATTERN, "timeZone": "UTC"}
    text = F.when(F.isnotnull(timestamp), F.to_json(F.array(timestamp), options))
    return F.replace(F.btrim(text, F.lit('["]')), F.lit(".000000"))


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp in UTC, returning null for any other input."""
    return F.concat(F.regexp_extract(text, _ISO_UTC_PATTERN, 1), F.lit("Z")).try_cast(
        "timestamp"
    )


def get_max_timestamp(df: DataFrame, column: str) -> datetime:
    """Return the maximum of a timestamp column in UTC, or the Unix epoch if `df` is empty."""
    max_us = df.agg(F.max(to_micros(column, df.schema[column].dataType))).collect()[0][
        0
    ]
    return EPOCH + timedelta(microseconds=max_us or 0)


def start_of_day(dt: datetime) -> datetime:
    return dt.replace(hour=0, minute=0, second=0, microsecond=0)
