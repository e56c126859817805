"""Incrementally update a status table with a daily batch job instead of a stream.

Each run correlates only that day's events and the transactions left open by the previous day. It
does not look up previously closed ids. Their events form a new record, and the existing closed
record takes precedence when the day is merged into the table.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.functions.times import epoch_micros
from eventknit.functions.type_sets import has_type
from eventknit.operators.correlate import correlate
from eventknit.operators.events import is_closed
from eventknit.sinks.tables import KeyedTable
from eventknit.spec import SERVICE_LOGS, CorrelationSpec


def merge_day(
    logs: DataFrame,
    day: date,
    path: str,
    as_of: datetime | None = None,
    spec: CorrelationSpec = SERVICE_LOGS,
) -> None:
    """Merge one UTC day of logs into the status table at `path`.

    Days must be loaded chronologically. Reloading the latest day recomputes it from the previous
    day, and reloading an older day is a no-op. `as_of` defaults to the end of the day. An earlier
    value results in a partial load, and the day must be fully loaded before the next one.
    """
    spark = logs.sparkSession
    table = _get_status_table(spark, path, spec)
    version = day.toordinal()
    loaded_versions = table.versions()
    latest_version = max(loaded_versions, default=version)
    if version < latest_version and version in loaded_versions:
        return
    if version < latest_version:
        raise ValueError(f"cannot load {day}: {path} already holds a later day")
    is_latest_complete = storage.glob(spark, f"{path}/_whole_days/{latest_version}")
    if version > latest_version and not is_latest_complete:
        raise ValueError(
            f"cannot load {day}: {date.fromordinal(latest_version)} is only loaded in part"
        )

    start = datetime.combine(day, time(), UTC)
    end = start + timedelta(days=1)
    is_full_day = as_of is None or epoch_micros(as_of) >= epoch_micros(end)
    if version == latest_version and is_latest_complete and not is_full_day:
        return
    daily_logs = logs.filter((F.col(spec.time) >= start) & (F.col(spec.time) < end))
    open_records = table.read(before=version).filter(~is_closed())
    events = daily_logs.unionByName(
        _records_to_events(open_records, spec), allowMissingColumns=True
    )
    previous_counts = open_records.select(
        spec.key,
        F.col("n_accepted").alias("n_earlier"),
        F.bit_count("seen").alias("n_carried"),
    )
    accepted_today = F.col("n_accepted") - F.zeroifnull("n_carried")
    changes = (
        correlate(events, spec, as_of or end, count_events=True)
        .join(previous_counts, spec.key, "left")
        .select(
            spec.key,
            "status",
            *spec.slots,
            "seen",
            "last_ts",
            (F.zeroifnull("n_earlier") + accepted_today).alias("n_accepted"),
            F.lit(day).alias("day"),
            (accepted_today + F.col("n_late")).alias("n_events"),
        )
    )
    table.redo(changes, version)
    if is_full_day:
        storage.make_folder(spark, f"{path}/_whole_days/{version}")


def read_status(
    spark: SparkSession, path: str, spec: CorrelationSpec = SERVICE_LOGS
) -> DataFrame:
    """Return one row per transaction, equivalent to a single batch run over all loaded days."""
    n_late = (F.col("n_events") - F.col("n_accepted")).alias("n_late")
    records = _get_status_table(spark, path, spec).read()
    return records.select(
        spec.key, "status", *spec.slots, "n_accepted", n_late, "last_ts"
    )


def _get_status_table(
    spark: SparkSession, path: str, spec: CorrelationSpec
) -> KeyedTable:
    def merge_records(daily_records: DataFrame) -> DataFrame:
        record = F.struct(*daily_records.drop(spec.key, "n_events").columns)
        first_closed = F.min_by(record, F.when(is_closed(), F.col("day")))
        current_record = F.coalesce(first_closed, F.max_by(record, "day"))
        return (
            daily_records.groupBy(spec.key)
            .agg(current_record.alias("record"), F.sum("n_events").alias("n_events"))
            .select(spec.key, "record.*", "n_events")
        )

    schema = (
        f"`{spec.key}` STRING, status STRING, {spec.slots_ddl}, seen BIGINT, last_ts TIMESTAMP, "
        "n_accepted BIGINT, day DATE, n_events BIGINT"
    )
    return KeyedTable(spark, path, schema, [spec.key], merge_records)


def _records_to_events(records: DataFrame, spec: CorrelationSpec) -> DataFrame:
    """Unpivot open records into events that reproduce them: one per filled slot, at `last_ts`."""
    slots = [
        F.struct(
            has_type("seen", index).alias("is_filled"),
            F.lit(event_type).alias(spec.type),
            F.col(slot).alias(spec.payload),
            F.lit(index).alias(spec.tie_break[-1]),
        )
        for index, (event_type, slot) in enumerate(zip(spec.types, spec.slots))
    ]
    return (
        records.select(
            spec.key, F.col("last_ts").alias(spec.time), F.inline(F.array(*slots))
        )
        .filter("is_filled")
        .drop("is_filled")
    )
