"""Lookup joins that enrich rows without dropping or duplicating them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventknit.operators.sequences import max_preceding, with_running_measures
from eventknit.operators.skew import fits_broadcast, skew_join
from eventknit.operators.slicing import TimeSlicing

# A broadcast as-of join scans versions linearly, so limit the row count as well as the byte size.
MAX_BROADCAST_VERSIONS = 2_000


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by `order_cols`, with partial aggregation before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    max_row = F.max_by(F.struct(*value_cols), F.struct(*order_cols))
    max_rows = rows.groupBy(*keys).agg(max_row.alias("_row")).select(*keys, "_row.*")
    return max_rows.select(*rows.columns)


def enrich(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join `lookup`, which must have at most one row per key. Unmatched rows get nulls.

    `rows` may be a stream. A small lookup is broadcast, and a large one uses a shuffle join.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, "left")
    return (
        rows.join(lookup, key, "left")
        if rows.isStreaming
        else skew_join(rows, lookup, key)
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi-join `rows` with the distinct `keys`, broadcasting small key sets to avoid a shuffle."""
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), key, "left_semi")
    return skew_join(rows, keys, key, "left_semi")


def enrich_as_of(
    rows: DataFrame,
    history: DataFrame,
    key: str,
    at: str,
    valid_from: str,
    version_col: str,
) -> DataFrame:
    """As-of join each row to the `history` row in effect for its key at time `at`.

    A `history` row takes effect at `valid_from`, with ties broken by the highest `version_col`.
    Rows that predate their key's first version get nulls.
    """
    versions = max_row_per_key(
        history.dropna(subset=key), [key, valid_from], [version_col]
    )
    history_cols = [
        valid_from,
        *(name for name in history.columns if name not in (key, valid_from)),
    ]
    versions = versions.select(key, F.struct(*history_cols).alias("_version"))
    can_broadcast = fits_broadcast(history, MAX_BROADCAST_VERSIONS)
    as_of_join = _as_of_join_broadcast if can_broadcast else _as_of_join_union
    return as_of_join(rows, versions, key, at, F.col("_version")[valid_from]).select(
        *rows.columns, "_version.*"
    )


def _as_of_join_broadcast(
    rows: DataFrame, versions: DataFrame, key: str, at: str, start: Column
) -> DataFrame:
    end = F.lead(start).over(Window.partitionBy(key).orderBy(start))
    intervals = versions.select(F.col(key).alias("_key"), "_version", end.alias("_end"))
    in_range = (start <= F.col(at)) & (
        F.col("_end").isNull() | (F.col(at) < F.col("_end"))
    )
    return rows.join(
        F.broadcast(intervals), (F.col(key) == F.col("_key")) & in_range, "left"
    )


def _as_of_join_union(
    rows: DataFrame, versions: DataFrame, key: str, at: str, start: Column
) -> DataFrame:
    # Versions have a null `_row_hash`, so they sort before input rows with the same timestamp.
    input_rows = rows.withColumns(
        {"_us": F.unix_micros(at), "_row_hash": F.xxhash64(*rows.columns)}
    )
    version_rows = versions.withColumn("_us", F.unix_micros(start))
    timeline = input_rows.unionByName(version_rows, allowMissingColumns=True)
    order_cols = ["_us", "_row_hash"]
    slice_id = (
        TimeSlicing().fitted_to(input_rows, order_cols).number(timeline, order_cols)
    )
    return (
        with_running_measures(
            timeline, [key], order_cols, slice_id, _in_force=max_preceding("_version")
        )
        .filter(F.isnotnull("_row_hash"))
        .withColumn("_version", F.col("_in_force"))
    )
