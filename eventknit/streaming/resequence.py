"""Restore event-time order in an out-of-order stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventknit.functions.times import duration_to_micros
from eventknit.session import stream_bucket_count
from eventknit.spec import CorrelationSpec
from eventknit.streaming.clock import is_future_dated
from eventknit.streaming.options import DEFAULT_OPTIONS, StreamOptions

# Rows are buffered and emitted one window at a time, which adds up to 10% to their latency.
WINDOWS_PER_WAIT = 10


def exceeds_max_delay(
    spec: CorrelationSpec, arrival_col: str, max_delay: timedelta
) -> Column:
    """Return whether a row arrived more than `max_delay` after its event time."""
    return F.unix_micros(arrival_col) - F.unix_micros(spec.time) > duration_to_micros(
        max_delay
    )


def resequence(
    df: DataFrame,
    spec: CorrelationSpec,
    arrival_col: str,
    max_delay: timedelta,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Buffer each row within `max_delay` until no earlier row can arrive, then emit it once.

    `df` must be ordered by `arrival_col`, within the grace period in `options`. Each output
    micro-batch then falls entirely after the previous one in event time. Buffered rows are hashed
    into buckets by key and sort columns, which spreads a hot key across the whole state store.

    The watermark is based on arrival time. Otherwise, a single service whose clock runs ahead
    would make events from all other services appear late.
    """
    delay_ms = (max_delay + options.grace) // timedelta(milliseconds=1) + 1
    window_ms = max(delay_ms // WINDOWS_PER_WAIT, 1)
    n_buckets = stream_bucket_count(df.sparkSession)
    is_valid = ~exceeds_max_delay(spec, arrival_col, max_delay) & ~is_future_dated(
        df, arrival_col, options
    )
    watermarked_df = (
        df.filter(is_valid)
        .select(
            F.struct("*").alias("row"),
            F.pmod(F.xxhash64(spec.key, *spec.order), F.lit(n_buckets)).alias("lane"),
            F.col(arrival_col).alias("clock"),
        )
        .withWatermark("clock", f"{delay_ms} milliseconds")
    )
    event_time = F.col("row")[spec.time].alias(
        "due", metadata=watermarked_df.schema["clock"].metadata
    )
    return (
        watermarked_df.select("row", "lane", event_time)
        .groupBy(F.window("due", f"{window_ms} milliseconds"), "lane")
        .agg(F.collect_set("row").alias("rows"))
        .select(F.inline("rows"))
    )
