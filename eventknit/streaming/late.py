"""Detect streaming events that arrive after their transaction has closed.

Nearly all events for a hot key are late, so they must bypass its state. Instead, they are joined
with one marker per closed key in the micro-batch. A streaming aggregation stores the markers and
re-emits a key's marker whenever the state function outputs that key.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventknit.operators.events import late_reason, position, get_valid_events
from eventknit.operators.skew import skew_join
from eventknit.spec import CorrelationSpec
from eventknit.streaming.correlate import track
from eventknit.streaming.ledger import CLOSED
from eventknit.streaming.options import DEFAULT_OPTIONS, StreamOptions


def stream_events_and_markers(
    df: DataFrame,
    spec: CorrelationSpec,
    checkpoint: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build the input stream for `find_late_events`, with an `event` or a `marker` in each row.

    The query must be started in update output mode.
    """
    if options.retention is not None:
        raise ValueError(
            "late events are only defined while closed transactions are remembered"
        )
    is_closed = F.col("kind") == CLOSED
    marker_cols = ("status", "seen", "position")
    markers_df = (
        track(df, replace(spec, payload=None), checkpoint, options, report_markers=True)
        .groupBy(spec.key)
        .agg(
            *(F.max(F.when(is_closed, F.col(name))).alias(name) for name in marker_cols)
        )
        .select(F.struct(spec.key, *marker_cols).alias("marker"))
    )
    events_df = get_valid_events(df, spec).select(F.struct("*").alias("event"))
    return markers_df.unionByName(events_df, allowMissingColumns=True)


def find_late_events(batch_df: DataFrame, spec: CorrelationSpec) -> DataFrame:
    """Return a micro-batch's late events, with a `reason` and whether their type `was_missing`."""
    events_df = batch_df.filter(F.isnotnull("event")).select("event.*")
    markers_df = batch_df.filter(F.isnotnull("marker")).select("marker.*")
    return (
        skew_join(events_df, markers_df, spec.key, "inner")
        .filter(position(spec) > F.col("position"))
        .select(
            *events_df.drop("at_us", "type_bit").columns,
            late_reason().alias("reason"),
            (F.col("seen").bitwiseAND(F.col("type_bit")) == 0).alias("was_missing"),
        )
    )
