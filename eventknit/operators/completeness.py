"""Summarize the event types logged for each key, without applying timeouts or closing rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventknit.functions.type_sets import format_missing_types, format_types
from eventknit.operators.correlate import latest_slots
from eventknit.operators.events import get_valid_events
from eventknit.spec import CorrelationSpec


def latest_per_type(
    df: DataFrame, spec: CorrelationSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Return each type's latest payload, `last_ts` and the types seen, per key and `by` columns.

    This is a single aggregation, so hot keys are partially aggregated before the shuffle. Slot
    columns that the caller does not select are pruned.
    """
    seen = F.col("seen")
    return (
        get_valid_events(df, spec)
        .groupBy(spec.key, *by)
        .agg(
            *latest_slots(spec, F.lit(True)),
            F.bit_or("type_bit").alias("seen"),
            F.max(spec.time).alias("last_ts"),
        )
        .withColumns(
            {
                "n_types": F.bit_count(seen),
                "has_all_types": seen == spec.all_types,
                "seen_types": format_types(seen, spec.types),
                "missing_types": format_missing_types(seen, spec.types),
            }
        )
    )
