"""Correlate the events that different services log for the same transaction, on Apache Spark."""

from eventknit.operators.completeness import latest_per_type
from eventknit.operators.correlate import correlate, find_late_events
from eventknit.operators.enrich import enrich, enrich_as_of
from eventknit.operators.events import slot_map
from eventknit.operators.outcomes import outcomes
from eventknit.spec import CorrelationSpec
from eventknit.streaming.state import read_state

__all__ = [
    "CorrelationSpec",
    "correlate",
    "enrich",
    "enrich_as_of",
    "find_late_events",
    "latest_per_type",
    "outcomes",
    "read_state",
    "slot_map",
]
