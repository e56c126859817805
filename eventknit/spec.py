"""Correlation settings: input columns, expected event types and timeout."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from eventknit.functions.times import duration_to_micros

# Names and defaults that the producers and consumers of the topics rely on.
EVENT_TYPES = ("TypeA", "TypeB", "TypeC", "TypeD", "TypeE")
TOPIC_PREFIX = "Events-"
COMPLETED_TOPIC = "Events_Aggregated"
EXPIRED_TOPIC = "Events_Expired"
SLOT_SUFFIX = "_value"
TIMEOUT_MINUTES = 2

EVENT_TOPICS = tuple(TOPIC_PREFIX + name for name in EVENT_TYPES)
RESULT_TOPICS = (COMPLETED_TOPIC, EXPIRED_TOPIC)

COMPLETE = "complete"
EXPIRED = "expired"
PENDING = "pending"

# A set of event types is stored as a bitmask in a single BIGINT.
MAX_TYPES = 63


@dataclass(frozen=True)
class CorrelationSpec:
    """Rules for correlating events into transactions.

    Events with the same `key` belong to one transaction and are ordered by `time`, then
    `tie_break`. Rows that match on all of these columns are duplicates. A transaction completes
    as soon as it has received all `types`, and expires after being inactive for longer than
    `ttl`. In both cases it is closed permanently, and any subsequent events are late.

    A transaction has one slot per type, which holds the last accepted `payload` of that type.
    Without a payload column, only outcomes are tracked. Use a struct column for a composite key.
    """

    types: tuple[str, ...] = EVENT_TYPES
    ttl: timedelta = timedelta(minutes=TIMEOUT_MINUTES)
    key: str = "transaction_id"
    type: str = "event_type"
    payload: str | None = "payload"
    time: str = "arrived_at"
    tie_break: tuple[str, ...] = ("log_id",)
    topic_prefix: str = TOPIC_PREFIX

    def __post_init__(self) -> None:
        if not 0 < len(self.types) <= MAX_TYPES:
            raise ValueError(f"expected 1 to {MAX_TYPES} types, got {len(self.types)}")
        if len(set(self.slots)) < len(self.types):
            raise ValueError(f"types must have distinct slot names, got {self.slots}")
        if self.ttl < timedelta(0):
            raise ValueError(f"the timeout must not be negative, got {self.ttl}")
        if not self.tie_break:
            raise ValueError(
                "a tie-break column is needed to tell copies from simultaneous events"
            )

    @classmethod
    def for_topics(
        cls,
        topics: Sequence[str] = EVENT_TOPICS,
        timeout_minutes: float = TIMEOUT_MINUTES,
    ) -> CorrelationSpec:
        """Build a spec for broker messages, with one event type per topic."""
        prefix = (
            TOPIC_PREFIX
            if all(topic.startswith(TOPIC_PREFIX) for topic in topics)
            else ""
        )
        return cls(
            types=tuple(topic.removeprefix(prefix) for topic in topics),
            ttl=timedelta(minutes=timeout_minutes),
            time="broker_ts",
            tie_break=("topic", "partition_no", "msg_offset"),
            topic_prefix=prefix,
        )

    @property
    def order(self) -> tuple[str, ...]:
        """The columns used to sort events."""
        return (self.time, *self.tie_break)

    @property
    def columns(self) -> tuple[str, ...]:
        """All input columns required for correlation."""
        names = dict.fromkeys((self.key, self.type, self.payload, *self.order))
        return tuple(name for name in names if name is not None)

    @property
    def ttl_us(self) -> int:
        return duration_to_micros(self.ttl)

    @property
    def all_types(self) -> int:
        """The bitmask of all expected event types."""
        return (1 << len(self.types)) - 1

    @property
    def topics(self) -> tuple[str, ...]:
        return tuple(self.topic_prefix + name for name in self.types)

    @property
    def slot_fields(self) -> tuple[str, ...]:
        """Slot names in result messages, such as `events-typea_value`."""
        return tuple(slot_field(topic) for topic in self.topics)

    @property
    def slots(self) -> tuple[str, ...]:
        """Slot column names in tables, such as `events_typea_value`."""
        return tuple(re.sub(r"\W", "_", field) for field in self.slot_fields)

    @property
    def slots_ddl(self) -> str:
        """The DDL schema fragment for the slot columns, assuming string payloads."""
        return ", ".join(f"`{slot}` STRING" for slot in self.slots)


def slot_field(topic: str) -> str:
    """Return the name of the result message field that holds the payload from `topic`."""
    return topic.lower() + SLOT_SUFFIX


SERVICE_LOGS = CorrelationSpec()
TOPIC_MESSAGES = CorrelationSpec.for_topics()
