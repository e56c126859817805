"""Brute-force reference model of the correlation rules, and hand-computed test cases."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from eventknit.spec import EVENT_TYPES, SERVICE_LOGS
from tests.support.tables import Log, at, log

TTL = timedelta(minutes=2)


@dataclass
class Transaction:
    key: str
    accepted: list[Log] = field(default_factory=list)
    late: list[Log] = field(default_factory=list)
    slots: dict[str, str | None] = field(default_factory=dict)

    @property
    def last_ts(self) -> datetime:
        return self.accepted[-1].arrived_at

    def status(self, now: datetime) -> str:
        if len(self.slots) == len(EVENT_TYPES):
            return "complete"
        return "expired" if now - self.last_ts > TTL else "pending"

    def closed_at(self, now: datetime) -> datetime | None:
        return {"complete": self.last_ts, "expired": self.last_ts + TTL}.get(
            self.status(now)
        )

    def summary(self, now: datetime) -> tuple:
        return (
            self.status(now),
            self.closed_at(now),
            [self.slots.get(t) for t in EVENT_TYPES],
        )


def run_reference_model(
    logs: Iterable[Log], retention: timedelta = timedelta.max
) -> list[Transaction]:
    """Deduplicate valid events and correlate them into transactions in arrival order."""
    events = {
        e for e in logs if e.transaction_id is not None and e.event_type in EVENT_TYPES
    }
    state: dict[str, Transaction] = {}
    transactions = []
    for event in sorted(events, key=lambda e: (e.arrived_at, e.log_id)):
        key, now = event.transaction_id, event.arrived_at
        closed_at = state[key].closed_at(now) if key in state else None
        if closed_at and now - closed_at <= retention:
            state[key].late.append(event)
            continue
        if closed_at or key not in state:
            state[key] = Transaction(key)
            transactions.append(state[key])
        state[key].accepted.append(event)
        state[key].slots[event.event_type] = event.payload
    return transactions


def summary(record: dict) -> tuple:
    """Convert a correlated record to the tuple format of `Transaction.summary`."""
    return (
        record["status"],
        record["closed_at"],
        [record[slot] for slot in SERVICE_LOGS.slots],
    )


CASES_AS_OF = at(1000)

# Each case is (events, status at second 1000, close time in seconds, slots A to E, late count).
# `B@5` is a type B event at second 5 with payload `b5`; `B@5=x` sets the payload. `-` means null.
CASES = {
    "in order": ("A@0 B@5 C@10 D@15 E@20", "complete", 20, "a0 b5 c10 d15 e20", 0),
    "shuffled": ("D@0 A@5 E@10 C@15 B@20", "complete", 20, "a5 b20 c15 d0 e10", 0),
    "one type lost": ("A@0 B@5 D@10 E@15", "expired", 135, "a0 b5 - d10 e15", 0),
    "single event": ("C@0", "expired", 120, "- - c0 - -", 0),
    "slow but alive": (
        "A@0 B@100 C@200 D@300 E@400",
        "complete",
        400,
        "a0 b100 c200 d300 e400",
        0,
    ),
    "gap of the timeout": (
        "A@0 B@1 C@2 D@3 E@123",
        "complete",
        123,
        "a0 b1 c2 d3 e123",
        0,
    ),
    "a microsecond more": (
        "A@0 B@1 C@2 D@3 E@123.000001",
        "expired",
        123,
        "a0 b1 c2 d3 -",
        1,
    ),
    "repeat overwrites": (
        "A@0 A@5 B@10 C@15 D@20 E@25",
        "complete",
        25,
        "a5 b10 c15 d20 e25",
        0,
    ),
    "repeats are one type": ("A@0 A@1 A@2 A@3 A@4", "expired", 124, "a4 - - - -", 0),
    "repeat resets timer": ("A@0 A@100 B@200", "expired", 320, "a100 b200 - - -", 0),
    "repeat after closing": (
        "A@0 B@1 C@2 D@3 E@4 A@10",
        "complete",
        4,
        "a0 b1 c2 d3 e4",
        1,
    ),
    "second set": (
        "A@0 B@1 C@2 D@3 E@4 A@5 B@6 C@7 D@8 E@9",
        "complete",
        4,
        "a0 b1 c2 d3 e4",
        5,
    ),
    "set after expiry": (
        "A@0 A@500 B@501 C@502 D@503 E@504",
        "expired",
        120,
        "a0 - - - -",
        5,
    ),
    "null is seen and wins": (
        "A@0 A@1=- B@1 C@2 D@3 E@4",
        "complete",
        4,
        "- b1 c2 d3 e4",
        0,
    ),
    "tied times": (
        "A@0=x A@0=y B@0 C@0 D@0 E@0 A@0=z",
        "complete",
        0,
        "y b0 c0 d0 e0",
        1,
    ),
    "other types are ignored": ("A@0 Z@100 B@200", "expired", 120, "a0 - - - -", 1),
    "still open": ("A@900 B@950", "pending", None, "a900 b950 - - -", 0),
    "idle for the timeout": ("A@880", "pending", None, "a880 - - - -", 0),
    "idle a microsecond more": (
        "A@879.999999=a",
        "expired",
        999.999999,
        "a - - - -",
        0,
    ),
}


def case_logs() -> list[Log]:
    """Return all case events, keyed by case name, plus a null-key row at `CASES_AS_OF`."""
    logs = [log(0, None, "A", 1000)]
    for name, (events, *_) in CASES.items():
        for event in events.split():
            seconds, _, payload = event[2:].partition("=")
            payload = None if payload == "-" else payload or event[0].lower() + seconds
            logs.append(log(len(logs), name, event[0], float(seconds), payload))
    return logs


def case_summaries(*statuses: str) -> dict[str, tuple]:
    return {
        name: (
            status,
            None if close_seconds is None else at(close_seconds),
            [None if slot == "-" else slot for slot in slots.split()],
        )
        for name, (_, status, close_seconds, slots, _) in CASES.items()
        if status in statuses
    }
