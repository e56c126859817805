"""Test reports on small synthetic datasets against hand-computed expected results."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
import pytest

from eventknit.functions.times import SECOND
from eventknit.jobs.monitors import (
    get_heavy_hitter_sketch_table,
    start_heavy_hitter_monitor,
)
from eventknit.plans.catalog import all_queries
from eventknit.streaming.heavy_hitters import find_heavy_hitters
from eventknit.streaming.runner import drain
from tests.support.tables import START, at, to_multiset, log, message, write_tables

QUERIES = all_queries()
A, B, C, D, E = (f"Type{letter}" for letter in "ABCDE")
HOUR, DAY, TOO_LATE = 3_600, 86_400, 180.000_001

# "ok" completes at second 10, "part" expires at 180, and "open" is pending when input ends at 400.
COMPLETE_LOGS = [
    log(1, "ok", "A", 0, "Took 12 ms\nmore"),
    log(2, "ok", "A", 1, "Took 7 ms"),
    log(3, "ok", "C", 3, '{"took_ms":5,"code":2,"detail":{"desk":"x"}}'),
    log(4, "ok", "B", 3, None),
    log(5, "ok", "D", 6, '{"took_ms":"9","code":7}'),
    log(6, "ok", "E", 10, "{cut"),
    log(7, "ok", "A", 130, None),
]
PARTIAL_LOGS = [
    log(8, "part", "A", 0, "Took 1 ms"),
    log(9, "part", "B", 60, None),
    log(10, "part", "C", TOO_LATE, None)._replace(event_ts=at(100)),
]
BODY = b'{"transaction":"t"}'
TABLES = {
    "service_logs": [
        *(row._replace(instance_id=1) for row in [*COMPLETE_LOGS, COMPLETE_LOGS[0]]),
        *(row._replace(instance_id=2) for row in PARTIAL_LOGS),
        log(11, "open", "B", 400)._replace(event_ts=at(401)),
        log(12, None, "A", 400),
    ],
    "service_instances": [(1, "orders", "host", "zone")],
    "deployments": [(1, 1, "v1", at(0)), (2, 2, "v1", at(0)), (3, 2, "v2", at(60))],
    "tenants": [(1, "One", "basic"), (2, "Two", "plus")],
    "txn_contexts": [
        (context_id, key, tenant, None, None, None, at(5))
        for context_id, (key, tenant) in enumerate(
            [("ok", 2), ("ok", 1), ("part", 1), ("ghost", 2)]
        )
    ],
    "topic_messages": [
        message(offset, "Events-TypeA", BODY, offset)._replace(msg_key=key)
        for offset, key in [
            (1, None),
            (2, b"t"),
            (2, b"t"),
            (3, b'"\\u0074"'),
            (6, b'"t"'),
            (7, b"T"),
        ]
    ],
    "result_messages": [
        message(1, "Events_Aggregated", BODY, 1),
        message(1, "Events_Expired", BODY, 2),
        *[message(2, "Events_Expired", b'{"transaction":"once"}')] * 2,
    ],
    "saved_states": [
        ("t", '{"completed":"true"}'),
        ("empty", None),
        *((key, json.dumps({"completed": True})) for key in ("once", "lost")),
    ],
}

EXPECTED = {
    "missing_type_patterns": [(f"{C},{D},{E}", 1, 1.0, 0, 1, 0)],
    "type_order_patterns": [
        (f"{A}>{C}>{B}>{D}>{E}", "complete", 1, 1 / 3, False),
        (f"{A}>{B}", "expired", 1, 1 / 3, True),
        (B, "pending", 1, 1 / 3, True),
    ],
    "type_handoff_delays": [
        (from_type, to_type, 1, int(to_type == E), seconds * 1e6, seconds * SECOND)
        for from_type, to_type, seconds in zip(
            (A, A, C, B, D, A), (A, C, B, D, E, B), (1, 2, 0, 3, 4, 60)
        )
    ],
    "timeout_what_if": [
        (1, 1, 1, 1, 2, 65.0),
        (2, 1, 1, 1, 2, 95.0),
        *((minutes, 1, 0, 2, 1, 10.0) for minutes in (5, 10, 30, 60)),
    ],
    "open_backlog_by_minute": [
        (at(0), 2, 1, 1, 1),
        (at(180), 0, 1, 0, 2),
        (at(360), 1, 0, 1, 2),
    ],
    "completion_odds_by_progress": [
        (A, 2, 1, 0.5, 10e6),
        (f"{A},{B}", 1, 0, 0.0, None),
        (f"{A},{C}", 1, 1, 1.0, 7e6),
        (f"{A},{B},{C}", 1, 1, 1.0, 7e6),
        (f"{A},{B},{C},{D}", 1, 1, 1.0, 4e6),
    ],
    "log_patterns_by_outcome": [(A, "Took # ms", 1, 1, 0.5)],
    "event_accounting": [
        (START.date(), A, 6, 1, 1, 3, 1, 0),
        (START.date(), B, 3, 0, 0, 3, 0, 0),
        (START.date(), C, 2, 0, 0, 1, 0, 1),
        *((START.date(), name, 1, 0, 0, 1, 0, 0) for name in (D, E)),
    ],
    "repeated_type_audit": [("ok", A, 3, 3, "Took 12 ms\nmore", None, at(0), at(130))],
    "reused_transaction_ids": [
        ("part", 1, at(0), at(60), 2, 2, False),
        ("part", 2, at(TOO_LATE), at(TOO_LATE), 1, 1, False),
    ],
    "hot_transactions": [
        (
            "ok",
            1,
            7,
            7 / 11,
            5,
            1,
            sum(len(row.payload or "") for row in COMPLETE_LOGS),
        ),
        ("part", 2, 3, 3 / 11, 3, 1, 9),
        ("open", 3, 1, 1 / 11, 1, 0, 0),
    ],
    "service_silences": [
        (A, at(1), at(130), 129 * SECOND, 5),
        (B, at(60), at(400), 340 * SECOND, 2),
        (C, at(3), at(TOO_LATE), 177 * SECOND + 1, 4),
    ],
    "expiries_during_silences": [
        (A, at(1), at(130), 0, 0),
        (B, at(60), at(400), 0, 0),
        (C, at(3), at(TOO_LATE), 1, 0),
    ],
    "delivery_lag_by_instance": [
        (1, "orders", 7, 0, 0, 0, 0, 0),
        (2, None, 3, 0, 0, 0, 0, 80 * SECOND + 1),
        (None, None, 2, 1, 0, 1, -SECOND, 0),
    ],
    "clock_choice_differences": [
        ("part", "expired", "expired", f"{C},{D},{E}", f"{D},{E}")
    ],
    "combine_nested_payloads": [
        ("ok", "complete", 2, 1, 2, 5, 7, "x"),
        ("part", "expired", 0, 1, 1, None, None, ""),
    ],
    "expiry_by_build": [("v1", 2, 1, 0.5, 0), ("v2", 1, 1, 1.0, 1)],
    "tenant_outcome_rollup": [
        ("tenant", "basic", 1, 1, 1, 0, 0.5),
        ("tier", "basic", None, 1, 1, 0, 0.5),
        *((grain, None, None, 0, 0, 1, None) for grain in ("tenant", "tier")),
        ("all", None, None, 1, 1, 1, 0.5),
    ],
    "unmatched_transactions": [
        ("open", "no_context", 1, at(400), at(400)),
        ("ghost", "no_events", 1, at(5), at(5)),
    ],
    "message_key_audit": [
        ("Events-TypeA", key_format, n_messages, 1)
        for key_format, n_messages in {
            "missing": 1,
            "bare": 1,
            "quoted": 2,
            "other": 1,
        }.items()
    ],
    "offset_gap_audit": [("Events-TypeA", 0, 4, 5, 2, at(3), at(6))],
    "double_emission_audit": [("t", "both_topics", 1, 1, 1, at(1), at(2))],
    "reconcile_state_with_results": [
        ("t", "sent_not_closed", 2, at(2)),
        ("empty", "unreadable", 0, None),
        ("lost", "closed_not_sent", 0, None),
    ],
}


def rows(*expected: tuple) -> Counter:
    return to_multiset(
        pa.table({str(index): column for index, column in enumerate(zip(*expected))})
    )


def make_transaction_logs(*transactions: tuple[str, float, float]) -> list:
    """Build the logs of one transaction per (types, start, end) tuple.

    The last type is logged at `end` and all others at `start`, both given in seconds.
    """
    return [
        log(
            100 * txn_id + position,
            str(txn_id),
            letter,
            end if letter == letters[-1] else start,
        )
        for txn_id, (letters, start, end) in enumerate(transactions)
        for position, letter in enumerate(letters)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: to_multiset(
        QUERIES[name](spark, write_tables(tmp_path, **tables))
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(run, name):
    assert run(name, **TABLES) == rows(*EXPECTED[name])


def test_no_expiry_alert_at_exact_threshold(run):
    # Hour -> (complete, expired) transaction counts. Hour 24 is at exactly 1.5x the baseline rate.
    counts_by_hour = {0: (2, 1), 24: (1, 1), 25: (1, 4)}
    transactions = [
        (letters, hour * HOUR, hour * HOUR)
        for hour, (n_complete, n_expired) in counts_by_hour.items()
        for letters in ["ABCDE"] * n_complete + ["A"] * n_expired
    ]
    logs = [*make_transaction_logs(*transactions), log(-1, None, "A", 26 * HOUR)]
    assert run("hourly_expiry_alerts", service_logs=logs) == rows(
        (at(0), 3, 1, 1 / 3, None, False),
        (at(24 * HOUR), 2, 1, 0.5, 1 / 3, False),
        (at(25 * HOUR), 5, 4, 0.8, 0.5, True),
    )


def test_latency_percentiles_use_nearest_rank(run):
    logs = make_transaction_logs(*(("ABCDE", 0, seconds) for seconds in range(1, 22)))
    assert run("completion_latency", service_logs=logs) == rows(
        (at(0), 21, *(seconds * SECOND for seconds in (11, 20, 21, 21)), 11e6)
    )


def test_event_at_restart_cutoff_is_processed_in_first_run(run):
    logs = make_transaction_logs(
        ("ABCDE", DAY - 5, DAY),
        ("ABCDE", DAY - 120, DAY + 180),
        ("ABCDE", DAY - 120.000_001, DAY + 1),
    )
    assert run("stream_restart_new_timeout", service_logs=logs) == rows(
        ("0", "complete", 1, 5, at(DAY)),
        ("1", "complete", 2, 5, at(DAY + 180)),
        ("2", "expired", 1, 4, at(DAY - 120.000_001)),
    )


def test_flow_supports_any_number_of_event_types(run):
    steps = [f"{index:02}" for index in range(70)]
    tables = {
        "service_logs": make_transaction_logs(
            (steps, 0, 60), (steps, 0, 60.000_001), ("AB", 0, 60)
        ),
        "txn_contexts": [
            (n, str(n), None, "wide", None, None, at(0)) for n in range(2)
        ],
        "flow_specs": [("wide", [f"Type{step}" for step in steps], 1)],
    }
    assert run("correlate_by_flow", **tables) == rows(
        ("0", "wide", "complete", 70, "", at(60)),
        ("1", "wide", "expired", 69, "Type69", at(60)),
        ("2", None, "pending", 2, f"{C},{D},{E}", None),
    )


def test_detects_heavy_hitter_across_micro_batches_and_restarts(spark, inbox, outputs):
    for batch_no in range(3):
        keys = [
            *["flood"] * 10,
            *["drip"] * 4,
            *(f"{batch_no}-{n}" for n in range(986)),
        ]
        inbox.add(log(n, key, "A", batch_no) for n, key in enumerate(keys))
        drain([start_heavy_hitter_monitor(inbox.stream(), outputs)])
    heavy_hitters = find_heavy_hitters(
        get_heavy_hitter_sketch_table(spark, outputs.results).read(), "key"
    )
    assert to_multiset(heavy_hitters) == rows((START.date(), "flood", 30, 3_000))
