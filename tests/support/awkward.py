"""Synthetic test tables consisting mostly of edge cases.

The data includes gaps at timeout boundaries, tied timestamps, key skew (three IDs account for
most rows), and deliberately malformed payloads and messages.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from functools import cache
from itertools import accumulate
from random import Random

from eventknit.spec import EVENT_TYPES, RESULT_TOPICS, SERVICE_LOGS
from tests.support.tables import Log, Message, at

DAY = 86_400
END = 2 * DAY + 7_000.000_25
MICROSECOND = 0.000_001

GAPS = [
    0,
    0,
    MICROSECOND,
    1,
    1,
    7,
    7,
    20,
    20,
    20,
    20,
    60,
    60 + MICROSECOND,
    120,
    120 + MICROSECOND,
    300,
    3_600,
    3_720,
]
LAGS = [0, 0, 0, 0.5, 0.5, 30, -4, -900, 120 + MICROSECOND, 600, 600 + MICROSECOND]
EDGE_CASE_IDS = [
    "",
    " t1",
    "T2",
    "t3 ",
    "é",
    "\U0001f600",
    "￮",
    'quo"te\\',
    "x" * 900,
    "null",
]
PAYLOADS = [
    None,
    "",
    "null",
    "Sent parcel 17 in 204 ms.",
    'Said "no"\r\n  at step 4\t\\ }\n{',
    "Grüße \U0001f600   ٣",
    "[1, 2]",
    '{"code":200,"took_ms":7,"detail":{"desk":"b"}}',
    '{"code":"500","took_ms":1.0,"detail":{"desk":"Z"},"related":"t5"}',
    ' {"took_ms":-3,"code":404,"detail":{"desk":3},"related":7}',
    '{"detail":{"desk":""},"related":"never logged"}',
    '{"code":200,"related":"t6"} trailing',
    '{"code":2',
]
MALFORMED_VALUES = [
    None,
    b"",
    b'{"transaction": "t1", "log": "cut',
    b"{'transaction': 't1'}",
    b'[{"transaction": "t1"}]',
    b'{"transaction": "t1"} {}',
    b'{"transaction": "t1", "log": "\xff"}',
    b'{"transaction": 7}',
    b'{"transaction": null}',
    b'{"Transaction": "t1"}',
]
LOG_VALUES = [*PAYLOADS, {"z": 1, "a": [True, None, "é"]}, [], 12, 1.5, False]


@cache
def awkward_tables(seed: int = 0) -> dict[str, list]:
    rng = Random(seed)
    logs = _generate_logs(rng)
    keys = sorted({row.transaction_id for row in logs} - {None})
    return {
        "service_logs": logs,
        "topic_messages": _generate_event_messages(rng, logs),
        "result_messages": _generate_result_messages(rng, keys),
        "saved_states": _generate_saved_states(rng, keys),
        "txn_contexts": _generate_contexts(rng, logs, keys),
        "tenants": [
            (1, "One", "basic"),
            (2, None, "plus"),
            (3, "Drei", None),
            (4, "Idle", "plus"),
        ],
        "service_instances": [(1, "intake", "h1", "north"), (2, "ledger", "h2", None)],
        "deployments": [
            (1, 1, "intake-1", at(-DAY)),
            (3, 1, "intake-3", at(DAY)),
            (2, 1, "intake-2", at(DAY)),
            (4, 2, "ledger-1", at(600)),
            (5, 2, None, at(2 * DAY)),
            (6, 9, "stray-1", at(0)),
        ],
        "flow_specs": [
            ("short", ["TypeC", None, "TypeA", "TypeC"], 1),
            ("long", [*EVENT_TYPES, "TypeF"], 5),
            ("instant", ["TypeA", "TypeB"], 0),
            ("nothing", [], 2),
        ],
        "events": _generate_user_events(rng),
        "customer": [
            (user, f"Customer {user}", None if user % 3 else "A") for user in range(20)
        ],
    }


def _generate_logs(rng: Random) -> list[Log]:
    last_times = {
        None: END,
        "on the edge": END - 120,
        "just over": END - 120 - MICROSECOND,
    }
    events = [(key, "TypeA", time) for key, time in last_times.items()]
    for key in [None, *EDGE_CASE_IDS, *(f"t{i}" for i in range(220))]:
        start = rng.choice(
            [0, 30, 5_000, DAY - 120, DAY - 7, 2 * DAY - 120, 2 * DAY, END - 200]
        )
        types = [
            *EVENT_TYPES,
            *rng.choices([*EVENT_TYPES, "TypeF", "typea", "a/b=é "], k=5),
        ]
        types = rng.sample(types, rng.choice([1, 4, 10, 10]))
        times = accumulate(rng.choices(GAPS, k=len(types) - 1), initial=start)
        events += [
            (key, event_type, time)
            for event_type, time in zip(types, times)
            if time < END
        ]
    for i in range(1_500):
        events.append(("placeholder", rng.choice(EVENT_TYPES), DAY + i // 30 * 240))
        events.append(
            ("retry loop", rng.choice(EVENT_TYPES[:3]), 2 * DAY - 300 + i // 3)
        )
    events += [
        ("retry loop", "TypeD", 2 * DAY - 100),
        ("retry loop", "TypeE", 2 * DAY + 100),
    ]

    log_ids = rng.sample(range(-(2**61), 2**61), len(events))
    logs = []
    for log_id, (key, event_type, time) in zip(log_ids, events):
        link_payload = json.dumps({"related": f"t{rng.randrange(400)}"})
        payload = rng.choice(
            [*PAYLOADS, link_payload, f"Step {log_id}", f"Step {log_id}"]
        )
        logged_at = at(time - rng.choice(LAGS))
        instance_id = rng.choice([1, 2, 9, None])
        logs.append(
            Log(log_id, key, event_type, payload, logged_at, at(time), instance_id)
        )
    duplicate_log = Log(1, "echo", "TypeB", "again", at(50), at(50), 1)
    logs += [*rng.sample(logs, 200), *[duplicate_log] * 1_200]
    return rng.sample(logs, len(logs))


def _generate_event_messages(rng: Random, logs: list[Log]) -> list[Message]:
    message_by_log = {}
    for i, row in enumerate(dict.fromkeys(logs)):
        body = {"log": rng.choice(LOG_VALUES), "transaction": row.transaction_id}
        if i % 17 == 0:
            body = {"transaction": row.transaction_id, "attempt": 2}
        value = json.dumps(body, ensure_ascii=i % 2 == 0).encode()
        raw_key = str(row.transaction_id).encode()
        json_key = json.dumps(row.transaction_id).encode()
        key = rng.choice([None, raw_key, json_key, json_key + b"x", b"\xff"])
        message_by_log[row] = Message(
            msg_offset=65_500 + i,
            topic=f"Events-{row.event_type}" if i % 50 else f"Others-{row.event_type}",
            partition_no=rng.randrange(3),
            msg_key=key,
            msg_value=rng.choice(MALFORMED_VALUES) if i % 23 == 0 else value,
            broker_ts=row.arrived_at,
        )
    return [message_by_log[row] for row in logs]


def _generate_record(rng: Random) -> dict:
    fields = rng.sample(SERVICE_LOGS.slot_fields, rng.randrange(6))
    last_seen = at(
        rng.choice([-120 - MICROSECOND, -120, -0.25, 0, 4_950, END + 500])
    ).replace(tzinfo=None)
    timestamps = [
        *[last_seen.isoformat()] * 20,
        None,
        "soon",
        "2025-03-02",
        "2025-02-30T10:00:00",
        17,
    ]
    return {
        "timestamp": rng.choice(timestamps),
        **{f: rng.choice(LOG_VALUES) for f in fields},
    }


def _generate_result_messages(rng: Random, keys: list[str]) -> list[Message]:
    messages = []
    for offset in range(300):
        body = {
            "transaction": rng.choice([*keys, "gone"]),
            "completed": True,
            **_generate_record(rng),
        }
        value = (
            rng.choice(MALFORMED_VALUES)
            if offset % 13 == 0
            else json.dumps(body).encode()
        )
        topic = rng.choice(
            [*RESULT_TOPICS, *RESULT_TOPICS, "Events_Expired", "events_expired"]
        )
        messages.append(
            Message(offset, topic, offset % 2, None, value, at(-rng.randrange(3)))
        )
    return messages + messages[:40]


def _generate_saved_states(rng: Random, keys: list[str]) -> list[tuple]:
    states = [("no state", None), ("t1", '{"timestamp": "2025'), ("t2", "[]")]
    for key in [*rng.sample(sorted(set(keys) - {"t1", "t2"}), 150), "gone"]:
        completed_flag = rng.choice(
            [{}, {}, {}, {"completed": True}, {"completed": "true"}]
        )
        states.append((key, json.dumps({**_generate_record(rng), **completed_flag})))
    return states


def _generate_contexts(rng: Random, logs: list[Log], keys: list[str]) -> list[tuple]:
    retries = [(f"chain{i + 1}", f"chain{i}", at(0)) for i in range(40)]
    retries += [(f"storm{i}", "chain7", at(0)) for i in range(1_200)]
    retries += [(f"ring{i}", f"ring{(i + 1) % 3}", at(0)) for i in range(6)]
    retries.append(("itself", "itself", at(0)))
    for row in logs:
        if row.transaction_id == "retry loop" or (
            row.transaction_id and rng.random() < 0.25
        ):
            recorded_at = row.arrived_at + timedelta(
                seconds=rng.choice([-9, 0, MICROSECOND, 120, 9_000])
            )
            parent = rng.choice([None, None, "unknown", rng.choice(keys)])
            retries.append((row.transaction_id, parent, recorded_at))
    return [
        (
            context_id,
            key,
            rng.choice([1, 1, 2, 3, 77, None]),
            rng.choice(
                ["short", "long", "long", "instant", "nothing", "unlisted", None]
            ),
            rng.choice(["web", "WEB ", None]),
            parent,
            recorded_at,
        )
        for context_id, (key, parent, recorded_at) in enumerate(retries)
    ]


def _generate_user_events(rng: Random) -> list[tuple]:
    # This local time falls in a DST gap, so it does not exist in the test session's time zone.
    start = datetime(2025, 3, 9, 2, 30)
    actions = ["click", "error", "purchase", "signup", "view"] * 4 + ["View", None]
    rows = []
    for user in [None, *range(30)]:
        for seconds in accumulate(
            rng.choices([0, 0, 0, 0, 60, 60, DAY, DAY + MICROSECOND], k=14)
        ):
            event_time = (
                start + timedelta(seconds=seconds) if rng.random() > 0.05 else None
            )
            props = rng.choice([None, "", "a", "b"])
            rows.append(
                (rng.randrange(3), event_time, user, rng.choice(actions), 1.0, props)
            )
    return rows + rows[:30]
