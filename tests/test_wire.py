"""Test the message wire formats. All invalid messages here are synthetic test data."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventknit.functions.json_tokens import object_fields
from eventknit.functions.times import format_iso, parse_iso
from eventknit.jobs.flatten import store_log_leaves
from eventknit.operators.decode import MESSAGE_BODY, decode_events
from eventknit.plans import messages
from eventknit.sources.log_folders import read_log_folders
from eventknit.spec import TOPIC_MESSAGES
from eventknit.streaming.runner import drain, start_parquet_sink
from tests.support.awkward import awkward_tables
from tests.support.model import Transaction, run_reference_model
from tests.support.tables import (
    at,
    to_multiset,
    create_dataframe,
    collect_by_key,
    message,
)

ACCEPTED = {
    b'{"transaction":"t","log":"x"}': "x",
    b' {\n"log" : "x", "more": [1], "transaction" : "t"}\r\n': "x",
    b'{"transaction":"t","log":"\\u00e9\\ud83d\\ude00\\n"}': "é\U0001f600\n",
    b'{"transaction":"t","log":{"z": 1.0, "a": [null]}}': '{"z":1.0,"a":[null]}',
    b'{"transaction":"t","log":"null"}': "null",
    b'{"transaction":"t","log":7}': "7",
    b'{"transaction":"t","log":null}': None,
    b'{"transaction":"t"}': None,
    b'{"transaction":"t","log":[12345678901234567.89, 1e400, -0]}': (
        "[12345678901234567.89,1e400,-0]"
    ),
    b'{"transaction":"u","log":"x","e":1,"e":2,"transaction":"t"}': "x",
    b'{"transaction":"t","log":{"a": 1, "a": 2}}': '{"a":1,"a":2}',
}
REJECTED = {
    b'{"log":"x"}': "no_transaction",
    b'{"transaction":1}': "no_transaction",
    b'{"transaction":["t"]}': "no_transaction",
    b"{oops": "malformed",
    b"null": "malformed",
    b'{"transaction":"t",}': "malformed",
    b'{"transaction":"t"},0]': "malformed",
    b'{"transaction":"t"}{"transaction":"u"}': "malformed",
    b'{"transaction":"t","transaction":1}': "no_transaction",
    b'{"transaction":"t","e":1,"e":01}': "malformed",
    b'{"transaction":"t","log":NaN}': "malformed",
    b'{"transaction":"t","log":"raw\ttab"}': "malformed",
    b'{"transaction":"t","log":"\xc3"}': "malformed",
    b'\xef\xbb\xbf{"transaction":"t"}': "malformed",
}


def decode_values(spark, values, as_json=False) -> dict:
    df = create_dataframe(
        spark, "topic_messages", [message(0, "Events-TypeB", v) for v in values]
    )
    return collect_by_key(decode_events(df, TOPIC_MESSAGES, as_json), "msg_value")


def test_valid_messages_are_decoded(spark):
    events = decode_values(spark, ACCEPTED)
    assert {value: row["payload"] for value, row in events.items()} == ACCEPTED
    assert {(e["transaction_id"], e["event_type"]) for e in events.values()} == {
        ("t", "TypeB")
    }


def test_as_json_preserves_json_payloads(spark):
    for value, row in decode_values(spark, ACCEPTED, as_json=True).items():
        assert json.loads(row["payload"] or "null") == json.loads(value).get("log")


def test_invalid_messages_have_rejection_reason_and_null_key(spark):
    events = decode_values(spark, REJECTED)
    assert {value: row["reason"] for value, row in events.items()} == REJECTED
    assert {row["transaction_id"] for row in events.values()} == {None}


def test_typical_messages_skip_fallback_parser(spark):
    value = (
        rb'{"timestamp":"2025-03-08T00:00:05.25","log":{"a":[0,-10,true],"b":"\",1.5"}}'
    )
    df = create_dataframe(spark, "topic_messages", [message(0, "Events-TypeA", value)])
    assert (
        MESSAGE_BODY.parse(df).filter("_body IS NOT NULL AND _exact IS NULL").count()
        == 1
    )


def test_decodes_very_long_and_deeply_nested_messages(spark):
    long_log = "x" * 21_000_000
    nested = "[" * 100_000 + "]" * 100_000
    values = [
        f'{{"transaction":"t","log":"{long_log}"}}',
        f'{{"transaction":"u","more":{nested}}}',
    ]
    df = create_dataframe(
        spark,
        "topic_messages",
        [message(0, "Events-TypeA", v.encode()) for v in values],
    )
    events = decode_events(df, TOPIC_MESSAGES).select(
        "transaction_id", F.length("payload")
    )
    assert to_multiset(events) == {("t", len(long_log)): 1, ("u", None): 1}


@settings(max_examples=2_000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"{}[],: 1", '"a"', '"b":', "-0.5e1", "null", "[]"]),
        max_size=7,
    )
)
def test_token_parser_matches_stdlib_json(tokens):
    text = '{"a":' + "".join(tokens) + "}"
    fields = object_fields(text)
    if fields is None:
        with pytest.raises(ValueError):
            json.loads(text)
    else:
        assert {
            name: json.loads(value["json"]) for name, value in fields
        } == json.loads(text)


def test_flattening_logs_to_leaves_is_idempotent(spark, outputs):
    value = (
        rb'{"transaction":"t","events-typea_value":"{\"x\":1}","events-typeb_value":null,'
        rb'"events-typec_value":{"a/~":[1.10,true,{},[],null],"":0,"":"\u00e9"},'
        rb'"events-typed_value":7}'
    )
    rows = [message(1, "Events_Expired", value)] * 2 + [
        message(2, "Events_Expired", b"{")
    ]
    for _ in range(2):
        leaves = store_log_leaves(
            create_dataframe(spark, "result_messages", rows), outputs
        )
    stored = to_multiset(
        leaves.select("event_type", "json_path", "json_type", "value_text")
    )
    assert sorted(stored.elements()) == [
        ("TypeA", "", "string", '{"x":1}'),
        ("TypeB", "", "null", None),
        ("TypeC", "/", "string", "é"),
        ("TypeC", "/a~1~0/0", "number", "1.10"),
        ("TypeC", "/a~1~0/1", "boolean", "true"),
        ("TypeC", "/a~1~0/2", "object", None),
        ("TypeC", "/a~1~0/3", "array", None),
        ("TypeC", "/a~1~0/4", "null", None),
        ("TypeD", "", "number", "7"),
    ]
    assert spark.read.parquet(outputs.quarantine).count() == 1


def test_iso_timestamps_round_trip(spark):
    valid = [
        "2025-03-09T02:30:00",
        "2025-01-31T08:05:09.120000",
        "1969-12-31T23:59:59.000001",
    ]
    invalid = [
        "",
        "2025-03-09",
        "2025-03-09T25:00:00",
        "2025-03-09T02:30:00+02:00",
        "now",
    ]
    df = spark.createDataFrame([(text,) for text in valid + invalid], "text STRING")
    round_tripped = df.select("text", format_iso(parse_iso(F.col("text"))))
    assert dict(round_tripped.collect()) == {
        **dict(zip(valid, valid)),
        **dict.fromkeys(invalid),
    }


def test_published_messages_are_ascii_and_lossless(spark, awkward_dir):
    published = collect_by_key(
        messages.publish_events_by_type(spark, awkward_dir), "log_id"
    )
    source_logs = {
        row
        for row in awkward_tables()["service_logs"]
        if row.transaction_id is not None
    }
    assert len(published) == len(source_logs)
    for source in source_logs:
        row, key = published[source.log_id], source.transaction_id
        assert row["msg_value"].isascii()
        assert json.loads(row["msg_value"]) == {
            "log": source.payload,
            "transaction": key,
        }
        assert (row["msg_key"], row["transaction_id"], row["payload"]) == (
            key,
            key,
            source.payload,
        )
        assert row["topic"] == f"Events-{source.event_type}"


def to_saved_state(transaction: Transaction, now: datetime) -> dict:
    state = {
        f"events-{name.lower()}_value": value
        for name, value in transaction.slots.items()
    }
    state["timestamp"] = transaction.last_ts.replace(tzinfo=None).isoformat()
    if transaction.closed_at(now):
        state |= {"transaction": transaction.key, "completed": True}
    return state


def test_result_messages_and_saved_states_match_reference_model(spark, awkward_dir):
    logs = awkward_tables()["service_logs"]
    now = max(row.arrived_at for row in logs)
    states = collect_by_key(messages.export_saved_states(spark, awkward_dir))
    assert {key: json.loads(row["state_json"]) for key, row in states.items()} == {
        t.key: to_saved_state(t, now) for t in run_reference_model(logs)
    }

    result_messages = collect_by_key(
        messages.encode_result_messages(spark, awkward_dir), "msg_key"
    )
    closed = [t for t in run_reference_model(logs) if t.closed_at(now)]
    assert len(result_messages) == len(closed)
    topics = {"complete": "Events_Aggregated", "expired": "Events_Expired"}
    for t in closed:
        row, expected = result_messages[t.key], to_saved_state(t, now)
        assert (row["topic"], json.loads(row["msg_value"])) == (
            topics[t.status(now)],
            expected,
        )
        assert (row["timestamp_text"], row["n_fields"]) == (
            expected["timestamp"],
            len(expected),
        )


def test_log_folders_are_merged_and_tagged_in_batch_and_streaming(
    spark, tmp_path, outputs
):
    arrived_at = "2025-03-08T00:00:00.000001"
    record = {"log_id": 1, "transaction": "", "log": "a\né", "arrived_at": arrived_at}
    records_by_topic = {
        "Orders": [record, record],
        "Billing": [{"log_id": 2}],
        "Other": [record],
    }
    for topic, records in records_by_topic.items():
        (tmp_path / topic).mkdir()
        (tmp_path / topic / "log.json").write_text("\n".join(map(json.dumps, records)))
    expected = {
        (1, "Orders", "orders_value", "", "a\né", datetime(2025, 3, 8, 0, 0, 0, 1)): 2,
        (2, "Billing", "billing_value", None, None, None): 1,
    }
    assert (
        to_multiset(read_log_folders(spark, str(tmp_path), ["Orders", "Billing"]))
        == expected
    )
    stream = read_log_folders(
        spark, str(tmp_path), ["Orders", "Billing"], streaming=True
    )
    drain([start_parquet_sink(stream, outputs.checkpoint(), outputs.results)])
    assert to_multiset(spark.read.parquet(outputs.results)) == expected
