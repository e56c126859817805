"""Test job idempotency, restarts and recovery from partial runs."""

from __future__ import annotations

import json
import logging
from datetime import timedelta

import pytest

from eventknit import storage
from eventknit.jobs import enrichment
from eventknit.jobs.daily import merge_day, read_status
from eventknit.jobs.rekey import read_rekeyed, rekey_topics
from eventknit.jobs.repair import merge_late_events, store_partial_records
from eventknit.plans.messages import rekey_topic_messages
from eventknit.plans.messages_sql import NUMBERED_MESSAGES
from eventknit.session import configured, stream_bucket_count
from eventknit.sinks.tables import read_current
from eventknit.spec import EVENT_TOPICS
from eventknit.streaming.runner import drain
from tests.support.model import case_logs, case_summaries
from tests.support.tables import (
    START,
    StreamInputFolder,
    at,
    to_multiset,
    collect_dicts,
    create_dataframe,
    collect_by_key,
    log,
    message,
    run_sql,
)


def json_message(offset: int, topic: str, seconds: float = 0, **body):
    return message(offset, topic, json.dumps(body).encode(), seconds)


def raise_storage_error(*_args) -> None:
    raise OSError("storage is gone")


def test_partial_day_must_be_completed_before_next_day(spark, outputs):
    afternoon_logs = [
        log(n, "afternoon", type_code, 50_000) for n, type_code in enumerate("ABCDE")
    ]
    logs_df = create_dataframe(
        spark, "service_logs", [log(9, "morning", "A", 90), *afternoon_logs]
    )
    merge_day(logs_df, START.date(), outputs.results, as_of=at(100))
    with pytest.raises(ValueError, match="in part"):
        merge_day(logs_df, START.date() + timedelta(days=1), outputs.results)
    merge_day(logs_df, START.date(), outputs.results)
    stored_df = read_status(spark, outputs.results).select(
        "transaction_id", "status", "n_accepted"
    )
    assert to_multiset(stored_df) == {
        ("morning", "expired", 1): 1,
        ("afternoon", "complete", 5): 1,
    }


def test_daily_merge_is_idempotent_and_rejects_out_of_order_days(spark, outputs):
    day_seconds = 86_400
    rows = [
        log(1, "t", "A", day_seconds - 9),
        log(2, "t", "A", day_seconds - 1),
        log(3, "t", "B", day_seconds + 119),
    ]
    rows += [
        log(4, "idle", "A", day_seconds - 5),
        log(5, "t", "C", 3 * day_seconds - 1),
    ]
    logs_df = create_dataframe(spark, "service_logs", rows)

    def load_day(day_offset: int) -> dict:
        merge_day(logs_df, START.date() + timedelta(days=day_offset), outputs.results)
        stored = collect_by_key(read_status(spark, outputs.results))
        return {key: (row["status"], row["n_accepted"]) for key, row in stored.items()}

    assert load_day(0) == {"t": ("pending", 2), "idle": ("pending", 1)}
    for day_offset in (1, 1, 0, 2):
        assert load_day(day_offset) == {"t": ("expired", 3), "idle": ("expired", 1)}
    with pytest.raises(ValueError, match="later day"):
        load_day(-1)


def test_merge_late_events_is_idempotent(spark, outputs):
    body = {"transaction": "t", "events-typea_value": "old", "events-typeb_value": None}
    messages_df = create_dataframe(
        spark, "result_messages", [json_message(1, "Events_Expired", **body)]
    )
    store_partial_records(messages_df, outputs.results)
    rows = [
        log(1, "t", "A", 0, None),
        log(2, "t", "C", 0, "late"),
        log(3, "other", "A", 0),
    ]
    logs_df = create_dataframe(spark, "service_logs", rows)
    first_result = collect_dicts(merge_late_events(logs_df, outputs.results))
    assert [list(row.values()) for row in first_result] == [
        ["t", None, None, "late", None, None, 7, 3]
    ]
    assert collect_dicts(merge_late_events(logs_df, outputs.results)) == first_result


def context(context_id: int, key: str, tenant_id: int | None, seconds: float) -> tuple:
    return context_id, key, tenant_id, None, "web", None, at(seconds)


def test_refresh_contexts_is_idempotent(spark, outputs):
    rows = [
        context(1, "in order", 1, 20),
        context(2, "in order", None, 21),
        context(3, "no", 1, 0),
    ]
    contexts_df = create_dataframe(spark, "txn_contexts", rows)
    logs_df = create_dataframe(spark, "service_logs", case_logs())
    initial_records = collect_by_key(
        enrichment.store_with_context_at_close(logs_df, contexts_df, outputs.results)
    )
    changes_df = enrichment.refresh_contexts(contexts_df, outputs.results)
    assert to_multiset(changes_df) == {
        ("in order", 1, None, None, None, "web", "web"): 1
    }
    assert enrichment.refresh_contexts(contexts_df, outputs.results).isEmpty()
    assert (
        collect_by_key(read_current(spark, outputs.results)).keys()
        == initial_records.keys()
    )


def test_store_enriched_records_is_idempotent(spark, outputs):
    tables = {"service_logs": case_logs(), "txn_contexts": [], "tenants": []}
    input_dfs = [create_dataframe(spark, name, rows) for name, rows in tables.items()]
    for _ in range(2):
        enrichment.store_enriched_records(*input_dfs, outputs)
    stored = collect_by_key(read_current(spark, outputs.results))
    assert stored.keys() == case_summaries("complete", "expired").keys()
    quarantined_df = read_current(spark, outputs.quarantine).select("reason")
    assert to_multiset(quarantined_df) == {
        ("no_transaction",): 1,
        ("unexpected_type",): 1,
    }


def test_enrichment_buffers_records_for_contexts_across_restarts(
    spark, tmp_path, inbox, outputs
):
    context_source = StreamInputFolder(spark, tmp_path / "contexts", "txn_contexts")
    tenants_df = create_dataframe(
        spark, "tenants", [(1, "One", "basic"), (2, "Two", "plus")]
    )

    def run_enrichment(*new_contexts) -> set:
        context_source.add(new_contexts)
        drain(
            enrichment.start_enrichment(
                inbox.stream(), context_source.stream(), tenants_df, outputs
            )
        )
        stored_df = enrichment.read_enriched_outcomes(spark, outputs.results)
        return to_multiset(stored_df.select("transaction_id", "tenant_id", "tier"))

    assert not run_enrichment(context(1, "early", 1, -5), context(2, "late", 1, 120))
    inbox.add(
        [
            *(log(1, key, "A", 0) for key in ("early", "late", "never")),
            log(2, "open", "A", 500),
        ]
    )
    assert not run_enrichment()
    assert run_enrichment(
        context(3, "late", 2, 120), context(4, "early", 2, 120.000_001)
    ) == {
        ("early", 1, "basic"): 1,
        ("late", 2, "plus"): 1,
        ("never", None, None): 1,
    }


def test_enrichment_state_rows_are_bounded_by_bucket_count(
    spark, tmp_path, inbox, outputs
):
    context_source = StreamInputFolder(spark, tmp_path / "contexts", "txn_contexts")
    tenants_df = create_dataframe(
        spark, "tenants", [(1, "One", "basic"), (2, "Two", "plus")]
    )
    keys = [str(n) for n in range(300)]

    def run_and_count_state_rows(*new_contexts) -> int:
        context_source.add(new_contexts)
        queries = enrichment.start_enrichment(
            inbox.stream(), context_source.stream(), tenants_df, outputs
        )
        drain(queries)
        operators = (
            op
            for progress in queries[-1].recentProgress
            for op in progress["stateOperators"]
        )
        return max(
            op["numRowsTotal"] for op in operators if "Pandas" in op["operatorName"]
        )

    inbox.add([*(log(1, key, "A", 0) for key in keys), log(2, "open", "A", 500)])
    initial_contexts = [context(n, key, 1, 0) for n, key in enumerate(keys)]
    assert (
        0
        < run_and_count_state_rows(*initial_contexts, context(2**62 + 1, "7", 2, 1))
        <= stream_bucket_count(spark)
    )
    with configured(spark, {"spark.eventknit.rowsPerTask": "700000"}):
        run_and_count_state_rows(
            context(2**62, "7", 1, 2),
            context(900, "8", 2, 3),
            context(901, None, 1, 121),
        )
    run_and_count_state_rows(context(902, "9", 2, 4))
    stored = collect_by_key(enrichment.read_enriched_outcomes(spark, outputs.results))
    expected = dict.fromkeys(keys, "basic") | {"7": "plus", "8": "plus"}
    assert {key: row["tier"] for key, row in stored.items()} == expected


def test_rekey_resumes_sequence_and_deduplicates_after_restart(
    spark, tmp_path, outputs
):
    source = StreamInputFolder(spark, tmp_path / "topics", "topic_messages")
    rows = [json_message(n, EVENT_TOPICS[n], n, transaction="t") for n in range(4)]
    for batch in ([rows[1], rows[0], rows[1]], [rows[0], rows[3], rows[2]]):
        source.add(batch)
        drain(rekey_topics(spark, source.path, outputs))
    rekeyed_df = read_rekeyed(spark, outputs.results).select("msg_offset", "seq_no")
    assert to_multiset(rekeyed_df) == {(n, n + 1): 1 for n in range(4)}


def test_rekey_matches_reference_sql_and_partitions_by_transaction(spark, awkward_dir):
    rekeyed_df = rekey_topic_messages(spark, awkward_dir)
    assert to_multiset(rekeyed_df.drop("new_partition")) == to_multiset(
        run_sql(awkward_dir, NUMBERED_MESSAGES)
    )
    partition_assignments = collect_by_key(
        rekeyed_df.select("transaction_id", "new_partition").distinct()
    )
    assert {row["new_partition"] for row in partition_assignments.values()} == {0, 1}
