"""Test batch correlation against hand-computed cases and the reference model."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from pyspark.sql import functions as F

from eventknit import CorrelationSpec, correlate, find_late_events, outcomes, slot_map
from eventknit.plans.records import USER_ACTIONS
from eventknit.sources.tables import read_table
from eventknit.spec import SERVICE_LOGS
from tests.support.model import (
    CASES,
    CASES_AS_OF,
    case_logs,
    case_summaries,
    run_reference_model,
    summary,
)
from tests.support.strategies import traffic
from tests.support.tables import at, to_multiset, create_dataframe, collect_by_key, log

ALL_CASES = case_summaries("complete", "expired", "pending")


def test_reference_model_matches_known_cases():
    assert {
        t.key: t.summary(CASES_AS_OF) for t in run_reference_model(case_logs())
    } == ALL_CASES


def test_known_cases_with_duplicates_across_partitions(spark, any_skew):
    logs_df = create_dataframe(spark, "service_logs", case_logs() * 2).repartition(3)
    records = collect_by_key(correlate(logs_df, SERVICE_LOGS, count_events=True))
    assert {name: summary(row) for name, row in records.items()} == ALL_CASES
    assert {name: row["n_late"] for name, row in records.items()} == {
        name: case[-1] for name, case in CASES.items()
    }


@settings(
    max_examples=3,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
@given(logs=traffic(min_keys=30, max_keys=40))
def test_random_traffic_matches_reference_model(spark, any_skew, logs):
    logs_df = create_dataframe(spark, "service_logs", logs)
    now = max(row.arrived_at for row in logs)
    expected = run_reference_model(logs)

    records = collect_by_key(correlate(logs_df, SERVICE_LOGS))
    assert {k: summary(r) for k, r in records.items()} == {
        t.key: t.summary(now) for t in expected
    }
    outcomes_by_key = collect_by_key(
        outcomes(logs_df, SERVICE_LOGS).select("transaction_id", "status", "closed_at")
    )
    assert {k: (r["status"], r["closed_at"]) for k, r in outcomes_by_key.items()} == {
        t.key: t.summary(now)[:2] for t in expected
    }
    late_events = collect_by_key(find_late_events(logs_df, SERVICE_LOGS), "log_id")
    assert late_events.keys() == {event.log_id for t in expected for event in t.late}


def test_events_after_as_of_are_ignored(spark):
    logs_df = create_dataframe(spark, "service_logs", case_logs())
    records = collect_by_key(correlate(logs_df, SERVICE_LOGS, as_of=at(15)))
    assert summary(records["in order"]) == (
        "pending",
        None,
        ["a0", "b5", "c10", "d15", None],
    )
    assert "still open" not in records


def test_slots_preserve_payload_data_type(spark):
    logs_df = create_dataframe(
        spark, "service_logs", [log(1, "t", "A", 0), log(2, "t", "B", 1)]
    )
    spec = CorrelationSpec(types=("TypeB", "TypeA"), topic_prefix="")
    record = collect_by_key(
        correlate(logs_df.withColumn("payload", F.struct("log_id")), spec)
    )["t"]
    assert (record["status"], record["typeb_value"]) == ("complete", {"log_id": 2})


def test_slot_map_with_composite_key(spark, any_skew):
    rows = [log(1, "t", "A", 0, None), log(2, "t", "B", 1, "b")._replace(instance_id=7)]
    logs_df = create_dataframe(spark, "service_logs", rows)
    spec = replace(SERVICE_LOGS, key="pair")
    records_df = correlate(
        logs_df.withColumn("pair", F.struct("transaction_id", "instance_id")), spec
    )
    assert dict(records_df.select("pair.instance_id", slot_map(spec)).collect()) == {
        None: {"TypeA": None},
        7: {"TypeB": "b"},
    }


def test_label_name_collision_does_not_overwrite_input_column(spark, any_skew):
    logs_df = create_dataframe(spark, "service_logs", case_logs()).withColumnRenamed(
        "event_type", "status"
    )
    spec = replace(SERVICE_LOGS, type="status")
    assert {
        name: summary(row)
        for name, row in collect_by_key(correlate(logs_df, spec)).items()
    } == ALL_CASES
    with pytest.raises(ValueError, match="status"):
        find_late_events(logs_df, spec)


def test_supports_max_event_type_count(spark, any_skew):
    spec = CorrelationSpec(types=tuple(f"Type{n:02}" for n in range(63)), payload=None)
    events = [log(n, key, f"{n:02}", n) for key in ("all", "most") for n in range(63)]
    records = collect_by_key(
        correlate(
            create_dataframe(spark, "service_logs", events[:-1]), spec, as_of=at(900)
        )
    )
    assert (records["all"]["status"], records["most"]["missing_types"]) == (
        "complete",
        "Type62",
    )


def test_user_events_match_known_counts(spark, sample_dir):
    events_df = read_table(spark, sample_dir, "events")
    status_counts_df = outcomes(events_df, USER_ACTIONS).groupBy("status").count()
    assert set(to_multiset(status_counts_df)) == {("complete", 47), ("expired", 103)}
    reason_counts_df = (
        find_late_events(events_df, USER_ACTIONS).groupBy("reason").count()
    )
    assert set(to_multiset(reason_counts_df)) == {
        ("after_complete", 2_885),
        ("after_expiry", 6_203),
    }


@pytest.mark.parametrize(
    "change",
    [
        {"types": ()},
        {"types": ("a", "A")},
        {"types": tuple(map(str, range(64)))},
        {"ttl": timedelta(seconds=-1)},
        {"tie_break": ()},
    ],
)
def test_rejects_invalid_specs(change):
    with pytest.raises(ValueError):
        replace(SERVICE_LOGS, **change)
