"""Test streaming correlation on Spark: output timing, state and checkpoint recovery."""

from __future__ import annotations

import time
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from eventknit import CorrelationSpec, read_state, storage
from eventknit.jobs import monitors
from eventknit.jobs.correlator import (
    read_log_records,
    start_correlator,
    start_out_of_order_correlator,
)
from eventknit.plans.messages_sql import DECODE_MESSAGES
from eventknit.session import configured
from eventknit.sources.replay import replaying
from eventknit.sources.tables import read_table
from eventknit.spec import SERVICE_LOGS
from eventknit.streaming.runner import (
    drain,
    start_batches,
    start_parquet_sink,
    stopping,
)
from tests.support.model import case_logs, case_summaries, run_reference_model, summary
from tests.support.tables import (
    at,
    to_multiset,
    collect_dicts,
    create_dataframe,
    collect_by_key,
    log,
)

CLOSED_CASES = case_summaries("complete", "expired")
ROWS_PER_TASK_KEY = "spark.eventknit.rowsPerTask"


def split_with_overlap(rows: list, n_batches: int) -> list[list]:
    """Split rows into batches in arrival order, each repeating the previous batch's last row."""
    rows = sorted(rows, key=lambda row: (row.arrived_at, row.log_id))
    size = -(-len(rows) // n_batches)
    return [
        rows[max(start - 1, 0) : start + size] for start in range(0, len(rows), size)
    ]


def read_summaries(spark, outputs) -> dict:
    return {
        key: summary(row)
        for key, row in collect_by_key(read_log_records(spark, outputs)).items()
    }


def test_reference_cases_across_restarts_with_changing_batch_limits(
    spark, inbox, outputs
):
    for run_no, batch in enumerate(split_with_overlap(case_logs(), 4), start=1):
        inbox.add(batch)
        with configured(spark, {ROWS_PER_TASK_KEY: str(100_000 * run_no)}):
            drain([start_correlator(inbox.stream(), SERVICE_LOGS, outputs)])
    assert read_summaries(spark, outputs) == CLOSED_CASES
    state = collect_by_key(read_state(spark, SERVICE_LOGS, outputs.checkpoint()))
    pending_keys = {key for key, row in state.items() if not row["is_closed"]}
    assert pending_keys == case_summaries("pending").keys()
    assert state["still open"]["expires_at"] == at(1070)
    assert state["in order"]["events_typea_value"] is None


def test_emits_completion_immediately_and_expiry_with_microsecond_precision(
    spark, inbox, outputs
):
    query = start_correlator(inbox.stream(), SERVICE_LOGS, outputs)

    def process_logs(*logs) -> set[str]:
        """Process the logs and return all transaction IDs emitted so far."""
        inbox.add(logs)
        query.processAllAvailable()
        return set(read_summaries(spark, outputs))

    with stopping([query]):
        first_four = [log(n, "quick", letter, 0) for n, letter in enumerate("ABCD")]
        assert process_logs(*first_four, log(7, "stuck", "A", 0.000_25)) == set()
        # This event is behind the watermark but must not be dropped.
        assert process_logs(log(5, "quick", "E", 0)) == {"quick"}
        assert process_logs(log(8, None, "A", 120.000_25)) == {"quick"}
        assert process_logs(log(9, "other", "Z", 120.000_251)) == {"quick", "stuck"}


def test_state_updates_per_batch_do_not_grow_with_closed_ids(inbox, outputs):
    query = start_correlator(inbox.stream(), CorrelationSpec(types=("TypeA",)), outputs)
    with stopping([query]):
        for batch in (
            [log(n, str(n), "A", 0) for n in range(3_000)],
            [log(-1, "new", "A", 0)],
        ):
            inbox.add([*batch, log(-2, "7", "A", 0)])
            query.processAllAvailable()
    last_progress = [
        progress for progress in query.recentProgress if progress["numInputRows"]
    ][-1]
    sizes = [
        (op["numRowsTotal"], op["numRowsUpdated"])
        for op in last_progress["stateOperators"]
    ]
    assert sorted(sizes) == [(0, 0), (3_001, 1)]


def test_group_receives_rows_and_state_in_single_chunk(spark, inbox, outputs):
    def emit_row_per_chunk(_key, chunks, _state):
        yield from (chunk.head(1)[["log_id"]] for chunk in chunks)

    inbox.add(log(n, "lane", "A", 0) for n in range(25_000))
    grouped = (
        inbox.stream().select("transaction_id", "log_id").groupBy("transaction_id")
    )
    schema = "log_id BIGINT"
    result = grouped.applyInPandasWithState(
        emit_row_per_chunk, schema, schema, "append", "NoTimeout"
    )
    drain([start_parquet_sink(result, outputs.checkpoint(), outputs.results)])
    assert spark.read.parquet(outputs.results).count() == 1


def test_out_of_range_timestamps_do_not_expire_transactions_or_fail_job(
    spark, inbox, outputs
):
    def with_arrival_time(row, ts: datetime):
        return row._replace(arrived_at=ts)

    now = datetime.now(UTC)
    valid_logs = [
        with_arrival_time(log(n, "healthy", letter, 0), now)
        for n, letter in enumerate("ABCDE")
    ]
    invalid_times = [
        now + timedelta(days=1),
        datetime(9999, 1, 1, tzinfo=UTC),
        datetime(1600, 1, 1, tzinfo=UTC),
    ]
    invalid_logs = [
        with_arrival_time(log(9, key, "A", 0), ts)
        for key, ts in zip([None, "healthy", None], invalid_times)
    ]
    query = start_correlator(inbox.stream(), SERVICE_LOGS, outputs)
    with stopping([query]):
        for batch in (valid_logs[:2] + invalid_logs, valid_logs[2:]):
            inbox.add(batch)
            query.processAllAvailable()
    assert read_summaries(spark, outputs) == {"healthy": ("complete", now, [""] * 5)}


def test_composite_keys_and_nested_payloads_round_trip_through_state(
    spark, inbox, outputs
):
    spec = CorrelationSpec(types=("TypeA", "TypeB"), key="order", topic_prefix="")
    key = F.struct("transaction_id", F.lit(2**62 + 1).alias("shop"))
    stream = inbox.stream().withColumns(
        {"order": key, "payload": F.struct("payload", "arrived_at")}
    )
    inbox.add([log(1, "t", "A", 0.000_001, "é"), log(2, "t", "B", 1, None)])
    drain([start_correlator(stream, spec, outputs)])
    (record,) = collect_dicts(spark.read.parquet(outputs.results))
    assert record["order"] == {"transaction_id": "t", "shop": 2**62 + 1}
    assert record["typea_value"] == {"payload": "é", "arrived_at": at(0.000_001)}
    assert record["typeb_value"] == {"payload": None, "arrived_at": at(1)}


def test_checkpoint_rejects_changed_event_types(inbox, outputs):
    drain([start_correlator(inbox.stream(), SERVICE_LOGS, outputs)])
    with pytest.raises(ValueError, match="other types"):
        start_correlator(
            inbox.stream(), CorrelationSpec(types=("TypeB", "TypeA")), outputs
        )


def test_out_of_order_events_within_max_delay_give_same_results(spark, inbox, outputs):
    spec = replace(SERVICE_LOGS, time="event_ts")
    max_delay = timedelta(minutes=10)
    lags = cycle(timedelta(seconds=seconds) for seconds in (600, 0, -30, 333))
    delayed = [
        row._replace(arrived_at=row.event_ts + lag)
        for row, lag in zip(case_logs(), lags)
    ]
    overdue = log(-1, "one type lost", "C", 16)._replace(arrived_at=at(616.000_001))
    for batch in split_with_overlap([*delayed, overdue, log(-2, None, "A", 5_000)], 2):
        inbox.add(batch)
        drain(
            start_out_of_order_correlator(
                inbox.stream(), spec, "arrived_at", max_delay, outputs
            )
        )
    assert read_summaries(spark, outputs) == CLOSED_CASES
    assert collect_by_key(
        spark.read.parquet(outputs.table("overdue")), "log_id"
    ).keys() == {-1}


def test_monitors_resume_without_data_loss_or_duplicates(spark, inbox, outputs):
    late, stalls, counts, latest = map(
        outputs.stage, ("late", "stalls", "counts", "latest")
    )
    for batch in split_with_overlap(case_logs(), 3):
        inbox.add(batch)
        drain(
            [
                monitors.start_late_events(inbox.stream(), SERVICE_LOGS, late),
                monitors.start_stall_warnings(inbox.stream(), SERVICE_LOGS, stalls),
                monitors.start_outcome_counts(inbox.stream(), SERVICE_LOGS, counts),
                monitors.start_latest_log_upsert(inbox.stream(), latest),
            ]
        )
    late_events = collect_by_key(spark.read.parquet(late.results), "log_id")
    assert {log_id: row["payload"] for log_id, row in late_events.items()} == {
        event.log_id: event.payload
        for t in run_reference_model(case_logs())
        for event in t.late
    }
    warnings = to_multiset(spark.read.parquet(stalls.results).select("transaction_id"))
    assert (
        warnings["slow but alive",],
        warnings["single event",],
        warnings["in order",],
    ) == (4, 1, 0)
    totals = (
        monitors.get_outcome_count_table(spark, counts.results)
        .read()
        .groupBy()
        .sum()
        .first()
    )
    assert tuple(totals) == (
        len(case_summaries("complete")),
        len(case_summaries("expired")),
    )
    latest_logs = monitors.get_latest_log_table(spark, latest.results).read()
    tied_logs = latest_logs.filter("transaction_id = 'tied times'")
    assert collect_by_key(tied_logs, "event_type")["TypeA"]["payload"] == "z"


@pytest.mark.parametrize("can_set_times", [True, False])
def test_replay_delivers_every_row_in_order(
    spark, tmp_path, monkeypatch, can_set_times
):
    if not can_set_times:
        monkeypatch.setattr(storage, "set_modified", lambda *_: False)
    batches = []

    def collect_batch(batch, _batch_id) -> None:
        batches.append(
            sorted((row["arrived_at"], row["log_id"]) for row in collect_dicts(batch))
        )

    start_query = partial(
        start_batches, checkpoint=str(tmp_path / "checkpoint"), write=collect_batch
    )
    with replaying(
        create_dataframe(spark, "service_logs", case_logs()), SERVICE_LOGS.order
    ) as replay:
        drain([start_query(replay.stream())])
    assert len(batches) == 3
    assert sum(batches, []) == sorted(
        (row.arrived_at, row.log_id) for row in case_logs()
    )


def test_micro_batch_size_stays_bounded_as_input_grows(spark, inbox, outputs):
    def collect_batch_sizes(stream, name: str) -> list[int]:
        sizes = []
        drain(
            [
                start_batches(
                    stream,
                    outputs.checkpoint(name),
                    lambda b, _: sizes.append(b.count()),
                )
            ]
        )
        return sizes

    with configured(spark, {ROWS_PER_TASK_KEY: "50"}):
        for n_batches in (3, 30):
            with replaying(spark.range(100 * n_batches), ["id"]) as replay:
                sizes = collect_batch_sizes(replay.stream(), str(n_batches))
            assert (len(sizes), sum(sizes)) == (n_batches, 100 * n_batches) and max(
                sizes
            ) <= 110
        for _ in range(3):
            inbox.add(log(n, str(n), "A", n) for n in range(100))
        assert collect_batch_sizes(inbox.stream(), "files") == [100] * 3


def test_starting_query_preserves_session_config(spark, inbox, outputs):
    original_conf = spark.conf.getAll
    drain([start_correlator(inbox.stream(), SERVICE_LOGS, outputs)])
    assert spark.conf.getAll == original_conf
