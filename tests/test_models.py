"""Test models on held-out days and on synthetic logs with known patterns."""

from __future__ import annotations

import re
from operator import itemgetter
from random import Random

import numpy as np
import pytest

from eventknit.models.forecasts import build_first_event_features
from eventknit.models.outliers import build_transaction_features
from eventknit.plans import learning
from eventknit.plans.rules_sql import CORRELATED_LOGS, LAST_MIDNIGHT
from eventknit.sources.tables import read_table
from eventknit.spec import SERVICE_LOGS
from tests.support.awkward import awkward_tables
from tests.support.model import run_reference_model
from tests.support.tables import (
    at,
    to_multiset,
    create_dataframe,
    collect_by_key,
    log,
    run_sql,
    write_tables,
)


def query_transactions(data_dir: str, columns: str, condition: str):
    sql = f"WITH {CORRELATED_LOGS} SELECT {columns} FROM transactions WHERE {condition}"
    return run_sql(data_dir, sql)


@pytest.mark.parametrize("data", ["sample_dir", "large_sample_dir"])
def test_expiry_model_auc_beats_random_baseline(request, spark, data):
    predictions = learning.predict_expiry(
        spark, request.getfixturevalue(data)
    ).toPandas()
    closed = predictions[predictions.status != "pending"]
    is_expired = closed.status == "expired"
    u_statistic = (
        closed.p_expire.rank()[is_expired].sum()
        - is_expired.sum() * (is_expired.sum() + 1) / 2
    )
    assert u_statistic / (is_expired.sum() * (~is_expired).sum()) > 0.7


@pytest.mark.parametrize("data", ["sample_dir", "large_sample_dir"])
def test_duration_model_mae_beats_median_baseline(request, spark, data):
    data_dir = request.getfixturevalue(data)
    predictions = learning.predict_completion_time(spark, data_dir).toPandas()
    train_filter = f"status = 'complete' AND closed_at < ({LAST_MIDNIGHT})"
    median = query_transactions(data_dir, "median(duration_us)", train_filter)[0][
        0
    ].as_py()
    mae = (predictions.actual_us - predictions.predicted_us).abs().mean()
    assert mae < 0.9 * (predictions.actual_us - median).abs().mean()


def test_forecasts_cover_exactly_the_last_day(spark, awkward_dir):
    last_day_filter = f"first_ts >= ({LAST_MIDNIGHT})"
    probabilities_df = learning.predict_expiry(spark, awkward_dir).filter(
        "p_expire BETWEEN 0 AND 1"
    )
    expected = query_transactions(
        awkward_dir, "transaction_id, status", last_day_filter
    )
    assert to_multiset(probabilities_df.drop("p_expire")) == to_multiset(expected)
    durations_df = learning.predict_completion_time(spark, awkward_dir).filter(
        "predicted_us >= 0"
    )
    complete_filter = f"{last_day_filter} AND status = 'complete'"
    expected = query_transactions(
        awkward_dir, "transaction_id, duration_us", complete_filter
    )
    assert to_multiset(durations_df.drop("predicted_us")) == to_multiset(expected)


def test_first_event_features_do_not_leak_future_data(spark):
    def collect_features(logs: list, contexts: list) -> dict:
        features_df = build_first_event_features(
            create_dataframe(spark, "service_logs", logs),
            create_dataframe(spark, "txn_contexts", contexts),
        )
        return collect_by_key(features_df.drop("status", "closed_at", "duration_us"))

    first_event = log(1, "t", "A", 0, "Opened")
    initial_context = (1, "t", 1, "purchase", "web", None, at(0))
    later_event = log(2, "t", "B", 0, "ERROR")
    updated_context = (2, "t", 2, "refund", "kiosk", "s", at(0.1))
    assert collect_features(
        [first_event, later_event], [initial_context, updated_context]
    ) == collect_features([first_event], [initial_context])


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir", "large_sample_dir"])
def test_timing_profiles_form_compact_clusters(request, spark, data):
    data_dir = request.getfixturevalue(data)
    profiles = (
        learning.cluster_timing_profiles(spark, data_dir)
        .toPandas()
        .set_index("transaction_id")
    )
    sql = f"""WITH {CORRELATED_LOGS} SELECT transaction_id, event_type,
        ln(1 + (epoch_us(ts) - epoch_us(first_ts)) / 1e6) AS wait
        FROM labelled WHERE status = 'complete' AND is_new_type"""
    expected_waits = (
        run_sql(data_dir, sql)
        .to_pandas()
        .pivot(index="transaction_id", columns="event_type")
    )
    points = profiles.drop(columns="profile_no").to_numpy()
    assert len(profiles) == len(expected_waits)
    assert np.allclose(points, expected_waits.loc[profiles.index])

    cluster_ids, labels = np.unique(profiles.profile_no, return_inverse=True)
    centroids = profiles.groupby("profile_no").mean().to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(cluster_ids) <= set(range(6))
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[range(len(labels)), labels].sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


def test_template_mining_recovers_known_templates(spark, tmp_path):
    # All log messages in this test are synthetic.
    rng = Random(0)
    items = ["crate", "slip", "pallet", "ticket", "bündel"]
    locations = ["north", "south", "east", "west", "harbour"]
    payloads = [
        None,
        "",
        " \n",
        '{"code": 200}',
        "Started",
        "Stopped",
        "Paused",
        "Resumed",
    ]
    for _ in range(100):
        item, location, number = (
            rng.choice(items),
            rng.choice(locations),
            rng.randrange(999),
        )
        payloads.append(f"Sent {item} {number} through {location}.")
        payloads.append(
            f"Lock {rng.choice(['granted', 'refused'])} after {number / 8} ms"
        )
        payloads.append(
            f"Failed\n  at {location}.step(line {number})\n  at {location}.step(line 1)"
        )
    rows = [
        log(number, "t", "A", 0, payload) for number, payload in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path, service_logs=rows + rows[:50])
    templates_df = learning.mine_log_templates(spark, data_dir)
    counts = {
        template: row["n_lines"]
        for template, row in collect_by_key(templates_df, "template").items()
    }
    n_granted = sum(payload.startswith("Lock granted") for payload in payloads[1:])
    assert counts == {
        "Sent <*> <num> through <*>.": 100,
        "Lock granted after <num> ms": n_granted,
        "Lock refused after <num> ms": 100 - n_granted,
        "Failed": 100,
        "at <*>.step(line <num>)": 200,
        **dict.fromkeys(["Started", "Stopped", "Paused", "Resumed"], 1),
    }


def test_templates_are_mined_per_service_on_sparse_logs(spark, tmp_path):
    rng = Random(0)
    words = [consonant + vowel for consonant in "bdfgk" for vowel in "aeiou"]
    static_lines = {
        "A": "Order accepted",
        "B": "Order priced",
        "C": "Order refused",
        "D": "Order shipped",
    }
    variable_lines = [
        ("E", "Moved {} from {} to {} for {}".format(*rng.choices(words, k=4)))
        for _ in range(60)
    ]
    rows = [
        log(n, "t", type_code, 0, payload)
        for n, (type_code, payload) in enumerate(
            [*variable_lines, *static_lines.items()]
        )
    ]
    templates_df = learning.mine_log_templates(
        spark, write_tables(tmp_path, service_logs=rows)
    )
    assert collect_by_key(templates_df, "template").keys() == {
        *static_lines.values(),
        "Moved <*> from <*> to <*> for <*>",
    }


def test_templates_cover_all_edge_case_log_lines(spark, awkward_dir):
    payloads = [
        row.payload for row in set(awkward_tables()["service_logs"]) if row.payload
    ]
    lines = [
        line
        for payload in payloads
        if payload.lstrip()[0] != "{"
        for line in payload.splitlines()
    ]
    templates = learning.mine_log_templates(spark, awkward_dir).collect()
    assert sum(row.n_lines for row in templates) == len(
        [line for line in lines if line.strip()]
    )
    for row in templates:
        literal_parts = re.split(r"<\*>|<num>|<id>", row.template)
        assert re.fullmatch(".+".join(map(re.escape, literal_parts)), row.example)


def test_transaction_features_match_reference_model_on_edge_cases(spark, awkward_dir):
    logs = awkward_tables()["service_logs"]
    now = max(row.arrived_at for row in logs)
    features_df = build_transaction_features(
        read_table(spark, awkward_dir, "service_logs"), SERVICE_LOGS
    )
    get_features = itemgetter("type_order", "n_repeats", "n_late", "log_bytes")
    assert {
        key: get_features(row) for key, row in collect_by_key(features_df).items()
    } == {
        t.key: (
            ">".join(t.slots),
            len(t.accepted) - len(t.slots),
            len(t.late),
            sum(len((event.payload or "").encode()) for event in t.accepted),
        )
        for t in run_reference_model(logs)
        if t.closed_at(now)
    }


def test_records_can_be_found_by_template(spark, tmp_path):
    items = ["crate", "slip", "pallet", "ticket"]
    logs = [
        log(n, item, "A", 0, f"Cannot lock {item} {n}") for n, item in enumerate(items)
    ]
    logs += [
        log(8, "slip", "A", 1, "Fine"),
        log(9, "other", "A", 0, "Oh\nCannot lock door 7"),
    ]
    data_dir = write_tables(tmp_path, service_logs=logs)
    templates_df = learning.mine_log_templates(spark, data_dir)
    target_template_df = templates_df.filter("template = 'Cannot lock <*> <num>'")
    matched_df = learning.index_records_by_template(spark, data_dir).join(
        target_template_df, "template_id", "semi"
    )
    assert collect_by_key(matched_df).keys() == {"crate", "pallet", "ticket", "other"}


def test_flags_single_outlier_in_small_dataset(spark, tmp_path):
    logs = [
        log(5 * n + step, f"usual {n}", "ABCDE"[step], step)
        for n in range(20)
        for step in range(5)
    ]
    logs += [
        log(-1 - step, "odd", "EDCBA"[step], 100 * step, "x" * 9_000)
        for step in range(5)
    ]
    outliers_df = learning.flag_unusual_transactions(
        spark, write_tables(tmp_path, service_logs=logs)
    )
    assert collect_by_key(outliers_df).keys() == {"odd"}


def test_injected_outliers_rank_highest_with_expected_reasons(spark, tmp_path):
    scenarios = {f"usual {n}": ("ABCDE", 1, "ok") for n in range(400)}
    scenarios |= {f"import {n}": ("ABCDE", 90, "ok") for n in range(200)}
    scenarios |= {
        "reversed": ("EDCBA", 1, "ok"),
        "slow": ("ABCDE", 90, "ok"),
        "wordy": ("ABCDE", 1, "x" * 9_000),
        "stutter": ("AABCDE", 1, "ok"),
    }
    logs, contexts = [], []
    for key, (type_codes, gap_seconds, payload) in scenarios.items():
        flow = "import" if key.startswith("import") else "purchase"
        contexts.append((len(contexts), key, 1, flow, "web", None, at(0)))
        for step, type_code in enumerate(type_codes):
            logs.append(log(len(logs), key, type_code, step * gap_seconds, payload))
    data_dir = write_tables(tmp_path, service_logs=logs, txn_contexts=contexts)
    outliers = collect_by_key(learning.flag_unusual_transactions(spark, data_dir))
    assert {key: row["main_reason"] for key, row in outliers.items()} == {
        "reversed": "type_order",
        "slow": "longest_wait_seconds",
        "wordy": "log_bytes",
        "stutter": "n_repeats",
    }
    by_rank = sorted(outliers.values(), key=lambda row: row["rank_no"])
    assert [row["rank_no"] for row in by_rank] == [1, 2, 3, 4]
    assert by_rank == sorted(by_rank, key=lambda row: -row["score"])
