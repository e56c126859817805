"""Test sketch estimates and sampling against exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pyarrow.parquet as pq
import pytest

from eventknit.plans import records, sketches
from eventknit.sources.tables import table_path
from tests.support.model import run_reference_model
from tests.support.tables import Log, collect_dicts, collect_by_key, log, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a dataset with enough IDs and gaps to force the sketches into estimation mode.

    Includes IDs above and below the heavy-hitter threshold.
    """
    rng = Random(0)
    events = [(f"t{n}", "A", 0) for n in range(70_000)]
    events += [(f"t{n}", "B", rng.expovariate(0.01)) for n in range(10_000, 80_000)]
    events += [("heavy", "C", 0)] * 1_430 + [("light", "C", 0)] * 700
    rows = [
        log(log_id, *event)
        for log_id, event in enumerate(rng.sample(events, len(events)))
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), service_logs=rows)


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def logs(data_dir) -> list[Log]:
    return [
        Log(**row)
        for row in pq.read_table(table_path(data_dir, "service_logs")).to_pylist()
    ]


@pytest.fixture(scope="module")
def histories(logs) -> list[list[Log]]:
    return [t.accepted + t.late for t in run_reference_model(logs)]


def test_approx_active_transactions(spark, data_dir, histories):
    ids_by_period = defaultdict(set)
    for event in (event for history in histories for event in history):
        hour = event.arrived_at.replace(minute=0, second=0, microsecond=0)
        for period in (("hour", hour), ("day", hour.replace(hour=0)), ("all", None)):
            ids_by_period[period].add(event.transaction_id)
    rows = collect_dicts(sketches.approx_active_transactions(spark, data_dir))
    assert len(rows) == len(ids_by_period)
    for row in rows:
        exact_count = len(ids_by_period[row["grain"], row["period_start"]])
        assert row["est_transactions"] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_type_overlap(spark, data_dir, histories):
    ids = defaultdict(lambda: defaultdict(set))
    for event in (event for history in histories for event in history):
        ids[event.arrived_at.date()][event.event_type].add(event.transaction_id)
    rows = sketches.approx_type_overlap(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (day, *pair) for day in ids for pair in combinations(sorted(ids[day]), 2)
    )
    for day, type_a, type_b, est_intersection, est_union in rows:
        exact_union = len(ids[day][type_a] | ids[day][type_b])
        tolerance = max(0.05 * exact_union, 2)
        assert (
            abs(est_intersection - len(ids[day][type_a] & ids[day][type_b]))
            <= tolerance
        )
        assert abs(est_union - exact_union) <= tolerance
        assert 0 <= est_intersection <= est_union


def test_approx_gap_quantiles(spark, data_dir, histories):
    gaps = defaultdict(list)
    for history in histories:
        seen_types = {history[0].event_type}
        for previous, event in pairwise(history):
            if event.event_type not in seen_types:
                gap = event.arrived_at - previous.arrived_at
                gaps[event.event_type].append(gap // gap.resolution)
                seen_types.add(event.event_type)
    rows = sketches.approx_gap_quantiles(spark, data_dir).collect()
    assert len(rows) == 4 * len(gaps)
    for event_type, per_mille, n_gaps, gap_us in rows:
        values = sorted(gaps[event_type])
        min_rank = bisect_left(values, gap_us) + 1
        max_rank = bisect_right(values, gap_us)
        tolerance = n_gaps / 2000 + 1
        assert n_gaps == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= n_gaps * per_mille / 1000 <= max_rank + tolerance


def test_approx_heavy_transactions(spark, data_dir, logs):
    keyed_logs = [row for row in logs if row.transaction_id is not None]
    day_counts = Counter(row.arrived_at.date() for row in keyed_logs)
    key_counts = Counter(
        (row.arrived_at.date(), row.transaction_id) for row in keyed_logs
    )
    rows = sketches.approx_heavy_transactions(spark, data_dir).collect()
    heavy_hitters = {
        (day, key)
        for (day, key), n in key_counts.items()
        if n >= 0.01 * day_counts[day]
    }
    assert heavy_hitters
    assert heavy_hitters <= {row[:2] for row in rows}
    for day, key, est_rows, n_day_rows in rows:
        assert n_day_rows == day_counts[day]
        assert (
            abs(est_rows - key_counts[day, key])
            <= 0.005 * n_day_rows
            <= key_counts[day, key]
        )


def test_sampling_preserves_whole_transactions(spark, data_dir, logs):
    now = max(row.arrived_at for row in logs)
    sample = collect_by_key(
        records.sample_whole_transactions(spark, data_dir), "log_id"
    )
    sampled_ids = {row["transaction_id"] for row in sample.values()}
    complete = [t for t in run_reference_model(logs) if t.status(now) == "complete"]
    sampled_complete = [t for t in complete if t.key in sampled_ids]
    assert (
        abs(len(sampled_complete) - len(complete) / 10)
        <= 1.2 * math.sqrt(len(complete)) + 1
    )
    weighted = [(t, 10) for t in sampled_complete] + [
        (t, 1) for t in run_reference_model(logs) if t.status(now) == "expired"
    ]
    assert {
        log_id: (row["payload"], row["weight"]) for log_id, row in sample.items()
    } == {
        event.log_id: (event.payload, weight)
        for t, weight in weighted
        for event in t.accepted
    }
