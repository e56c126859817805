"""Test the scalable operators for large groups against naive reference implementations."""

from __future__ import annotations

import math
from random import Random

from pyspark.sql import functions as F

from eventknit.operators import enrich, sequences, skew
from eventknit.operators.contexts import with_active_deployment
from eventknit.operators.links import find_connected_components, resolve_roots
from eventknit.operators.quantiles import exact_percentiles
from eventknit.sources.tables import read_table
from tests.support.tables import to_multiset


def test_sliced_windows_match_unsliced_windows(spark):
    rng = Random(0)
    df = spark.createDataFrame(
        [
            (rng.choice(["a", "b", None]), n, rng.randrange(-99, 999))
            for n in range(500)
        ],
        "key STRING, n BIGINT, value BIGINT",
    )
    measures = {
        "total": sequences.sum_preceding("value"),
        "bits": sequences.bit_or_preceding(
            F.expr("shiftleft(1L, int(abs(value) % 60))")
        ),
        "peak": sequences.max_preceding("value"),
        "before": sequences.lag_monotonic(F.struct("n", "value")),
        "after": sequences.lead_monotonic("n"),
    }
    unsliced_df = sequences.with_running_measures(df, ["key"], ["n"], None, **measures)
    sliced_df = sequences.with_running_measures(
        df, ["key"], ["n"], F.floor(F.col("n") / 7), **measures
    )
    assert sliced_df.orderBy("n").collect() == unsliced_df.orderBy("n").collect()


def test_percentiles_are_exact(spark):
    rng = Random(0)
    groups = {
        "single": [5],
        "ties": [0] * 70 + [1] * 30,
        "signs": [rng.randint(-(10**9), 10**9) for _ in range(333)],
        None: [2**62 + rng.randrange(50) for _ in range(201)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percentiles = {f"p{p}": p for p in (1, 50, 70, 71, 100)}
    df = spark.createDataFrame(rows, "key STRING, value BIGINT")
    actual_df = exact_percentiles(df, ["key"], "value", percentiles).select(
        "key", *percentiles
    )
    assert set(to_multiset(actual_df)) == {
        (
            key,
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    }


def test_non_broadcast_lookups_match_broadcast_lookups(spark, awkward_dir, monkeypatch):
    logs_df = read_table(spark, awkward_dir, "service_logs")
    instances_df = read_table(spark, awkward_dir, "service_instances")

    def run_lookups() -> list:
        return [
            to_multiset(enrich.enrich(logs_df, instances_df, "instance_id")),
            to_multiset(
                enrich.filter_by_keys(
                    logs_df, instances_df.select("instance_id"), "instance_id"
                )
            ),
            to_multiset(
                with_active_deployment(
                    logs_df, read_table(spark, awkward_dir, "deployments"), "event_ts"
                )
            ),
        ]

    broadcast_results = run_lookups()
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert not skew.fits_broadcast(instances_df)
    assert run_lookups() == broadcast_results
    assert (
        broadcast_results[0].total() == broadcast_results[2].total() == logs_df.count()
    )


def test_resolve_roots_matches_naive_traversal(spark):
    rng = Random(0)
    parents = {
        n: rng.choice([None, -1, *rng.sample(range(300), 20)]) for n in range(300)
    }
    parents |= {n: n - 1 for n in range(1_000, 1_600)} | {2_000: 2_000, 2_001: 2_000}

    def find_root(node: int) -> tuple:
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = resolve_roots(
        spark.createDataFrame(list(parents.items()), "node INT, parent INT")
    )
    assert to_multiset(roots_df) == {(node, *find_root(node)): 1 for node in parents}


def test_connected_components_match_naive_set_union(spark):
    rng = Random(0)
    path = rng.sample(range(1_000, 1_200), 200)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)]
    edges += [
        *zip(path, path[1:]),
        *((9_000, n) for n in range(2_000, 4_000)),
        (5_000, 5_000),
    ]
    components: dict[int, set] = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    actual_df = find_connected_components(spark.createDataFrame(edges, "a INT, b INT"))
    assert to_multiset(actual_df) == {
        (node, min(component)): 1 for node, component in components.items()
    }
