"""Tests for source mixing: target allocation, permutations and token counts in output blocks."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventknit.llm import mixing
from eventknit.llm.mixing import mix_sources, permute, allocate_by_weight
from eventknit.llm.queries import source_weights
from tests.llm.support import documents, inject_task_failures
from tests.support.tables import to_multiset, collect_dicts


def test_allocation_redistributes_excess_from_capped_sources():
    assert allocate_by_weight(100, [5, 2, 1], [999] * 3) == [62.5, 25, 12.5]
    assert allocate_by_weight(100, [5, 2, 1, 1], [10, 40, 999, 0]) == [10, 40, 50, 0]
    assert allocate_by_weight(100, [1, 0], [30, 999]) == [30, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_each_key_selects_a_permutation(size):
    orders = [
        permute(np.arange(size), np.full(size, size), np.full(size, key))
        for key in (-7, 2**62)
    ]
    assert all(sorted(order) == list(range(size)) for order in orders)
    assert size < 16 or (orders[0] != orders[1]).mean() > 0.7


def test_block_tokens_match_usage_report(spark):
    sources = ["hot", "hot", "hot", "Z", "é", "hot", None]
    doc_specs = [(n, n * 7 % 50, sources[n % 7]) for n in range(140)]
    doc_specs += [
        (None, 9, "Z"),
        (500, 3_000, "hot"),
        (501, 11, "scarce"),
        (502, 0, "void"),
    ]
    rows = [
        (n, "\t".join(f"{n}:{i}" for i in range(size)) or None, name)
        for n, size, name in doc_specs
    ]
    docs = documents(spark, rows + rows[:9])
    layout = {"block_tokens": 16, "shard_blocks": 50}
    mix = mix_sources(docs, source_weights, **layout)
    usage, blocks = mix.usage().toArrow(), collect_dicts(mix.blocks())
    assert to_multiset(
        mix_sources(inject_task_failures(docs), source_weights, **layout).usage()
    ) == to_multiset(usage)

    usage = usage.to_pylist()
    assert Counter(
        (row["doc_id"], row["size"], row["source"]) for row in usage
    ) == Counter(doc_specs)
    targets = {row["source"]: row["target"] for row in usage}
    limits = {row["source"]: 3 * row["source_size"] for row in usage}
    capped = {name: limits[name] for name in ("Z", "scarce", "void", "é")}
    remaining = sum(size for _, size, _ in doc_specs) - sum(capped.values())
    assert targets == pytest.approx(
        capped | {"hot": remaining * 2 / 3, None: remaining / 3}
    )
    for name, target in targets.items():
        n_tokens = sum(block["n_tokens"] for block in blocks if block["source"] == name)
        assert n_tokens == round(target)

    token_counts = Counter(token for block in blocks for token in block["text"].split())
    for row in usage:
        occurrences = [token_counts[f"{row['doc_id']}:{i}"] for i in range(row["size"])]
        epochs = row["target"] / max(row["source_size"], 1)
        assert sum(occurrences) == row["taken"]
        assert set(occurrences) <= {np.floor(epochs), np.ceil(epochs)}
    assert all(
        len(block["text"].split()) == block["n_tokens"] <= 16 for block in blocks
    )
    assert (
        max(
            Counter(
                block["source"] for block in blocks if block["n_tokens"] < 16
            ).values()
        )
        <= 3
    )
    assert sorted(block["slot"] for block in blocks if block["shard"] == 0) == list(
        range(50)
    )
    assert len({block["source"] for block in blocks if block["shard"] == 1}) >= 4


def test_splitting_source_shards_across_tasks_preserves_results(spark, monkeypatch):
    docs = documents(
        spark, [(n, "word " * n, "hot" if n % 3 else None) for n in range(40)]
    )

    def collect_pieces() -> pa.Table:
        mix = mix_sources(docs, {"hot": 1, None: 2}, block_tokens=8, shard_blocks=5)
        return mix.pieces.toArrow().flatten()

    single_slice_pieces = collect_pieces()
    monkeypatch.setattr(mixing, "SHARDS_PER_SLICE", 3)
    assert len(single_slice_pieces["shard"].unique()) > 15
    assert to_multiset(collect_pieces()) == to_multiset(single_slice_pieces)


def test_deduplicates_heavily_repeated_row(spark):
    docs = documents(
        spark, [(0, "a b", "web")] * 2_000 + [(0, "c", "web"), (1, "d", "web")]
    )
    (block,) = mix_sources(docs, {"web": 1}).blocks().collect()
    assert sorted(block.text.split("\n")) == ["a b", "c", "d"]
