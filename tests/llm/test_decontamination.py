"""Test suffix arrays and contamination detection against brute-force implementations."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventknit.llm.decontamination import find_contamination, remove_contaminated
from eventknit.llm.queries import benchmark_overlap
from eventknit.llm.queries_sql import BENCHMARK_OVERLAP
from eventknit.llm.suffix_array import SuffixArray
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, run_sql, table
from tests.support.tables import to_multiset, collect_dicts

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def longest_matches(text: str | None, item: str | None, window: int) -> list[tuple]:
    words = tokenize(text)
    item_words = tokenize(item)
    matches = []
    last_end = 0
    for start in range(len(words)):
        lengths = [
            next(
                n
                for n, (a, b) in enumerate(
                    zip([*words[start:], 0], [*item_words[item_start:], 1])
                )
                if a != b
            )
            for item_start in range(len(item_words))
        ]
        longest = max(lengths, default=0)
        if (
            longest >= max(1, min(window, len(item_words)))
            and start + longest > last_end
        ):
            matches.append((start, longest, lengths.index(longest)))
            last_end = start + longest
    return matches


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(tokens):
    tokens = [*tokens, 3]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert SuffixArray(np.array(tokens)).order.tolist() == expected


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 500, "benchmark_bytes": 200}])
def test_find_contamination_matches_brute_force(spark, limits):
    rng = Random(1)

    def generate_text(word_limit: int) -> str:
        return "".join(
            rng.choices(["a ", "A, ", "b-", "é\n", "c_"], k=rng.randrange(word_limit))
        )

    items = [(n, generate_text(14)) for n in range(5, 17)] + [
        (1, None),
        (2, "!"),
        (3, "ha " * 9),
    ]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(60) for _ in range(60))] * 2
    docs = documents(spark, [(None, text) for text in texts])
    benchmark = table(spark, ITEM_SCHEMA, items + items[:2])
    expected = []
    for text in texts:
        matches = sorted(
            (start, length, str(item_id), item_start)
            for item_id, item in items
            for start, length, item_start in longest_matches(text, item, 4)
        )
        n_hit = len(
            {
                start + offset
                for start, length, *_ in matches
                for offset in range(length)
            }
        )
        expected.append(
            (len(tokenize(text)), n_hit, sorted({m[2] for m in matches}), matches)
        )
    rows = find_contamination(docs, benchmark, window=4, **limits).collect()
    actual = [
        (row.n_words, row.n_hit, row.item_ids, [*map(tuple, row.matches)])
        for row in rows
    ]
    assert sorted(actual) == sorted(expected)


def test_removes_documents_with_at_least_five_percent_overlap(spark):
    item = generate_words(0, 13)
    pad_sizes = {1: 247, 2: 248, None: 0, 3: 300_000}
    docs = documents(
        spark, [(n, " ".join(["pad"] * size + item)) for n, size in pad_sizes.items()]
    )
    benchmark = table(spark, ITEM_SCHEMA, [(None, " ".join(item))])
    assert to_multiset(remove_contaminated(docs, benchmark)) == to_multiset(
        docs.filter("doc_id > 1")
    )
    rows = collect_dicts(find_contamination(docs, benchmark))
    assert [(row["n_hit"], row["item_ids"]) for row in rows] == [(13, [])] * 4


def test_empty_tables(spark):
    docs = documents(spark, [(1, "text")])
    assert to_multiset(
        remove_contaminated(docs, table(spark, ITEM_SCHEMA, []))
    ) == to_multiset(docs)
    assert (
        find_contamination(
            documents(spark, []), table(spark, ITEM_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    assert to_multiset(benchmark_overlap(spark, sample_dir)) == to_multiset(expected)
