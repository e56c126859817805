"""Test substring deduplication against a brute-force index of all word n-grams."""

from __future__ import annotations

from collections import Counter
from random import Random

from eventknit.llm import substrings
from eventknit.llm.queries import repeated_passages
from eventknit.llm.queries_sql import REPEATED_PASSAGES
from eventknit.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    run_sql,
    split,
    inject_task_failures,
)
from tests.support.tables import to_multiset, collect_by_key


def brute_force(rows: list[tuple], window_size: int) -> Counter:
    def build_ngrams(words: list[str]) -> list[tuple]:
        return list(zip(*(words[offset:] for offset in range(window_size))))

    min_doc_ids, rows_with_id = {}, [row for row in rows if row[0] is not None]
    for doc_id, text in sorted(rows_with_id, key=lambda row: -row[0]):
        min_doc_ids |= dict.fromkeys(build_ngrams(split(text)), doc_id)
    results = Counter()
    for doc_id, text in rows:
        words = split(text)
        starts = [
            i
            for i, ngram in enumerate(build_ngrams(words))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results[doc_id, len(words), len(removed), deduplicated_text] += 1
    return results


def test_dense_overlaps_and_edge_cases_match_brute_force_under_task_failures(spark):
    rng = Random(2)
    texts = [
        " ".join(rng.choices("aAbé", [5, 1, 3, 1], k=rng.randrange(30)))
        for _ in range(90)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab c d e f g",
        "a bc d e f g",
        *texts[:9],
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        *rows[:5],
        (None, texts[0]),
        (None, "p q r s t u v"),
        (900, "p q r s t u v"),
        (900, "a"),
    ]
    docs = inject_task_failures(documents(spark, rows))
    actual = remove_repeated_passages(docs, window=6, shard_bytes=2_000)
    assert to_multiset(actual.drop("repeats")) == brute_force(rows, 6)


def test_long_passage_is_reported_as_single_span_with_source(spark):
    passage = generate_words(0, 50_000)
    words_by_id = {
        7: [*generate_words(1, 5), *passage],
        8: [*generate_words(2, 20), *passage],
        9: passage[:12],
    }
    docs = documents(
        spark, [(doc_id, "\n".join(words)) for doc_id, words in words_by_id.items()]
    )
    actual = collect_by_key(remove_repeated_passages(docs), "doc_id")
    span = {"start": 20, "length": 50_000, "source_doc": 7, "source_start": 5}
    assert {doc_id: row["repeats"] for doc_id, row in actual.items()} == {
        7: [],
        8: [span],
        9: [],
    }


def test_duplicate_rows_are_distributed_across_shards_and_preserved(spark, monkeypatch):
    def read_shard_with_limit(shard):
        if len(shard) > 1_200:
            raise MemoryError(f"a shard of {len(shard)} rows")
        return original_read_shard(shard)

    original_read_shard = substrings._read_shard
    monkeypatch.setattr(substrings, "_read_shard", read_shard_with_limit)
    rows = [(5, "a b c d e")] * 2_003 + [(None, None)] * 1_999
    rows += [(1, "a b c"), (5, "x y z"), (9, "c d e x y z"), (None, "a b c")]
    actual = remove_repeated_passages(
        documents(spark, rows), window=3, shard_bytes=6_000
    )
    assert to_multiset(actual.drop("repeats")) == brute_force(rows, 3)


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample_dir):
    assert to_multiset(repeated_passages(spark, sample_dir)) == to_multiset(
        run_sql(sample_dir, REPEATED_PASSAGES)
    )
