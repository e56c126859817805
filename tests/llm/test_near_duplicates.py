"""Test ProbMinHash signatures against exact similarity, and clusters against all-pairs comparison."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventknit.llm import near_duplicates
from eventknit.llm.near_duplicates import (
    find_duplicate_clusters,
    remove_near_duplicates,
)
from eventknit.llm.probminhash import Shingles
from tests.llm.support import EDGE_CASE_TEXTS, block, documents, generate_words
from tests.support.tables import to_multiset


def compute_shingle_weights(text: str | None, n_words: int) -> dict:
    words = (text or "").encode().lower().split()
    counts = Counter(
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words, 0) + 1)
    )
    return {shingle: 1 + math.log(n) for shingle, n in counts.items()}


def similarity(x: dict, y: dict) -> float:
    pairs = Counter((x.get(j, 0), y.get(j, 0)) for j in x | y)
    return sum(
        1 / sum(n * max(a / x[i], b / y[i]) for (a, b), n in pairs.items())
        for i in x.keys() & y
    )


def compute_cluster_labels(
    texts: dict, n_words: int = 5, threshold: float = 0.8
) -> dict:
    weights, labels = {
        n: compute_shingle_weights(text, n_words) for n, text in texts.items()
    }, {n: n for n in texts}
    for a, b in combinations(texts, 2):
        if (
            labels[a] != labels[b]
            and similarity(weights[a], weights[b]) >= threshold - 1e-9
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {n: low if label == high else label for n, label in labels.items()}
    return labels


@settings(deadline=None)
@given(st.lists(st.text("aAb ", max_size=40), min_size=2, max_size=8))
def test_similarity_and_pruned_clustering_match_brute_force(texts):
    shingles = Shingles.of(block(*texts), 1)
    exact = similarity(
        compute_shingle_weights(texts[0], 1), compute_shingle_weights(texts[1], 1)
    )
    assert shingles.similarity(0, 1) == pytest.approx(exact)
    expected = compute_cluster_labels(dict(enumerate(texts)), 1, 0.6)
    assert shingles.classes(range(len(texts)), 0.6).tolist() == list(expected.values())


def test_register_match_rate_approximates_weighted_similarity():
    texts = "a " * 400 + "b c d", "a b c " + "d " * 400 + "e"
    shingles = Shingles.of(block(*texts, " ".join(generate_words(0, 3_000))), 1)
    registers = shingles.signatures(4_096)
    assert shingles.similarity(0, 1) < 0.5
    assert (registers[0] == registers[1]).mean() == pytest.approx(
        shingles.similarity(0, 1), abs=0.03
    )
    assert (Shingles.of(block(texts[1]), 1).signatures(4_096)[0] == registers[1]).all()


@pytest.mark.parametrize("tile_bytes", [2**21, 6_000])
def test_clusters_match_all_pairs_comparison(spark, tile_bytes):
    rng = Random(3)

    def mutate_words(words: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    variants = [
        mutate_words(generate_words(0, 150), rng.randrange(6)) for _ in range(40)
    ]
    variants += [mutate_words(words, 1) for words in variants]
    sliding_windows = [
        generate_words(1, 400)[start : start + 100] for start in range(0, 300, 8)
    ]
    shared_prefix = [
        generate_words(2, 60) + generate_words(10 + n, n) for n in range(5, 40)
    ]
    near_threshold = [
        generate_words(3, 8),
        generate_words(3, 9),
        generate_words(4, 7),
        generate_words(4, 8),
    ]
    corpus = [
        " ".join(words)
        for words in variants + sliding_windows + shared_prefix + near_threshold
    ] + EDGE_CASE_TEXTS * 2
    texts = dict(zip(rng.sample(range(-900, 900), len(corpus)), corpus))
    docs = documents(
        spark, [*texts.items(), *list(texts.items())[:9], (None, corpus[0])]
    )
    actual = find_duplicate_clusters(docs, tile_bytes=tile_bytes).collect()
    assert sorted(map(tuple, actual)) == sorted(compute_cluster_labels(texts).items())


def test_keeps_one_unmodified_row_per_cluster(spark):
    long_text = " ".join(generate_words(0, 60_000))
    expected = [
        (1, long_text),
        (5, "hot"),
        (3, "a"),
        (None, "hot"),
        (None, "hot"),
        (4, None),
    ]
    duplicates = [
        (2, long_text + " more"),
        (3, "b"),
        (4, None),
        *((n, "hot") for n in range(6, 1_500)),
    ]
    actual = remove_near_duplicates(documents(spark, duplicates + expected))
    assert to_multiset(actual) == to_multiset(documents(spark, expected))


def test_skewed_doc_id_keeps_tiles_bounded_without_losing_matches(spark, monkeypatch):
    class SizeLimitedShingles(Shingles):
        @classmethod
        def of(cls, texts, n_words):
            if len(texts) > 20:
                raise MemoryError(f"a tile of {len(texts)} texts")
            return Shingles.of(texts, n_words)

    def verify_tiles_with_limit(tile_rows, similarity):
        monkeypatch.setattr(near_duplicates, "Shingles", SizeLimitedShingles)
        return original_verify_tiles(tile_rows, similarity)

    original_verify_tiles = near_duplicates._verify_tiles
    monkeypatch.setattr(near_duplicates, "_verify_tiles", verify_tiles_with_limit)
    *hot_key_texts, repeated, singleton = (
        " ".join(generate_words(seed, 30)) for seed in range(1_500)
    )
    rows = (
        [(0, text) for text in hot_key_texts]
        + [(5, repeated)] * 1_500
        + [(9, singleton)]
    )
    rows += [
        (1, hot_key_texts[7] + " more"),
        (2, hot_key_texts[8] + " more"),
        (6, repeated + " more"),
    ]
    expected = [(0, min(hot_key_texts)), (5, repeated), (9, singleton)]
    assert to_multiset(remove_near_duplicates(documents(spark, rows))) == to_multiset(
        documents(spark, expected)
    )
