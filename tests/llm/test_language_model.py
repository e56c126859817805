"""Test HMM recursions against path enumeration, and scores against a word-count baseline."""

from __future__ import annotations

import tracemalloc
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventknit.llm import hmm
from eventknit.llm.arrays import sizes_to_bounds
from eventknit.llm.hmm import HiddenMarkovModel
from eventknit.llm.language_model import score_texts
from eventknit.llm.queries import language_model_scores
from eventknit.llm.queries_sql import WORD_COUNT_SCORES
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, run_sql, split

MODEL = HiddenMarkovModel.from_counts(np.random.default_rng(0).random((1 + 3 + 4, 3)))
SEQUENCES = [[2], [0, 1, 3, 3, 2], [1, 1, 0], [3], [0, 2, 2]]
PACKED = np.concatenate(SEQUENCES), sizes_to_bounds(
    [len(sequence) for sequence in SEQUENCES]
)


def compute_path_probabilities(sequence: list[int]) -> dict[tuple, float]:
    return {
        path: MODEL.start[path[0]]
        * np.prod([MODEL.transition[state_pair] for state_pair in pairwise(path)])
        * np.prod(MODEL.emission[sequence, path])
        for path in product(range(3), repeat=len(sequence))
    }


@pytest.mark.parametrize(("segment", "at_once"), [(99, 99), (3, 99), (2, 4), (1, 1)])
def test_likelihoods_and_expected_counts_match_path_enumeration(
    monkeypatch, segment, at_once
):
    monkeypatch.setattr(hmm, "SEGMENT_SYMBOLS", segment)
    monkeypatch.setattr(hmm, "SYMBOLS_AT_ONCE", at_once)
    counts, likelihoods = np.zeros((8, 3)), []
    for sequence in SEQUENCES:
        paths = compute_path_probabilities(sequence)
        likelihoods.append(sum(paths.values()))
        for path, probability in paths.items():
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(counts, (rows, path + path), probability / likelihoods[-1])
    assert MODEL.log10_likelihoods(*PACKED) == pytest.approx(np.log10(likelihoods))
    assert MODEL.expected_counts(*PACKED) == pytest.approx(counts, rel=1e-4)


def test_segmenting_long_sequence_preserves_results(monkeypatch):
    packed = np.random.default_rng(1).integers(4, size=20_007), sizes_to_bounds(
        [7, 20_000]
    )
    likelihoods = MODEL.log10_likelihoods(*packed)
    counts = MODEL.expected_counts(*packed)
    monkeypatch.setattr(hmm, "SEGMENT_SYMBOLS", 20_000)
    assert likelihoods == pytest.approx(MODEL.log10_likelihoods(*packed), rel=1e-12)
    assert counts == pytest.approx(MODEL.expected_counts(*packed), rel=1e-4)


def test_peak_memory_does_not_scale_with_sequence_length(monkeypatch):
    monkeypatch.setattr(hmm, "SEGMENT_SYMBOLS", 2**8)
    monkeypatch.setattr(hmm, "SYMBOLS_AT_ONCE", 2**15)

    def measure_peak_bytes(length: int) -> int:
        symbols = np.zeros(length, np.uint16)
        tracemalloc.start()
        MODEL.expected_counts(symbols, sizes_to_bounds([length]))
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(2**19) < 1.5 * measure_peak_bytes(2**16)


def test_training_increases_likelihood():
    models = [MODEL]
    for _ in range(4):
        models.append(
            HiddenMarkovModel.from_counts(models[-1].expected_counts(*PACKED))
        )
    assert (
        np.diff([model.log10_likelihoods(*PACKED).sum() for model in models]) > 0
    ).all()


def test_edge_case_scores_are_independent_of_broadcast_size(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(n, 10**n)) for n in range(5)),
    ]
    docs = documents(spark, [*enumerate(texts), (None, "no id"), (0, None)])
    results = [
        score_texts(
            docs,
            F.col("doc_id") % 4 == 1,
            n_states=3,
            n_passes=1,
            n_frequent=n_frequent,
        )
        .toPandas()
        .sort_values("doc_id")
        for n_frequent in (0, 10**6)
    ]
    assert results[0].n_tokens.tolist() == [
        1,
        *(len(split(text)) + 1 for text in texts),
        3,
    ]
    assert np.isfinite(results[0].score).all() and (results[0].score < 0).all()
    for name in ("n_known", "base_score", "score"):
        assert results[0][name].tolist() == pytest.approx(results[1][name].tolist())


@pytest.mark.parametrize("rows", [[], [(1, "two words")]])
def test_symbol_distribution_is_uniform_without_training_rows(spark, rows):
    scored = score_texts(documents(spark, rows), F.lit(True), n_passes=1).collect()
    assert [(row.n_known, round(row.perplexity)) for row in scored] == [(0, 640)] * len(
        rows
    )


def test_report_matches_reference_sql_and_beats_baseline_on_held_out_texts(
    spark, sample_dir
):
    actual = (
        language_model_scores(spark, sample_dir).toArrow().sort_by("doc_id").to_pandas()
    )
    expected = run_sql(sample_dir, WORD_COUNT_SCORES).sort_by("doc_id")
    for name in expected.column_names:
        assert actual[name].tolist() == pytest.approx(
            expected[name].to_pylist(), rel=1e-9
        )
    held_out = actual[actual.held_out]
    assert (held_out.score > held_out.base_score).mean() > 0.9
