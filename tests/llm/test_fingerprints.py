"""Tests for closed syncmer selection and fingerprint-based detection of shared passages."""

from __future__ import annotations

import numpy as np
import pytest

from eventknit.llm.arrays import GOLDEN_GAMMA
from eventknit.llm.fingerprints import (
    KMER_SIZE,
    SMER_SIZE,
    unpack_anchors,
    compare_fingerprints,
    fingerprint,
    fingerprint_documents,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, table


def closed_syncmers(data: bytes) -> list[int]:
    def hash_smer(start: int) -> int:
        value = int.from_bytes(data[start : start + SMER_SIZE], "little")
        return (value * int(GOLDEN_GAMMA) << 64 - 8 * SMER_SIZE) % 2**64 >> 32

    hashes = [hash_smer(start) for start in range(len(data))]
    windows = (
        hashes[start : start + KMER_SIZE - SMER_SIZE + 1]
        for start in range(len(data) - KMER_SIZE + 1)
    )
    return [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]


def test_anchors_match_closed_syncmers(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(n, n)) for n in (4, 6, 9, 300, 300, 50_000)),
    ]
    fingerprints_df = fingerprint_documents(
        documents(spark, [(None, text) for text in texts])
    )
    hash_by_kmer = {}
    for text, (anchors,) in zip(
        texts,
        fingerprints_df.select(unpack_anchors("fingerprint")).collect(),
        strict=True,
    ):
        data, offsets = (text or "").encode(), [anchor.offset for anchor in anchors]
        assert offsets == (closed_syncmers(data) or [0])
        assert (np.diff(offsets) <= KMER_SIZE - SMER_SIZE).all()
        assert all(
            hash_by_kmer.setdefault(data[start : start + KMER_SIZE], value) == value
            for start, value in anchors
        )


def test_detects_shared_passages_at_shifted_offsets(spark):
    passage = " ".join(generate_words(1, 400))
    other = " ".join(generate_words(2, 400))
    pairs = [
        (passage, passage),
        (passage, other + passage),
        (passage, other),
        (None, ""),
        ("a", "b"),
    ]
    comparisons_df = table(spark, "a string, b string", pairs).select(
        compare_fingerprints(fingerprint("a"), fingerprint("b"))
    )
    identical, shifted, unrelated, empty, short = (
        row[0] for row in comparisons_df.collect()
    )
    assert (identical.likeness, identical.shift, empty.likeness) == (1, 0, 1)
    assert shifted.likeness == pytest.approx(0.5, abs=0.1)
    assert (shifted.shift, shifted.n_aligned) == (
        len(other.encode()),
        identical.n_aligned,
    )
    assert tuple(unrelated) == tuple(short) == (0, None, 0)


def test_accepts_empty_table_and_rejects_invalid_lengths(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="less than k"):
        fingerprint("text", k=8, s=8)
