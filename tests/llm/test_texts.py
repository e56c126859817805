"""Test TextBlock tokenization against a regex-based reference implementation."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from eventknit.llm.texts import TextBlock
from tests.llm.support import split

TEXTS = st.lists(
    st.none() | st.text("abZ é\x00\t\n \U0001f600", max_size=40), max_size=8
)


@settings(deadline=None)
@given(texts=TEXTS, block_bytes=st.integers(1, 400))
def test_words_and_hashes_are_independent_of_block_size(texts, block_bytes):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    actual, hashes = [], set()
    for block in TextBlock.of(column).blocks(block_bytes):
        words = block.words()
        decoded = [word.decode() for word in words.to_arrow().to_pylist()]
        actual += [decoded[start:stop] for start, stop in pairwise(words.bounds)]
        hashes |= set(zip(decoded, words.hashes()))
    assert actual == [split(text) for text in texts]
    assert len(hashes) == len(dict(hashes)) == len(set(dict(hashes).values()))
