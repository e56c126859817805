"""Text blocks stored as flat UTF-8 buffers, with word tokenization and block-wise Arrow UDFs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventknit.llm.arrays import (
    iter_batch_ranges,
    to_binary_array,
    sizes_to_bounds,
    hash_spans,
    unpack_binary_array,
)

# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_BYTES = 2**18
# Per-row overhead added to each text's size. This limits the number of texts in a block.
ROW_BYTES = 64


def build_byte_class_table(byte_class: bytes) -> bytes:
    """Build a lookup table indicating whether each byte value matches the regex `byte_class`."""
    return bytes(
        re.fullmatch(byte_class, bytes([byte])) is not None for byte in range(256)
    )


# Every byte of a non-ASCII character is above 0x7F, so these classes never split a character.
NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")
PUNCTUATION = build_byte_class_table(rb"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]")


@dataclass(frozen=True)
class WordBlock:
    """A tokenized block. `letters` holds the concatenated word bytes, delimited by `offsets`.

    Text `i` contains the words from `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    letters: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.letters, self.offsets[:-1], np.diff(self.offsets))

    def to_arrow(self) -> pa.Array:
        return to_binary_array(self.letters, self.offsets)


@dataclass(frozen=True)
class TextBlock:
    """Texts in a contiguous buffer: text `i` is `data[bounds[i] : bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBlock:
        return cls(*unpack_binary_array(column, np.uint8))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def blocks(self, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
        """Batch whole texts into blocks of at most `block_bytes`. A longer text gets its own block."""
        for start, stop in iter_batch_ranges(self.sizes + ROW_BYTES, block_bytes):
            bounds = self.bounds[start : stop + 1]
            yield TextBlock(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def lower(self) -> TextBlock:
        """Return a copy with ASCII letters lowercased."""
        return TextBlock(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def words(self, byte_table: bytes = NON_SPACE) -> WordBlock:
        """Tokenize into maximal runs of bytes in `byte_table` (see `build_byte_class_table`)."""
        is_word_byte = np.frombuffer(self.data.tobytes().translate(byte_table), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        bounds = np.searchsorted(starts, self.bounds)
        return WordBlock(
            self.data[is_word_byte], sizes_to_bounds(ends - starts), bounds
        )


def map_texts(
    text: Column | str,
    kernel: Callable[[TextBlock], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `kernel` block by block as an Arrow UDF. It must return one value per text."""

    def apply(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(block) for block in TextBlock.of(column).blocks(block_bytes)]
        )

    return F.arrow_udf(apply, return_type)(text)


def word_count(text: Column | str) -> Column:
    """Count the words in `text`, splitting on ASCII whitespace."""
    return map_texts(text, lambda texts: pa.array(texts.words().counts), "long")
