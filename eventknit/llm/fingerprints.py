"""Fingerprint texts using closed syncmers, and compare and align pairs of fingerprints.

A k-mer (here, `k` consecutive bytes) is a closed syncmer if its `s`-byte substring with the
smallest hash is at its start or end (Edgar, "Syncmers are more sensitive than minimizers", 2021).
Selection depends only on the k-mer, so a passage has the same anchors regardless of its position,
and any `k - s` consecutive k-mers include an anchor. Anchor density is about `2 / (k - s + 1)`.

All functions in this module operate row by row and require no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventknit.llm.arrays import (
    GOLDEN_GAMMA,
    iter_batch_ranges,
    to_binary_array,
    sizes_to_bounds,
    sliding_uint64,
    hash_spans,
    to_list_array,
    lookup_sorted,
    unpack_binary_array,
    run_start_mask,
    mix64,
    to_struct_array,
)
from eventknit.llm.texts import TextBlock, map_texts

KMER_SIZE = 32
SMER_SIZE = 6
ANCHOR_DTYPE = np.dtype([("offset", "<u4"), ("hash", "<u4")])
ANCHOR_BATCH_SIZE = 2**15


def fingerprint(text: Column | str, k: int = KMER_SIZE, s: int = SMER_SIZE) -> Column:
    """Return a text's anchors in order, packed as (byte offset, 32-bit hash) pairs.

    A text too short to contain a syncmer gets a single anchor for the entire text, so a
    fingerprint is never empty or null. Null text is treated as empty.
    """
    if not 1 <= s <= 8 <= k or s == k:
        raise ValueError("k must be at least 8, and s from 1 to 8 and less than k")
    return map_texts(text, lambda texts: _compute_fingerprints(texts, k, s), "binary")


def fingerprint_documents(
    docs_df: DataFrame, k: int = KMER_SIZE, s: int = SMER_SIZE
) -> DataFrame:
    """Return `doc_id` and `fingerprint` for every row, including duplicates and null IDs."""
    return docs_df.select("doc_id", fingerprint("text", k, s).alias("fingerprint"))


def unpack_anchors(fingerprint_col: Column | str) -> Column:
    """Unpack a fingerprint into an array of (`offset`, `hash`) structs to explode for indexing."""

    def unpack(block: TextBlock) -> pa.Array:
        anchors = block.data.view(ANCHOR_DTYPE)
        fields = {name: anchors[name].astype(np.int64) for name in ANCHOR_DTYPE.names}
        return to_list_array(
            to_struct_array(**fields), block.bounds // ANCHOR_DTYPE.itemsize
        )

    return map_texts(fingerprint_col, unpack, "array<struct<offset: long, hash: long>>")


def compare_fingerprints(left: Column | str, right: Column | str) -> Column:
    """Compare two fingerprints and return a struct of similarity and alignment metrics.

    - `likeness`: Jaccard similarity of their distinct anchors, from 0 to 1.
    - `shift`: the most common byte offset difference (`right` minus `left`) among shared anchors.
      Ties resolve to the smallest shift. Null if no anchors are shared.
    - `n_aligned`: the number of anchors with that shift.

    Repeated anchors use their first occurrence. A null fingerprint has no anchors to match.
    """

    def compare_arrays(left_array: pa.Array, right_array: pa.Array) -> pa.Array:
        sizes = sum(
            np.diff(unpack_binary_array(side, ANCHOR_DTYPE)[1])
            for side in (left_array, right_array)
        )
        batch_ranges = iter_batch_ranges(sizes + 1, ANCHOR_BATCH_SIZE)
        return pa.concat_arrays(
            [
                _compare_fingerprint_batch(left_array[a:b], right_array[a:b])
                for a, b in batch_ranges
            ]
        )

    return F.arrow_udf(
        compare_arrays, "struct<likeness: double, shift: long, n_aligned: long>"
    )(left, right)


def _compute_fingerprints(texts: TextBlock, k: int, s: int) -> pa.Array:
    byte_windows = sliding_uint64(texts.data)
    # Multiplying by a shifted constant also discards the bytes beyond the first `s`.
    smer_hashes = (byte_windows * (GOLDEN_GAMMA << np.uint64(64 - 8 * s)) >> 32).astype(
        np.uint32
    )
    minima = _window_minima(smer_hashes, k - s + 1)
    starts = np.flatnonzero(
        (smer_hashes[: len(minima)] == minima) | (smer_hashes[k - s :] == minima)
    )
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, texts.bounds))
    )
    in_bounds = starts + k <= texts.bounds[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]

    kmer_hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, k - 8, 8), k - 8):
        kmer_hashes = mix64(kmer_hashes + byte_windows[starts + offset])
    counts = np.bincount(text_indices, minlength=len(texts))
    fallback_rows = np.flatnonzero(counts == 0)
    fallback_hashes = hash_spans(
        texts.data, texts.bounds[fallback_rows], texts.sizes[fallback_rows]
    )
    insert_positions = sizes_to_bounds(counts)[fallback_rows]
    anchors = np.empty(len(starts) + len(fallback_rows), ANCHOR_DTYPE)
    anchors["offset"] = np.insert(
        starts - texts.bounds[text_indices], insert_positions, 0
    )
    anchors["hash"] = np.insert(kmer_hashes, insert_positions, fallback_hashes)
    return to_binary_array(anchors, sizes_to_bounds(np.maximum(counts, 1)))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _distinct_anchors(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated (row, hash) keys and the first offset of each."""
    anchors, bounds = unpack_binary_array(fingerprints, ANCHOR_DTYPE)
    keys = (
        np.repeat(np.arange(len(fingerprints)) << 32, np.diff(bounds)) | anchors["hash"]
    )
    order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    offsets = anchors["offset"][order].astype(np.int64)
    return keys[order[run_starts]], np.minimum.reduceat(offsets, run_starts)


def _compare_fingerprint_batch(left_array: pa.Array, right_array: pa.Array) -> pa.Array:
    n_rows = len(left_array)
    left_keys, left_offsets = _distinct_anchors(left_array)
    right_keys, right_offsets = _distinct_anchors(right_array)
    right_indices = lookup_sorted(right_keys, left_keys)
    is_shared = right_indices >= 0
    row_indices = left_keys[is_shared] >> 32
    n_shared = np.bincount(row_indices, minlength=n_rows)
    n_union = np.bincount(
        np.append(left_keys[~is_shared], right_keys) >> 32, minlength=n_rows
    )

    shifts = right_offsets[right_indices[is_shared]] - left_offsets[is_shared]
    shift_keys, shift_counts = np.unique(
        (row_indices << 32) + shifts + 2**31, return_counts=True
    )
    order = np.lexsort((-shift_counts, shift_keys >> 32))
    mode_indices = order[run_start_mask(shift_keys[order] >> 32)]
    shift, n_aligned = np.zeros((2, n_rows), np.int64)
    shift[n_shared > 0] = shift_keys[mode_indices] % 2**32 - 2**31
    n_aligned[n_shared > 0] = shift_counts[mode_indices]
    return to_struct_array(
        likeness=n_shared / np.maximum(n_union, 1),
        shift=pa.array(shift, mask=n_shared == 0),
        n_aligned=n_aligned,
    )
