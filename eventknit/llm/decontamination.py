"""Detect benchmark contamination with suffix arrays and remove the affected training documents.

Each task splits its documents into shards, builds a word-level suffix array per shard and searches
it for every suffix of every benchmark item. Matches never span documents, so shards are
independent: the corpus is not shuffled, and duplicate documents cannot cause data skew.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.llm.arrays import (
    to_list_array,
    concat_ranges,
    run_start_mask,
    to_struct_array,
    ragged_indices,
)
from eventknit.llm.suffix_array import SuffixArray
from eventknit.llm.texts import ALPHANUMERIC, TextBlock, map_texts

NGRAM_SIZE = 13
MIN_OVERLAP_PERCENT = 5
SHARD_BYTES = 4 * 2**20
BENCHMARK_BYTES = 16 * 2**20

MATCHES_SCHEMA = (
    "array<struct<start: long, length: long, item_id: string, item_start: long>>"
)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = NGRAM_SIZE,
    min_overlap_percent: float = MIN_OVERLAP_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Measure benchmark overlap for every row, including duplicates and rows with a null ID.

    - `matches`: maximal exact matches sorted by `start`, each with `length`, `item_id` and
      `item_start`. Positions and lengths are in words. A match covers at least `window` words or
      an entire shorter item. If it repeats within an item, the first occurrence is reported.
    - `n_words`, `n_hit`: total and matched word counts. Both are zero for null text.
    - `item_ids`: IDs of the matched items, sorted as strings.
    - `contaminated`: whether matches exist and cover at least `min_overlap_percent` of the words.

    `benchmark_df` must have `item_id` and `text` columns and is deduplicated. Items without words
    never match. Items with a null ID count toward `n_hit` but are omitted from `item_ids`. The
    benchmark is sent to executors in partitions of about `benchmark_bytes`, each of which requires
    one pass over the documents.
    """
    input_df = docs_df.select(F.col("doc_id").alias("carried"), "text")
    matches_df = _find_benchmark_matches(
        input_df, benchmark_df, window, shard_bytes, benchmark_bytes
    )
    item_ids = F.array_sort(F.array_distinct(F.array_compact("matches.item_id")))
    return matches_df.select(
        F.col("carried").alias("doc_id"),
        "n_words",
        _count_matched_words().alias("n_hit"),
        item_ids.alias("item_ids"),
        _is_contaminated(min_overlap_percent).alias("contaminated"),
        "matches",
    )


def remove_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = NGRAM_SIZE,
    min_overlap_percent: float = MIN_OVERLAP_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    input_df = docs_df.select(F.struct("*").alias("carried"), "text")
    matches_df = _find_benchmark_matches(
        input_df, benchmark_df, window, shard_bytes, benchmark_bytes
    )
    return matches_df.filter(~_is_contaminated(min_overlap_percent)).select("carried.*")


def _count_matched_words() -> Column:
    """Count the words covered by the union of `matches`, which must be sorted by start."""

    def merge_interval(acc: Column, match: Column) -> Column:
        end = F.greatest(acc.end, match.start + match.length)
        n_new = end - F.greatest(acc.end, match.start)
        return F.struct(end.alias("end"), (acc.n_hit + n_new).alias("n_hit"))

    initial_value = F.expr("named_struct('end', 0L, 'n_hit', 0L)")
    return F.aggregate("matches", initial_value, merge_interval).n_hit


def _is_contaminated(min_overlap_percent: float) -> Column:
    return (_count_matched_words() > 0) & (
        100 * _count_matched_words() >= min_overlap_percent * F.col("n_words")
    )


def _find_benchmark_matches(
    df: DataFrame,
    benchmark_df: DataFrame,
    window: int,
    shard_bytes: int,
    benchmark_bytes: int,
) -> DataFrame:
    """Add `n_words` and `matches` to a DataFrame with `carried` and `text` columns."""
    df = df.withColumn("matches", F.array().cast(MATCHES_SCHEMA))
    result_schema = f"struct<n_words: long, matches: {MATCHES_SCHEMA}>"
    for partition_id, items in enumerate(
        _iter_benchmark_partitions(benchmark_df, benchmark_bytes)
    ):
        if partition_id:
            df = storage.materialize(df)
        result_col = map_texts(
            "text", _BenchmarkIndex(items, window).find_in, result_schema, shard_bytes
        )
        matches = F.sort_array(F.concat("matches", "found.matches")).alias("matches")
        df = df.withColumn("found", result_col).select(
            "carried", "text", "found.n_words", matches
        )
    return df


def _iter_benchmark_partitions(
    benchmark_df: DataFrame, partition_bytes: int
) -> Iterator[pa.Table]:
    items_df = benchmark_df.select(F.col("item_id").cast("string"), "text")
    total_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_partitions = max(1, math.ceil((total_bytes or 0) / partition_bytes))
    for partition_id in range(n_partitions):
        partition_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions)) == partition_id
        )
        yield partition_df.distinct().toArrow()


class _BenchmarkIndex:
    """Benchmark items concatenated into one word sequence, with a null terminating each item."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = TextBlock.of(items["text"]).lower().words(ALPHANUMERIC)
        self.ids = items["item_id"].combine_chunks().cast(pa.string())
        self.origins = words.bounds + np.arange(len(words.bounds))
        word_indices = np.insert(np.arange(words.bounds[-1]), words.bounds[1:], -1)
        self.words = words.to_arrow().take(
            pa.array(word_indices, mask=word_indices < 0)
        )
        windows = np.clip(words.counts, 1, window)
        # Keep only suffixes that meet the minimum match length.
        item_indices, offsets = ragged_indices(words.counts - windows + 1)
        self.suffixes = self.origins[item_indices] + offsets
        self.min_lengths = windows[item_indices]

    def find_in(self, shard: TextBlock) -> pa.Array:
        """Return the word count and benchmark matches for each text in the shard."""
        words = shard.lower().words(ALPHANUMERIC)
        encoded = words.to_arrow().dictionary_encode()
        # Terminate each text with a unique sentinel so that matches cannot span texts.
        sentinels = len(encoded.dictionary) + np.arange(len(shard))
        suffix_array = SuffixArray(
            np.insert(encoded.indices.to_numpy(), words.bounds[1:], sentinels)
        )
        query = (
            pc.index_in(self.words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = suffix_array.search(query, self.suffixes, self.min_lengths)

        matches = np.concatenate(
            [np.zeros((0, 3), np.int64), *self._longest(suffix_array, hits)]
        )
        positions, lengths, suffixes = matches[np.argsort(matches[:, 0])].T
        text_offsets = words.bounds + np.arange(len(words.bounds))
        item_indices = np.searchsorted(self.origins, suffixes, "right") - 1
        match_structs = to_struct_array(
            start=positions
            - text_offsets[np.searchsorted(text_offsets, positions, "right") - 1],
            length=lengths,
            item_id=self.ids.take(item_indices),
            item_start=suffixes - self.origins[item_indices],
        )
        matches_per_text = to_list_array(
            match_structs, np.searchsorted(positions, text_offsets)
        )
        return to_struct_array(n_words=words.counts, matches=matches_per_text)

    def _longest(
        self, suffix_array: SuffixArray, hits: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each item's maximal matches as (position, length, suffix) rows."""
        item_indices = np.searchsorted(self.origins, hits[:, 0], "right")
        order = np.lexsort((-hits[:, 0], hits[:, 1], item_indices))
        best_hits = np.empty(len(suffix_array.order), np.int64)
        for item_hits in np.split(
            hits[order], np.flatnonzero(run_start_mask(item_indices[order]))
        )[1:]:
            # Longer hits sort last and overwrite shorter ones, which avoids materializing a row
            # per (hit, position) pair for repetitive text.
            for hit_index, (start, stop) in enumerate(item_hits[:, 2:].tolist()):
                best_hits[start:stop] = hit_index
            starts, stops = item_hits[np.argsort(item_hits[:, 2]), 2:].T
            stops = np.maximum.accumulate(stops)
            starts = np.maximum(starts, np.append(0, stops[:-1]))
            ranks = concat_ranges(starts, stops - starts)
            ranks = ranks[np.argsort(suffix_array.order[ranks])]
            positions, (suffixes, lengths) = (
                suffix_array.order[ranks],
                item_hits[best_hits[ranks], :2].T,
            )
            is_maximal = run_start_mask(np.maximum.accumulate(positions + lengths))
            yield np.column_stack([positions, lengths, suffixes])[is_maximal]
