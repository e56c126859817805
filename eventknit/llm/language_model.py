"""Score texts with a hidden Markov language model trained on the corpus itself.

Each text is tokenized into words, with A to Z lowercased, followed by an end token. Hidden states
emit symbols: the end token, one of the most frequent words, or a suffix-based class of the
remaining words. Within a class, word probabilities come from smoothed counts, with one bucket for
all out-of-vocabulary words. This keeps the matrices a fixed size while giving every word in the
corpus its own probability.

Word counts are stored in a table. The most frequent are broadcast and the rest are joined, which
keeps hot keys out of the join. Words are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.llm.arrays import (
    iter_batch_ranges,
    to_binary_array,
    sizes_to_bounds,
    segment_sums,
    to_list_array,
    unpack_binary_array,
    run_start_mask,
    mix64,
    to_struct_array,
)
from eventknit.llm.hmm import SYMBOLS_AT_ONCE, HiddenMarkovModel
from eventknit.llm.texts import TextBlock, map_texts

SMOOTHING = 0.5

# Symbol ID layout: word classes, then the end token, then words with a dedicated symbol.
N_CLASSES = 255
END = N_CLASSES
N_SYMBOLS = 640
SYMBOL_DTYPE = np.dtype("<u2")

COUNT_BLOCK_BYTES = 8 * 2**20

ENCODED_SCHEMA = (
    "struct<symbols: binary, n_tokens: long, n_known: long, log_counts: double, "
    "log_choices: double, rare: array<long>>"
)


def score_texts(
    docs_df: DataFrame,
    held_out: Column,
    n_states: int = 16,
    n_passes: int = 3,
    n_frequent: int = 2**19,
    seed: int = 0,
) -> DataFrame:
    """Train on rows where `held_out` is false or null, then score every row.

    Each of the `n_passes` Baum-Welch iterations reads all training texts in full. At most
    `n_frequent` word counts are broadcast; this limit does not affect the scores. Returns these
    columns for every row, including duplicates and rows with a null ID:

    - `doc_id` and `held_out`.
    - `n_tokens`, `n_known`: total and in-vocabulary token counts. Null text has only the end token.
    - `train_tokens`: the total number of training tokens N, of which V are distinct.
    - `base_score`: the sum of log10((c + 0.5) / (N + 0.5 (V + 1))) over tokens with count c.
    - `score`, `perplexity`: the text's log10 probability and per-token perplexity under the model.

    If there are no training rows, all symbols are equally likely.
    """
    input_df = docs_df.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "text"
    )
    train_df = input_df.filter("NOT held_out").select("text")
    with storage.scratch_folder(docs_df.sparkSession, "language-model") as scratch_dir:
        word_counts_df = storage.materialize(_count_words(train_df), scratch_dir)
        vocab = _Vocabulary.of(word_counts_df, train_df.count(), n_frequent)
        encoded_df = input_df.withColumn(
            "text", map_texts("text", vocab.encode, ENCODED_SCHEMA)
        ).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text.*"
        )
        # Sequences in a batch are processed in lockstep, so group those of similar length.
        encoded_df = storage.materialize(
            encoded_df.sortWithinPartitions("n_tokens"), scratch_dir
        )
        sequences_df = encoded_df.filter("NOT held_out").select("symbols")
        model = train_model(sequences_df, n_states, n_passes, seed)
        return storage.materialize(
            _compute_scores(encoded_df, word_counts_df, vocab, model)
        )


def _compute_scores(
    encoded_df: DataFrame,
    word_counts_df: DataFrame,
    vocab: _Vocabulary,
    model: HiddenMarkovModel,
) -> DataFrame:
    def compute_log_likelihoods(block: TextBlock) -> pa.Array:
        bounds = block.bounds // SYMBOL_DTYPE.itemsize
        return pa.array(model.log10_likelihoods(block.data.view(SYMBOL_DTYPE), bounds))

    log_likelihood = map_texts(
        "symbols",
        compute_log_likelihoods,
        "double",
        SYMBOLS_AT_ONCE * SYMBOL_DTYPE.itemsize,
    )
    scored_df = encoded_df.withColumn("log_symbols", log_likelihood).drop(
        "symbols", "rare"
    )
    # `encode` treats rare words as out-of-vocabulary. Correct the scores with their actual counts.
    corrections_df = (
        encoded_df.select("row", F.explode("rare").alias("word"))
        .join(word_counts_df, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") / SMOOTHING + 1)).alias("gain"),
        )
    )
    correction = F.coalesce("gain", F.lit(0.0))
    n_tokens = F.col("n_tokens")
    score = F.col("log_symbols") + F.col("log_choices") + correction
    return scored_df.join(corrections_df, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocab.n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + correction - n_tokens * vocab.log_total).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / n_tokens).alias("perplexity"),
    )


def train_model(
    sequences_df: DataFrame, n_states: int, n_passes: int, seed: int
) -> HiddenMarkovModel:
    """Train an HMM with distributed Baum-Welch on the packed sequences in the `symbols` column."""
    bigram_counts = _aggregate_counts(
        sequences_df, _count_bigrams, (N_SYMBOLS, N_SYMBOLS)
    )
    model = HiddenMarkovModel.from_pairs(bigram_counts, n_states, seed)
    for _ in range(n_passes):
        counts = _aggregate_counts(
            sequences_df, model.expected_counts, (1 + n_states + N_SYMBOLS, n_states)
        )
        model = HiddenMarkovModel.from_counts(counts)
    return model


def _aggregate_counts(
    sequences_df: DataFrame,
    count_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum count matrices within each partition, then aggregate by cell across partitions."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in record_batches:
            symbols, bounds = unpack_binary_array(batch["symbols"], SYMBOL_DTYPE)
            for start, stop in iter_batch_ranges(np.diff(bounds), SYMBOLS_AT_ONCE):
                chunk_bounds = bounds[start : stop + 1]
                total += count_fn(
                    symbols[chunk_bounds[0] : chunk_bounds[-1]],
                    chunk_bounds - chunk_bounds[0],
                )
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "n": total.ravel()[cells]})

    partial_counts_df = sequences_df.mapInArrow(count_partition, "cell long, n double")
    sums = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(shape)
    total.ravel()[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return total


def _count_bigrams(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count symbol bigrams, using `END` as the predecessor of each sequence's first symbol."""
    prev_symbols = np.roll(symbols, 1).astype(np.int64)
    prev_symbols[bounds[:-1]] = END
    return np.bincount(
        prev_symbols * N_SYMBOLS + symbols, minlength=N_SYMBOLS**2
    ).reshape(N_SYMBOLS, -1)


def _tokenize(texts: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, word classes (hashed from the last two bytes) and text bounds."""
    words = texts.lower().words()
    last_offsets = words.offsets[1:] - 1
    high_bytes = (
        words.letters[np.maximum(last_offsets - 1, words.offsets[:-1])].astype(
            np.uint64
        )
        << 8
    )
    classes = (mix64(high_bytes | words.letters[last_offsets]) >> 32) * N_CLASSES >> 32
    return words.hashes().view(np.int64), classes.astype(np.int16), words.bounds


def _count_words(train_df: DataFrame) -> DataFrame:
    """Return one row per distinct `word` with its `class` and count `n`."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for block in TextBlock.of(batch["text"]).blocks(COUNT_BLOCK_BYTES):
                words, classes, _ = map(
                    np.concatenate, zip(*map(_tokenize, block.blocks()))
                )
                order = np.argsort(words)
                run_starts = np.flatnonzero(run_start_mask(words[order]))
                unique_indices = order[run_starts]
                counts = np.diff(run_starts, append=len(words))
                yield pa.record_batch(
                    {
                        "word": words[unique_indices],
                        "class": classes[unique_indices],
                        "n": counts,
                    }
                )

    partial_counts_df = train_df.mapInArrow(
        count_partition, "word long, class short, n long"
    )
    return partial_counts_df.groupBy("word").agg(
        F.min("class").alias("class"), F.sum("n").alias("n")
    )


@dataclass(frozen=True)
class _Vocabulary:
    """The most frequent `words` sorted by descending count, plus totals over all words."""

    words: pd.Index
    log_counts: np.ndarray
    log_class_totals: np.ndarray
    log_total: float
    n_tokens: int
    n_ends: int

    @classmethod
    def of(
        cls, word_counts_df: DataFrame, n_end_tokens: int, n_frequent: int
    ) -> _Vocabulary:
        n_tokens, n_words = np.zeros((2, N_CLASSES), np.int64)
        for class_id, *totals in (
            word_counts_df.groupBy("class").agg(F.sum("n"), F.count("*")).collect()
        ):
            n_tokens[class_id], n_words[class_id] = totals
        top_words = _get_top_words(word_counts_df, max(n_frequent, N_SYMBOLS))
        total_tokens = int(n_tokens.sum()) + n_end_tokens
        vocab_size = int(n_words.sum()) + (n_end_tokens > 0)
        return cls(
            words=pd.Index(top_words["word"].to_numpy()),
            log_counts=np.log10(top_words["n"].to_numpy() + SMOOTHING),
            log_class_totals=np.log10(n_tokens + SMOOTHING * (n_words + 1)),
            log_total=float(np.log10(total_tokens + SMOOTHING * (vocab_size + 1))),
            n_tokens=total_tokens,
            n_ends=n_end_tokens,
        )

    def encode(self, texts: TextBlock) -> pa.Array:
        """Encode texts as symbols and compute partial scores, treating rare words as unseen.

        `log_counts` sums over all tokens. `log_choices` sums the within-class log probabilities of
        words without a dedicated symbol.
        """
        words, classes, bounds = _tokenize(texts)
        ranks = self.words.get_indexer(words)
        is_frequent = ranks >= 0
        has_symbol = is_frequent & (END + 1 + ranks < N_SYMBOLS)
        log_counts = np.full(len(words), np.log10(SMOOTHING))
        log_counts[is_frequent] = self.log_counts[ranks[is_frequent]]
        in_class_log_probs = np.where(
            has_symbol, 0, log_counts - self.log_class_totals[classes]
        )
        symbols = np.where(has_symbol, END + 1 + ranks, classes).astype(SYMBOL_DTYPE)
        n_tokens = np.diff(bounds) + 1
        n_frequent = segment_sums(is_frequent, bounds)
        return to_struct_array(
            symbols=to_binary_array(
                np.insert(symbols, bounds[1:], END), sizes_to_bounds(n_tokens)
            ),
            n_tokens=n_tokens,
            n_known=n_frequent + (self.n_ends > 0),
            log_counts=segment_sums(log_counts, bounds)
            + np.log10(self.n_ends + SMOOTHING),
            log_choices=segment_sums(in_class_log_probs, bounds),
            rare=to_list_array(
                words[~is_frequent], sizes_to_bounds(n_tokens - 1 - n_frequent)
            ),
        )


def _get_top_words(word_counts_df: DataFrame, n_words: int) -> pa.Table:
    """Return the `n_words` most frequent words, using a histogram to prefilter low counts."""
    histogram = (
        word_counts_df.groupBy(F.length(F.bin("n")).alias("bits")).count().collect()
    )
    min_count, n_candidates = 1, 0
    for bit_length, bucket_size in sorted(histogram, reverse=True):
        if n_candidates < n_words:
            min_count = 2 ** (bit_length - 1)
            n_candidates = n_candidates + bucket_size
    top_words_df = (
        word_counts_df.filter(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "word")
        .limit(n_words)
    )
    return (
        top_words_df.select("word", "n")
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
