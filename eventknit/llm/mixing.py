"""Mix sources to target weights, as fixed-length token blocks distributed across output shards.

1. Each source's documents are concatenated and split into blocks. Tokens are words.
2. Each shard samples its number of slots per source from a multinomial distribution.
3. A source's n-th slot is assigned the n-th block of a pseudorandom permutation, with a new
   permutation for each epoch. No block repeats until all blocks have been used.
4. Slots and blocks are joined by index.

Planning uses offsets only. Text is shuffled only by `Mix.blocks`, once per document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.llm.arrays import GOLDEN_GAMMA, mix64
from eventknit.llm.texts import word_count
from eventknit.operators.sequences import with_running_measures, sum_preceding
from eventknit.operators.skew import MAX_BROADCAST_BYTES, split_hot_keys

BLOCK_TOKENS = 2048
SHARD_BLOCKS = 512
MAX_EPOCHS = 3
# Bounded because every task that samples shard counts holds a copy of the per-source weights.
MAX_SOURCES = 2**20
DOCUMENTS_PER_SLICE = 2**16
SHARDS_PER_SLICE = 2**12
FEISTEL_ROUNDS = 6

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class Mix:
    """A plan that assigns document segments to output blocks.

    `pieces` has one row per document segment in a block: the block's `shard`, `slot` within the
    shard and `epoch`, followed by the segment's offset in the block (`place`), its `document`, and
    its `start` and `length` in that document's tokens.
    """

    pieces: DataFrame
    _docs: DataFrame
    _sized: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `size`, its source's size and `target`, and the tokens `taken`."""
        used_tokens = self.pieces.groupBy("document").agg(
            F.sum("length").alias("taken")
        )
        return self._sized.join(used_tokens, "document", "left").select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "document.source",
        )

    def blocks(self) -> DataFrame:
        """Build the output blocks, one row per `shard` and `slot`.

        Each row also has `source`, `epoch`, `n_tokens`, `doc_ids` and `text`. In `text`, tokens are
        separated by spaces and documents by newlines.
        """
        spans = F.collect_list(
            F.struct("shard", "slot", "epoch", "place", "start", "length")
        )
        doc_spans = self.pieces.groupBy("document").agg(spans.alias("cuts"))
        tokens = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
        # Deduplicate hot ids first, since duplicate rows would all land in one join partition.
        docs = split_hot_keys(self._docs.select("doc_id", "source", "text"), "doc_id")
        docs = docs.map(lambda regular: regular, lambda hot: hot.distinct()).union()
        texts = docs.select(_document_key(), "text").join(doc_spans, "document")
        texts = texts.dropDuplicates(["document"]).withColumn(
            "tokens", F.explode(F.array(tokens))
        )

        def add_span_text(span: Column) -> Column:
            words = F.slice(
                "tokens", (span.start + 1).cast("int"), span.length.cast("int")
            )
            return span.withField("text", F.array_join(words, " "))

        segments = texts.select(
            "document.doc_id",
            "document.source",
            F.inline(F.transform("cuts", add_span_text)),
        )
        grouped = (
            segments.repartition("shard")
            .groupBy("shard", "slot", "source", "epoch")
            .agg(
                F.sum("length").alias("n_tokens"),
                F.sort_array(F.collect_list(F.struct("place", "doc_id", "text"))).alias(
                    "pieces"
                ),
            )
        )
        texts = {
            "doc_ids": F.col("pieces.doc_id"),
            "text": F.array_join("pieces.text", "\n"),
        }
        return (
            grouped.withColumns(texts)
            .drop("pieces")
            .sortWithinPartitions("shard", "slot")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_tokens: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    block_tokens: int = BLOCK_TOKENS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `total_tokens` tokens, defaulting to the token count of `docs`.

    `weights` maps sources to weights, or is a callable that builds that mapping from all sources,
    sorted by code point with null last. Sources without a weight are excluded. No source is used
    more than `max_epochs` times; see `allocate_by_weight`. Each source contributes exactly its
    rounded target, because a block is truncated when an epoch ends or the target is reached.

    Null sources and ids are treated as regular values. Null or empty text has no tokens. Rows with
    the same id, source and text are deduplicated. The result depends only on the rows and the
    arguments, not on row order or partitioning.
    """
    spark = docs.sparkSession
    doc_sizes = docs.select(_document_key(), word_count("text").alias("size"))
    doc_sizes = storage.materialize(doc_sizes.distinct())
    sources = _plan_sources(doc_sizes, weights, total_tokens, max_epochs, block_tokens)
    plan = spark.createDataFrame(sources)
    plan = F.broadcast(plan) if sources.nbytes <= MAX_BROADCAST_BYTES else plan
    doc_sizes = doc_sizes.join(
        plan, F.col("document.source").eqNullSafe(F.col("source"))
    )

    counts = _sample_shard_counts(
        spark, sources["quota"].to_numpy(), shard_blocks, seed
    )
    # Without the hint, Spark underestimates the slots from the few shard rows and broadcasts them.
    slots = _assign_blocks_to_slots(
        counts.join(plan, "source_no"), block_tokens, seed
    ).hint("shuffle_hash")
    length = F.least("length", F.col("room") - F.col("place"))
    segments = (
        _pack_blocks(doc_sizes, block_tokens, seed)
        .join(slots, ["source_no", "block"])
        .select(
            "shard",
            "slot",
            "epoch",
            "place",
            "document",
            "start",
            length.alias("length"),
        )
        .filter("length > 0")
    )
    return Mix(segments, docs, doc_sizes)


def allocate_by_weight(
    total: int, weights: Sequence[float], limits: Sequence[int]
) -> list[float]:
    """Allocate `total` by weight, capping shares at `limits` and reallocating excess by weight."""
    exact_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    shares = [0.0] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(exact_weights.values())
    for i in sorted(exact_weights, key=lambda i: limits[i] / exact_weights[i]):
        share = min(limits[i], remaining * exact_weights[i] / remaining_weight)
        shares[i], remaining, remaining_weight = (
            float(share),
            remaining - share,
            remaining_weight - exact_weights[i],
        )
    return shares


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of `range(size)` selected by its key.

    Uses cycle walking: a Feistel network over the next larger power of four is reapplied until
    the result is in range. No lookup table is needed, however many blocks a source has.
    Out-of-range indices are returned unchanged.
    """
    results, sizes, keys = (
        values.astype(np.uint64) for values in (indices, sizes, keys)
    )
    half_bits = ((np.frexp(sizes.astype(float))[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(results < sizes)
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = results[pending] >> bits
        right = results[pending] & mask
        for round_no in range(FEISTEL_ROUNDS):
            left, right = (
                right,
                left ^ mix64((keys[pending] + round_no) * GOLDEN_GAMMA + right) & mask,
            )
        results[pending] = left << bits | right
        pending = pending[results[pending] >= sizes[pending]]
    return results.astype(np.int64)


def _document_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")).alias(
        "document"
    )


def _plan_sources(
    doc_sizes: DataFrame,
    weights: Weights,
    total_tokens: int | None,
    max_epochs: int,
    block_tokens: int,
) -> pa.Table:
    """Return one row per source, with its token `target` and the block `quota` that meets it."""
    stats = (
        doc_sizes.groupBy("document.source")
        .agg(F.sum("size"), F.count("*"))
        .take(MAX_SOURCES + 1)
    )
    if len(stats) > MAX_SOURCES:
        raise ValueError(
            f"a mixture has at most {MAX_SOURCES} sources; group them first"
        )
    stats.sort(key=lambda row: (row.source is None, row.source))
    names, sizes, n_documents = ([row[column] for row in stats] for column in range(3))
    weights = weights(names) if callable(weights) else weights
    targets = allocate_by_weight(
        sum(sizes) if total_tokens is None else total_tokens,
        [weights.get(name, 0) for name in names],
        [max_epochs * size for size in sizes],
    )
    sizes, budgets = np.array(sizes, np.int64), np.rint(targets).astype(np.int64)
    n_blocks = -(-sizes // block_tokens)
    full_epochs, remainder = np.divmod(budgets, np.maximum(sizes, 1))
    return pa.table(
        {
            "source": pa.array(names, pa.string()),
            "source_no": np.arange(len(names)),
            "source_size": sizes,
            "n_slices": np.array(n_documents, np.int64) // DOCUMENTS_PER_SLICE + 64,
            "n_blocks": n_blocks,
            "target": np.array(targets, float),
            "budget": budgets,
            "quota": full_epochs * n_blocks - (-remainder // block_tokens),
        }
    )


def _pack_blocks(doc_sizes: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Pack each source's documents into blocks, returning the document segments of each `block`.

    Offsets are a two-level prefix sum, first within slices of a source and then over the slice
    totals, so a source of any size is distributed across tasks.
    """
    sort_key = F.xxhash64("document", F.lit(seed))
    sliced = doc_sizes.filter("size > 0").select(
        "source_no",
        F.pmod(sort_key, "n_slices").alias("slice"),
        sort_key.alias("lot"),
        "document",
        "size",
    )
    order_by = ["slice", "lot", "document"]
    doc_offsets = with_running_measures(
        sliced, ["source_no"], order_by, F.col("slice"), offset=sum_preceding("size")
    )

    blocks = F.expr(
        f"sequence(offset div {block_tokens}, (offset + size - 1) div {block_tokens})"
    )
    block_start = F.col("block") * block_tokens
    segment_start = F.greatest("offset", block_start)
    segment_end = F.least(F.col("offset") + F.col("size"), block_start + block_tokens)
    return doc_offsets.withColumn("block", F.explode(blocks)).select(
        "source_no",
        "block",
        (segment_start - block_start).alias("place"),
        "document",
        (segment_start - F.col("offset")).alias("start"),
        (segment_end - segment_start).alias("length"),
    )


def _sample_shard_counts(
    spark: SparkSession, quotas: np.ndarray, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample a block count (`asked`) per shard and source, and add its starting offset (`first`).

    The last shard requests all remaining blocks. Offsets are summed slice by slice, so no single
    task has to process all shards of a source.
    """
    n_shards = math.ceil(quotas.sum() / shard_blocks)

    def sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            rng = np.random.default_rng([seed, shard])
            is_last = shard == n_shards - 1
            counts = (
                quotas
                if is_last
                else rng.multinomial(shard_blocks, quotas / quotas.sum())
            )
            sources = np.flatnonzero(counts)
            shards = np.full(len(sources), shard)
            yield pa.record_batch(
                {"shard": shards, "source_no": sources, "asked": counts[sources]}
            )

    counts = spark.range(n_shards).mapInArrow(
        sample_counts, "shard long, source_no long, asked long"
    )
    slice_no = F.expr(f"shard div {SHARDS_PER_SLICE}")
    return with_running_measures(
        counts, ["source_no"], ["shard"], slice_no, first=sum_preceding("asked")
    )


def _assign_blocks_to_slots(
    shard_counts: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Fill shards in order until each source's quota is exhausted, assigning a `block` per slot.

    `room` is the source's remaining token budget at that slot.
    """

    def permute_arrow(indices: pa.Array, sizes: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.array(permute(indices.to_numpy(), sizes.to_numpy(), keys.to_numpy()))

    within_quota = shard_counts.filter("first < quota").repartition("shard")
    slot_numbers = F.sequence(
        "first", F.least(F.col("first") + F.col("asked"), "quota") - 1
    )
    slots = within_quota.withColumn("number", F.explode(slot_numbers))

    sort_key = F.xxhash64("source_no", "number", F.lit(seed))
    slot = F.row_number().over(
        Window.partitionBy("shard").orderBy(sort_key, "source_no", "number")
    )
    epoch = F.expr("number div n_blocks")
    index = F.col("number") % F.col("n_blocks")
    # Only full blocks are permuted. A source's partial block comes last in every epoch.
    n_full_blocks = F.expr(f"source_size div {block_tokens}")
    permutation_key = F.xxhash64("source_no", epoch, F.lit(seed))
    block = F.arrow_udf(permute_arrow, "long")(index, n_full_blocks, permutation_key)
    remaining_budget = (
        F.col("budget") - epoch * F.col("source_size") - index * block_tokens
    )
    return slots.select(
        "shard",
        (slot - 1).alias("slot"),
        "source_no",
        epoch.alias("epoch"),
        block.alias("block"),
        remaining_budget.alias("room"),
    )
