"""Deduplicate passages that occur in an earlier document, using a compacted de Bruijn graph.

Each n-gram of `window` words is an edge from its (n-1)-word prefix node to its (n-1)-word suffix
node. Each document is a walk in this graph, and a duplicate passage is a path shared by several
walks.

1. Aggregate all nodes to find the junctions: nodes where walks merge, diverge, start or end.
2. Join the junctions back to the documents and split each walk at them, yielding the graph's
   non-branching paths. A walk that traverses one edge of a path traverses all of it, so a passage
   of any length becomes a single row. (Minkin, Pham and Medvedev, "TwoPaCo", 2017.)
3. Key each path by the SHA-256 of the actual words at its position, and join each occurrence to
   the first one with the same key. This ensures that only verified duplicates are removed.

Documents are hash-partitioned into shards of bounded size, and a shard emits each node and path
once, no matter how many of its documents contain it. A passage that appears in a third of all
documents causes no task skew, and neither does a single row duplicated that often.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_bounds,
    range_coverage_mask,
    hash_windows,
    segment_sums,
    to_list_array,
    lookup_sorted,
    unpack_binary_array,
    run_start_mask,
    mix64,
    to_struct_array,
    ragged_indices,
)
from eventknit.llm.texts import TextBlock, WordBlock
from eventknit.operators.skew import split_hot_keys

WINDOW = 13
SHARD_BYTES = 4 * 2**20
LOTS_PER_SHARD = 4

# A node is stored as its bucket plus 32 bits of its hash; a collision only adds an unnecessary
# split. A context is a 48-bit hash of the node's adjacent words, so a junction is missed with
# probability 2 ** -48. Context 0 is a sentinel for multiple distinct contexts.
NODE = np.dtype([("mark", "<u4"), ("context_high", "<u2"), ("context_low", "<u4")])

CENSUS = "bucket long, shard long, nodes binary"
PATHS = (
    "shard long, path binary, length long, first_doc long, first_start long, last_doc long, "
    "places array<long>"
)
RESULT = (
    "doc_id long, n_words long, n_removed long, kept_text string, "
    "repeats array<struct<start: long, length: long, source_doc: long, source_start: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove words covered by a `window`-word n-gram that occurs in a document with a smaller ID.

    Words are split on ASCII whitespace and compared exactly. N-grams are matched against the
    original input, not the deduplicated text. For each input row, the result contains:

    - `doc_id`, `n_words` and `n_removed`. Null text has no words.
    - `kept_text`: the remaining words, joined by single spaces.
    - `repeats`: the removed spans as `start` and `length` in words, with the `source_doc` and
      `source_start` of their first occurrence. Spans from different sources may overlap.

    Rows with the same ID, including exact duplicates, are not deduplicated against each other.
    Rows with a null ID are neither deduplicated nor used as a source.
    """
    if window < 2:
        raise ValueError("an edge needs at least two words")
    spark = docs.sparkSession
    total_bytes = docs.agg(F.sum(_estimate_row_bytes())).first()[0] or 0
    n_shards = max(
        math.ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    graph = _DeBruijnGraph(window, n_buckets=n_shards)
    docs = _salt_duplicate_rows(
        docs.select("doc_id", "text"), shard_bytes / LOTS_PER_SHARD, n_shards
    )

    def group_by_shard() -> GroupedData:
        """Group by shard with fresh aliases; Spark rejects cogroups with ambiguous column lineage."""
        shard = F.pmod(F.xxhash64("doc_id", "text", "lot"), F.lit(n_shards))
        columns = {
            "shard": shard,
            "doc_id": F.col("doc_id").cast("long"),
            "text": F.col("text"),
        }
        return docs.select(
            *(value.alias(name) for name, value in columns.items())
        ).groupBy("shard")

    node_contexts = group_by_shard().applyInArrow(
        lambda shard: graph.report_nodes(shard), CENSUS
    )
    junctions = node_contexts.groupBy("bucket").applyInArrow(
        _find_junctions, "shard long, nodes binary"
    )
    with storage.scratch_folder(spark, "paths") as scratch_dir:
        # Node aggregation is by far the largest step. Materializing its small result frees its space.
        walks = group_by_shard().cogroup(
            storage.materialize(junctions, scratch_dir).groupBy("shard")
        )
        paths = walks.applyInArrow(
            lambda shard, split_nodes: graph.cut_walks(shard, split_nodes), PATHS
        )
        repeats = storage.materialize(
            _find_repeated_paths(storage.materialize(paths, scratch_dir))
        )
    return (
        group_by_shard()
        .cogroup(repeats.groupBy("shard"))
        .applyInArrow(_remove_repeats, RESULT)
    )


def _estimate_row_bytes() -> Column:
    return F.zeroifnull(F.octet_length("text")) + 16


def _salt_duplicate_rows(
    docs: DataFrame, bytes_per_salt: float, n_partitions: int
) -> DataFrame:
    """Add a deterministic salt column, `lot`, that spreads duplicate rows across shards.

    Duplicates under a hot ID are pre-aggregated into counts and re-expanded after repartitioning.
    """

    def salt_hot_rows(hot_df: DataFrame) -> DataFrame:
        n_salts = F.least(
            "count", F.ceil(F.col("count") * _estimate_row_bytes() / bytes_per_salt)
        )
        salts = F.sequence(F.lit(1), n_salts)
        copy_indices = F.sequence("lot", "count", n_salts)
        salted_df = (
            hot_df.groupBy("doc_id", "text").count().withColumn("lot", F.explode(salts))
        )
        salted_df = salted_df.repartition(n_partitions, "doc_id", "text", "lot")
        return salted_df.withColumn("repeat", F.explode(copy_indices)).drop(
            "count", "repeat"
        )

    skew_split = split_hot_keys(docs, "doc_id")
    return skew_split.map(
        lambda cold_df: cold_df.withColumn("lot", F.lit(0)), salt_hot_rows
    ).union()


def _find_repeated_paths(paths: DataFrame) -> DataFrame:
    """Return, per shard, the positions and source of each path found in an earlier document."""
    sources = (
        paths.dropna(subset=["first_doc"])
        .groupBy("path")
        .agg(
            F.min(F.struct("first_doc", "first_start")).alias("source"),
            F.max("last_doc").alias("last_doc"),
        )
        .filter(F.col("source.first_doc") < F.col("last_doc"))
        .select(
            "path",
            F.col("source.first_doc").alias("source_doc"),
            F.col("source.first_start").alias("source_start"),
        )
    )
    # Exclude the `places` arrays from the join on `path`, which sends a hot path's rows to one task.
    duplicates = (
        paths.select("shard", "path", "last_doc")
        .join(sources, "path")
        .filter(F.col("source_doc") < F.col("last_doc"))
    )
    with_positions = paths.select("shard", "path", "length", "places").join(
        duplicates, ["shard", "path"]
    )
    return with_positions.select(
        "shard", "length", "places", "source_doc", "source_start"
    )


def _read_shard(shard: pa.Table) -> tuple[pa.Array, WordBlock]:
    """Return a shard's document IDs and words in a deterministic order."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return shard["doc_id"].combine_chunks(), TextBlock.of(shard["text"]).words()


@dataclass(frozen=True)
class _DeBruijnGraph:
    window: int
    n_buckets: int

    def report_nodes(self, shard: pa.Table) -> pa.Table:
        """Return the shard's distinct nodes and their contexts, packed into one row per bucket."""
        _, words = _read_shard(shard)
        hashes = np.append(words.hashes(), np.uint64(0))
        doc_indices, positions, nodes = self._visits(words, hashes)
        node_ends = positions + self.window - 1
        prev_hashes = np.where(
            positions > words.bounds[doc_indices], hashes[positions - 1], 0
        )
        next_hashes = np.where(
            node_ends < words.bounds[doc_indices + 1], hashes[node_ends], 0
        )
        contexts = np.maximum(mix64(prev_hashes * GOLDEN_GAMMA + next_hashes) >> 16, 1)

        order = np.argsort(nodes)
        nodes, contexts = nodes[order], contexts[order]
        run_starts = np.flatnonzero(run_start_mask(nodes))
        nodes = nodes[run_starts]
        contexts = _common_contexts(contexts, run_starts)
        packed = np.empty(len(nodes), NODE)
        packed["mark"] = nodes
        packed["context_high"], packed["context_low"] = contexts >> 32, contexts
        buckets = (nodes >> 32).astype(np.int64)
        bucket_starts = np.flatnonzero(run_start_mask(buckets))
        return pa.table(
            {
                "bucket": buckets[bucket_starts],
                "shard": pa.repeat(shard["shard"][0], len(bucket_starts)),
                "nodes": to_binary_array(packed, np.append(bucket_starts, len(nodes))),
            }
        )

    def cut_walks(self, shard: pa.Table, junctions: pa.Table) -> pa.Table:
        """Return one row per distinct path, with its word offsets within the shard as `places`."""
        doc_ids, words = _read_shard(shard)
        doc_indices, positions, nodes = self._visits(words, words.hashes())
        is_walk_start = run_start_mask(doc_indices)
        is_junction = (
            lookup_sorted(
                np.sort(unpack_binary_array(junctions["nodes"], np.uint64)[0]), nodes
            )
            >= 0
        )
        split_points = np.flatnonzero(
            is_junction | is_walk_start | np.roll(is_walk_start, -1)
        )
        within_walk = doc_indices[split_points[:-1]] == doc_indices[split_points[1:]]
        start_indices = split_points[:-1][within_walk]
        end_indices = split_points[1:][within_walk]
        doc_indices = doc_indices[start_indices]
        starts = positions[start_indices]
        lengths = positions[end_indices] - starts + self.window - 1

        digests = _digest_spans(words, starts, lengths).dictionary_encode()
        path_ids = digests.indices.to_numpy()
        order = np.argsort(path_ids, kind="stable")
        bounds = sizes_to_bounds(np.bincount(path_ids))
        # Rows are sorted by ID, nulls last, so a path's first occurrence has the smallest `doc_id`.
        first_indices = order[bounds[:-1]]
        non_null_doc_indices = np.where(
            doc_indices < len(doc_ids) - doc_ids.null_count, doc_indices, -1
        )
        last_doc_indices = np.maximum.reduceat(non_null_doc_indices[order], bounds[:-1])
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(first_indices)),
                "path": digests.dictionary,
                "length": lengths[first_indices],
                "first_doc": doc_ids.take(doc_indices[first_indices]),
                "first_start": starts[first_indices]
                - words.bounds[doc_indices[first_indices]],
                "last_doc": doc_ids.take(
                    pa.array(last_doc_indices, mask=last_doc_indices < 0)
                ),
                "places": to_list_array(starts[order], bounds),
            }
        )

    def _visits(self, words: WordBlock, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the document index, word offset and key (bucket and hash) of every node visit."""
        n_edges = np.maximum(words.counts - self.window + 1, 0)
        doc_indices, local_offsets = ragged_indices(n_edges + (n_edges > 0))
        positions = words.bounds[doc_indices] + local_offsets
        nodes = hash_windows(hashes, self.window - 1)[positions]
        return doc_indices, positions, nodes % np.uint64(self.n_buckets << 32)


def _common_contexts(contexts: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Return the shared value of each run of `contexts`, or 0 if its values differ."""
    min_contexts = np.minimum.reduceat(contexts, run_starts)
    return np.where(
        min_contexts == np.maximum.reduceat(contexts, run_starts), min_contexts, 0
    )


def _find_junctions(bucket: pa.Table) -> pa.Table:
    """Return each shard's nodes in this bucket that have multiple contexts across the corpus."""
    packed, bounds = unpack_binary_array(bucket["nodes"], NODE)
    node_hashes = packed["mark"].astype(np.uint64)
    contexts = packed["context_high"].astype(np.uint64) << 32 | packed["context_low"]
    order = np.argsort(node_hashes)
    is_run_start = run_start_mask(node_hashes[order])
    is_junction = _common_contexts(contexts[order], np.flatnonzero(is_run_start)) == 0
    junction_indices = np.sort(order[is_junction[np.cumsum(is_run_start) - 1]])
    nodes = node_hashes[junction_indices] | np.uint64(bucket["bucket"][0].as_py() << 32)
    bounds = np.searchsorted(junction_indices, bounds)
    shard_junctions = pa.table(
        {"shard": bucket["shard"], "nodes": to_binary_array(nodes, bounds)}
    )
    return shard_junctions.filter(np.diff(bounds) > 0)


def _digest_spans(
    words: WordBlock, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return the SHA-256 digest of each span of words."""
    delimited = memoryview(np.insert(words.letters, words.offsets[1:], ord(" ")))
    byte_starts, byte_ends = (
        words.offsets[indices] + indices for indices in (starts, starts + lengths)
    )
    spans = zip(byte_starts.tolist(), byte_ends.tolist())
    return pa.array(
        [hashlib.sha256(delimited[start:end]).digest() for start, end in spans],
        pa.binary(),
    )


def _remove_repeats(shard: pa.Table, repeats: pa.Table) -> pa.Table:
    doc_ids, words = _read_shard(shard)
    positions = repeats["places"].combine_chunks()
    spans = repeats.drop_columns("places").take(pc.list_parent_indices(positions))
    spans = spans.append_column("place", positions.flatten()).sort_by("place")
    doc_indices = np.searchsorted(words.bounds, spans["place"].to_numpy(), "right") - 1
    spans = spans.append_column("origin", pa.array(words.bounds[doc_indices]))
    spans = spans.filter(pc.less(spans["source_doc"], doc_ids.take(doc_indices)))
    columns = ("place", "origin", "length", "source_doc", "source_start")
    start, doc_start, length, source_doc, source_start = (
        spans[name].to_numpy() for name in columns
    )

    is_removed = range_coverage_mask(start, start + length, words.bounds[-1])
    n_removed = segment_sums(is_removed, words.bounds)
    kept_words = to_list_array(
        words.to_arrow().filter(~is_removed), sizes_to_bounds(words.counts - n_removed)
    )
    # Merge paths that are contiguous in both this document and their source into a single span.
    is_new_span = (
        run_start_mask(doc_start)
        | run_start_mask(source_doc)
        | run_start_mask(start - source_start)
    )
    is_new_span[1:] |= start[1:] > (start + length)[:-1]
    merged_spans = to_struct_array(
        start=(start - doc_start)[is_new_span],
        length=np.maximum.reduceat(start + length, np.flatnonzero(is_new_span))
        - start[is_new_span],
        source_doc=source_doc[is_new_span],
        source_start=source_start[is_new_span],
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": words.counts,
            "n_removed": n_removed,
            "kept_text": pc.binary_join(kept_words, pa.scalar(b" ")).view(pa.string()),
            "repeats": to_list_array(
                merged_spans, np.searchsorted(start[is_new_span], words.bounds)
            ),
        }
    )
