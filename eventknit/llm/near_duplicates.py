"""Cluster near-duplicates with ProbMinHash, LSH banding and exact verification.

1. Exact duplicates are collapsed into one node, keyed by text hash since an id may have many texts.
   Texts whose signatures match in a band share a bucket, in which every pair is a candidate.
2. Each bucket's most connected text becomes its hub. Buckets with the same hub form a candidate
   group, so the many buckets produced by one set of duplicates are verified together, only once.
3. Each group is partitioned into tiles of bounded size, with the hub replicated to every tile. A
   task verifies a tile and returns one edge per text.
4. Texts connected to their hub are connected across tiles through it. Unmatched texts are compared
   with every other tile, unless too much of their shingle weight is unique to allow a match.
5. The connected components of the resulting graph are the duplicate clusters.

Candidate pairs are never materialized, but each is verified, proven dissimilar, or already
connected transitively.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    run_start_mask,
    mix64,
    to_struct_array,
)
from eventknit.llm.probminhash import Shingles, can_reach_threshold
from eventknit.llm.texts import TextBlock, map_texts
from eventknit.operators.links import find_connected_components
from eventknit.operators.skew import skew_join, split_hot_keys

# Per-text overhead in bytes, added when sizing tiles. This bounds the number of texts in a tile.
TEXT_COST = 512

VERIFIED = (
    "hub long, n_tiles long, node long, first_id long, root long, joined_hub boolean"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings for near-duplicate detection.

    Texts are near-duplicates if the probability Jaccard similarity of their shingles is at least
    `threshold`. Banding misses a pair of similarity s with probability
    (1 - s ** band_rows) ** n_bands. With the defaults, this false negative rate is 7 in a million
    at 0.8, and 2 in a trillion at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 30
    band_rows: int = 5

    def buckets(self, text: Column | str) -> Column:
        """Return a text's LSH bucket keys, one hash per signature band."""

        def hash_bands(texts: TextBlock) -> pa.Array:
            n_registers = self.n_bands * self.band_rows
            registers = Shingles.of(texts, self.shingle_words).signatures(n_registers)
            salted = mix64(
                registers + np.arange(n_registers, dtype=np.uint64) * GOLDEN_GAMMA
            )
            band_hashes = salted.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
            return to_list_array(band_hashes, np.arange(len(texts) + 1) * self.n_bands)

        return map_texts(text, hash_bands, "array<long>")

    def shingles(self, text: Column | str) -> Column:
        """Return a text's distinct shingles as structs of `shingle` (the hash) and `weight`."""

        def extract_shingles(texts: TextBlock) -> pa.Array:
            shingles = Shingles.of(texts, self.shingle_words)
            entries = to_struct_array(
                shingle=shingles.hashes.view(np.int64), weight=shingles.weights
            )
            return to_list_array(entries, shingles.bounds)

        return map_texts(
            text, extract_shingles, "array<struct<shingle: long, weight: double>>"
        )


def find_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = 2**21,
) -> DataFrame:
    """Map each `doc_id` to `class_id`, the smallest id in its transitive near-duplicate cluster.

    Null, empty and blank texts are duplicates of each other. Rows with a null id are dropped. Rows
    sharing an id form one document, which matches another document if any of their texts match.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    docs = docs.dropna(subset=["doc_id"])
    with storage.scratch_folder(docs.sparkSession, "copies") as scratch:
        sketches = docs.select(
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.xxhash64("text").alias("node"),
            (F.octet_length("text") + TEXT_COST).alias("cost"),
            similarity.buckets("text").alias("buckets"),
        )
        sketches = storage.materialize(sketches, scratch)
        first_values = (
            F.first(name).alias(name) for name in ("node", "cost", "buckets")
        )
        nodes = sketches.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), *first_values
        )
        nodes = storage.materialize(nodes, scratch)
        exact_matches = skew_join(
            sketches, nodes.select("digest", "first_id"), "digest"
        )
        edges = exact_matches.select(
            F.col("doc_id").alias("a"), F.col("first_id").alias("b")
        )

        members = _get_candidate_group_members(docs, nodes, tile_bytes, scratch)
        for verified in _verify_candidate_groups(
            members, similarity, tile_bytes, scratch
        ):
            edges = edges.union(verified.select("first_id", "root"))
        components = find_connected_components(edges).select(
            F.col("node").alias("doc_id"), "group_id"
        )
    clusters = docs.select("doc_id").distinct().join(components, "doc_id", "left")
    return clusters.select("doc_id", F.coalesce("group_id", "doc_id").alias("class_id"))


def remove_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = 2**21,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, in each cluster from `find_duplicate_clusters`.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id
    are kept.
    """
    canonical_ids = find_duplicate_clusters(docs, similarity, tile_bytes).filter(
        "doc_id = class_id"
    )
    tiebreakers = [
        F.col("row")[name].cast("string") for name in docs.columns if name != "text"
    ]
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("row.text", *tiebreakers)
    )

    def deduplicate_by_id(df: DataFrame) -> DataFrame:
        return df.withColumn("rank", rank).filter("rank = 1").drop("rank")

    keyed = docs.dropna(subset=["doc_id"]).select("doc_id", F.struct("*").alias("row"))
    # Reduce each hot id to one row per task before the join shuffles its rows to one partition.
    keyed = (
        split_hot_keys(keyed, "doc_id")
        .map(lambda regular: regular, deduplicate_by_id)
        .union()
    )
    deduplicated = deduplicate_by_id(
        keyed.join(canonical_ids, "doc_id", "left_semi")
    ).select("row.*")
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))


def _get_candidate_group_members(
    docs: DataFrame, nodes: DataFrame, tile_bytes: int, scratch: str
) -> DataFrame:
    """Return each member's `node`, `first_id` and `text`, with its group's `hub` and `n_tiles`."""
    node_buckets = nodes.select("node", "cost", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    # Shared buckets and candidates both grow with the corpus, so neither is broadcast in full.
    # Shuffle hash joins avoid sorting all buckets and all texts.
    bucket_sizes = storage.materialize(bucket_sizes, scratch).hint("shuffle_hash")
    candidates = skew_join(node_buckets, bucket_sizes, "bucket", "inner")
    connectivity = F.sum("size").over(Window.partitionBy("node"))
    candidates = storage.materialize(
        candidates.withColumn("reach", connectivity), scratch
    )

    hubs = candidates.groupBy("bucket").agg(
        F.max(F.struct("reach", "node")).node.alias("hub")
    )
    members = (
        skew_join(candidates, hubs, "bucket", "inner")
        .select("hub", "node", "cost")
        .distinct()
    )
    members = storage.materialize(members, scratch)

    tile_counts = members.groupBy("hub").agg(
        F.ceil(F.sum("cost") / tile_bytes).alias("n_tiles")
    )
    # A text belongs to at most one group per band, which bounds the collected set.
    node_groups = (
        skew_join(members, tile_counts, "hub", "inner")
        .groupBy("node")
        .agg(F.collect_set(F.struct("hub", "n_tiles")).alias("crowds"))
    )
    node_groups = nodes.select("node", "first_id").join(
        node_groups.hint("shuffle_hash"), "node"
    )
    # The composite (id, node) join key avoids skew from duplicated texts and ids with many texts.
    texts = (
        split_hot_keys(docs, "doc_id")
        .map(lambda regular: regular, lambda hot: hot.distinct())
        .union()
    )
    texts = texts.toDF("first_id", "text").withColumn("node", F.xxhash64("text"))
    texts = texts.join(node_groups.hint("shuffle_hash"), ["first_id", "node"])
    texts = storage.materialize(texts.dropDuplicates(["first_id", "node"]), scratch)
    return texts.select("node", "first_id", "text", F.inline("crowds"))


def _verify_candidate_groups(
    members: DataFrame, similarity: SimilarityConfig, tile_bytes: int, scratch: str
) -> Iterator[DataFrame]:
    """Yield within-tile edges, then any cross-tile edges for texts not connected to their hub."""
    assigned_tile = F.pmod(F.xxhash64("node"), "n_tiles")
    tiles = F.when(F.col("node") == F.col("hub"), _index_sequence("n_tiles")).otherwise(
        F.array(assigned_tile)
    )
    tiled_members = members.withColumn("tile", F.explode(tiles)).withColumn(
        "is_probe", F.lit(True)
    )
    within_tile_edges = storage.materialize(
        _verify_tiles(tiled_members, similarity), scratch
    )
    yield within_tile_edges

    unmatched = within_tile_edges.filter("n_tiles > 1 AND NOT joined_hub").select(
        "hub", "node"
    )
    if unmatched.isEmpty():
        return
    candidates = _prune_candidates(members.filter("n_tiles > 1"), similarity, scratch)
    probes = storage.materialize(
        candidates.join(unmatched, ["hub", "node"], "left_semi"), scratch
    )
    if probes.isEmpty():
        return
    n_batches = F.ceil(F.sum(F.octet_length("text") + TEXT_COST) / tile_bytes)
    batch_counts = probes.groupBy("hub").agg(n_batches.alias("n_lots"))
    # Compare each batch (`lot`) of a group's unmatched texts with each of the group's tiles.
    probe_rows = probes.join(batch_counts, "hub").withColumns(
        {"lot": F.pmod(F.xxhash64("node"), "n_lots"), "is_probe": F.lit(True)}
    )
    tile_rows = candidates.join(batch_counts, "hub").withColumns(
        {"tile": assigned_tile, "is_probe": F.lit(False)}
    )
    comparison_rows = probe_rows.withColumn(
        "tile", F.explode(_index_sequence("n_tiles"))
    ).unionByName(tile_rows.withColumn("lot", F.explode(_index_sequence("n_lots"))))
    batch_tile_id = F.col("lot") * F.col("n_tiles") + F.col("tile")
    yield _verify_tiles(comparison_rows.withColumn("tile", batch_tile_id), similarity)


def _prune_candidates(
    members: DataFrame, similarity: SimilarityConfig, scratch: str
) -> DataFrame:
    """Keep members that share enough shingle weight with their group for a match to be possible."""
    shingles = members.select(
        "hub", "node", F.inline_outer(similarity.shingles("text"))
    )
    unshared_weights = (
        shingles.groupBy("hub", "shingle")
        .agg(
            F.count("*").alias("n"),
            F.min("node").alias("node"),
            F.min("weight").alias("weight"),
        )
        .filter("n = 1")
        .groupBy("hub", "node")
        .agg(F.sum("weight").alias("private"))
    )
    shared_weight = 1 - F.zeroifnull("private")
    overlaps = members.select("hub", "node").join(
        unshared_weights, ["hub", "node"], "left"
    )
    overlaps = storage.materialize(
        overlaps.select("hub", "node", shared_weight.alias("common")), scratch
    )
    max_overlaps = overlaps.groupBy("hub").agg(F.max("common").alias("best"))
    can_match = can_reach_threshold(
        F.col("common"), F.col("best"), similarity.threshold
    )
    candidates = skew_join(overlaps, max_overlaps, "hub").filter(can_match)
    return members.join(candidates, ["hub", "node"], "left_semi")


def _index_sequence(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _verify_tiles(dealt: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Cluster the texts in each tile, returning each text's cluster `root` id and `joined_hub`."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        hubs = tile["hub"].to_numpy()
        shingles = Shingles.of(TextBlock.of(tile["text"]), similarity.shingle_words)
        probes = np.flatnonzero(tile["is_probe"].to_numpy())
        # Probe with the hub first, since it usually matches most of the tile.
        probes = probes[np.argsort((nodes != hubs)[probes], kind="stable")]
        roots = shingles.classes(probes, similarity.threshold)
        result = tile.select(["hub", "n_tiles", "node", "first_id"])
        result = result.append_column("root", tile["first_id"].take(roots))
        return result.append_column(
            "joined_hub", pa.array(np.isin(roots, roots[nodes == hubs]))
        )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(
            _split_batches_by_tile(batches), key=lambda part: part[0]
        ):
            yield from verify_tile(
                pa.Table.from_batches([rows for _, rows in parts])
            ).to_batches()

    return (
        dealt.select("hub", "n_tiles", "tile", "node", "first_id", "is_probe", "text")
        .repartition("hub", "tile")
        .sortWithinPartitions("hub", "tile", "node")
        .mapInArrow(verify_partition, VERIFIED)
    )


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches at tile boundaries. Most tiles are too small for a UDF call each."""
    for batch in batches:
        hubs = batch["hub"].to_numpy()
        tiles = batch["tile"].to_numpy()
        bounds = [
            *np.flatnonzero(run_start_mask(hubs) | run_start_mask(tiles)).tolist(),
            len(batch),
        ]
        for start, stop in zip(bounds, bounds[1:]):
            yield (hubs[start], tiles[start]), batch[start:stop]
