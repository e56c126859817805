"""Traverse links between transactions to any depth, in a logarithmic number of iterations.

Each iteration is materialized to shared storage to truncate lineage and tolerate executor loss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.operators.skew import skew_join


def resolve_roots(children: DataFrame) -> DataFrame:
    """Follow `parent` links to find each `node`'s `root_id` and depth, `n_links`.

    A parent that is not itself a node is treated as null. Both results are null for a node on a
    cycle or on a path into one.

    Uses pointer jumping: each unresolved node replaces its pointer with its target's pointer,
    doubling the distance covered. While any path to a root is unresolved, every iteration resolves
    at least one node, so an iteration without progress means that only cycles remain.
    """
    with storage.scratch_folder(children.sparkSession, "roots") as scratch:
        nodes = storage.materialize(children.select("node", "parent"), scratch)
        valid_parents = nodes.select(F.col("node").alias("parent"))
        links = skew_join(nodes.dropna(), valid_parents, "parent", "left_semi").select(
            "node",
            F.col("parent").alias("target"),
            F.lit(1).cast("long").alias("n_links"),
        )
        pointers, n_unresolved = _store_pointers(
            links.withColumn("at_root", F.lit(False)), scratch
        )
        resolved, prev_n_unresolved = [], None
        while n_unresolved not in (0, prev_n_unresolved):
            all_pointers = reduce(DataFrame.unionByName, resolved, pointers)
            resolved.append(pointers.filter("at_root"))
            next_pointers = _jump_pointers(
                pointers.filter(~F.col("at_root")), all_pointers
            )
            prev_n_unresolved = n_unresolved
            pointers, n_unresolved = _store_pointers(next_pointers, scratch)

        at_root = F.col("at_root")
        node_pointers = nodes.join(
            reduce(DataFrame.unionByName, resolved, pointers), "node", "left"
        )
        root = F.when(at_root.isNull(), F.col("node")).when(at_root, F.col("target"))
        n_links = F.when(at_root.isNull(), 0).when(at_root, F.col("n_links"))
        return storage.materialize(
            node_pointers.select(
                "node", root.alias("root_id"), n_links.alias("n_links")
            )
        )


def _jump_pointers(unresolved: DataFrame, all_pointers: DataFrame) -> DataFrame:
    """Replace each pointer with its target's pointer. A target without a pointer is a root."""
    target_pointers = all_pointers.select(
        F.col("node").alias("target"), F.struct("*").alias("next")
    )
    return skew_join(unresolved, target_pointers, "target").select(
        "node",
        F.coalesce("next.target", "target").alias("target"),
        (F.col("n_links") + F.coalesce("next.n_links", F.lit(0))).alias("n_links"),
        F.coalesce("next.at_root", F.lit(True)).alias("at_root"),
    )


def _store_pointers(pointers: DataFrame, scratch: str) -> tuple[DataFrame, int]:
    materialized = storage.materialize(pointers, scratch)
    return materialized, materialized.filter(~F.col("at_root")).count()


def find_connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its component's minimum node.

    Edges are rewired until every component is a star around its minimum node, using the
    alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    A step needs only each node's minimum neighbour, so no adjacency list is ever collected, and
    the number of edges never grows.
    """
    with storage.scratch_folder(links.sparkSession, "groups") as scratch:
        edges = links.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        )
        edges = storage.materialize(edges.filter("high != low").distinct(), scratch)
        while not _is_star_forest(edges):
            edges = storage.materialize(_large_star(edges), scratch)
            edges = storage.materialize(_small_star(edges), scratch)
        members = edges.select(
            F.col("high").alias("node"), F.col("low").alias("group_id")
        )
        roots = (
            members.select("group_id").distinct().withColumn("node", F.col("group_id"))
        )
        return storage.materialize(members.unionByName(roots))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return skew_join(edges, min_neighbours, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    endpoint = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    rewired = skew_join(edges, min_neighbours, "high").select(
        endpoint.alias("high"), F.col("least").alias("low")
    )
    return rewired.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()
