"""Labelled examples for the classifiers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign_fold(doc_id: Column | str, n_folds: int) -> Column:
    """Assign a document to a fold deterministically by hashing its ID."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string")) % n_folds


def sample_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_cols: Sequence[str],
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Return a deterministic sample of labelled texts with `draw`, `text` and `targets` columns.

    The sample is capped at `max_rows` rows and `max_bytes` of text, without truncating any text.
    `draw` is a unique pseudorandom sort key. `targets` is an array of the ID's mean for each label
    column, with null for missing labels. Null and unlabelled IDs are dropped. If an ID has
    multiple texts, the lexicographically smallest is used.

    At most `max_rows` labels are broadcast, so the corpus is scanned but not shuffled.
    """
    targets = F.array(*(F.avg(F.col(name).cast("double")) for name in label_cols))
    sampled_labels_df = (
        labels_df.dropna(subset=["doc_id"])
        .dropna(how="all", subset=list(label_cols))
        .groupBy("doc_id")
        .agg(targets.alias("targets"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts_df = docs_df.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    examples_df = texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
    sizes = examples_df.groupBy("draw").agg(F.max(F.octet_length("text")).alias("size"))
    sizes = sizes.toArrow().sort_by("draw")
    n_within_limit = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy()), max_bytes, "right"
    )
    if n_within_limit < len(sizes):
        examples_df = examples_df.filter(
            F.col("draw") < sizes["draw"][int(n_within_limit)].as_py()
        )
    return examples_df.groupBy("draw", "targets").agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
