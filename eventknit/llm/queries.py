"""Predefined reports over a directory containing `documents`, `labels` and `benchmark` tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventknit.llm.decontamination import find_contamination
from eventknit.llm.examples import assign_fold
from eventknit.llm.language_model import score_texts
from eventknit.llm.mixing import Source, mix_sources
from eventknit.llm.near_duplicates import find_duplicate_clusters
from eventknit.llm.quality import QualityModel, score_quality, train_quality_model
from eventknit.llm.secret_scan import BASE_RULES, find_secrets
from eventknit.llm.substrings import remove_repeated_passages
from eventknit.llm.toxicity import score_toxicity, train_chain
from eventknit.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def source_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the repeating weights 5, 2, 1 to `sources` in the given order."""
    return dict(zip(sources, cycle((5, 2, 1))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words used from each document in a `source_weights` mix, including repeats."""
    return mix_sources(read_corpus_table(spark, data_dir), source_weights).usage()


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id among itself and its exact and near-duplicates."""
    return find_duplicate_clusters(read_corpus_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability by word counts and by the language model (20% holdout)."""
    return score_texts(
        read_corpus_table(spark, data_dir), held_out=assign_fold("doc_id", 5) == 1
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by base kind, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier chain that predicts spam first.

    Documents labelled as low quality serve as spam examples. A quarter of the labels is held out.
    """
    docs = read_corpus_table(spark, data_dir)
    labels = _read_training_labels(spark, data_dir).withColumn(
        "spam", 1 - F.col("quality")
    )
    return score_toxicity(docs, train_chain(docs, labels, ["spam", "toxic"])).select(
        "doc_id",
        _is_held_out_fold().alias("held_out"),
        "score",
        "predicted",
        F.col("categories.spam").alias("spam_score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of high quality. A quarter of the labels is held out."""
    scored = score_quality(
        read_corpus_table(spark, data_dir), fit_corpus_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out_fold().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeated passages, and hash the remaining text."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the held-out fold."""
    docs = read_corpus_table(spark, data_dir)
    return train_quality_model(docs, _read_training_labels(spark, data_dir))


def _is_held_out_fold() -> Column:
    return assign_fold("doc_id", 4).eqNullSafe(2)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out_fold())
