"""Build training blocks from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a session, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. All stages but the last preserve the input columns,
including extra ones. Empty input produces empty output, and null text is treated as empty.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.llm.decontamination import remove_contaminated
from eventknit.llm.mixing import mix_sources
from eventknit.llm.near_duplicates import remove_near_duplicates
from eventknit.llm.quality import filter_by_quality
from eventknit.llm.queries import (
    fit_corpus_quality_model,
    read_corpus_table,
    source_weights,
)
from eventknit.llm.secret_scan import redact_secrets
from eventknit.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `sf_dir`."""
    return filter_by_quality(docs, fit_corpus_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate cluster. Rows with a null id are retained."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and adjust `n_chars`. No rows are dropped."""
    text_length = F.zeroifnull(F.length("text"))
    redacted = redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return redacted.withColumn("n_chars", F.col("n_chars") + text_length)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources at their target weights and pack the words into blocks by shard and slot.

    A null source is treated as a separate source, and duplicate rows are counted once.
    """
    return mix_sources(docs, source_weights).blocks()


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, writing each result to shared storage as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    with storage.scratch_folder(spark, "stages") as scratch_dir:
        for stage_number, (_, stage) in enumerate(STAGES, start=1):
            output_dir = scratch_dir if stage_number < len(STAGES) else None
            docs = storage.materialize(stage(spark, docs, sf_dir), output_dir)
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn raw documents into training blocks.")
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="new Parquet folder for the blocks, split by shard"
    )
    args = parser.parse_args()
    blocks = run(build_session("corpus pipeline"), args.data)
    blocks.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        args.output
    )


if __name__ == "__main__":
    main()
