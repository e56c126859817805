"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from eventknit.llm.texts import TextBlock
from eventknit.sources.tables import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ÉCOLE \U0001f600 a b\x00c\x0bD",
    "x" * 3_000,
    "ha " * 400,
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "score",
    "spans",
    "size",
    "shard",
    "node",
    "row",
    "rank",
    "matches",
    "found",
    "carried",
    "document",
    "class_id",
    "held_out",
    "n_words",
    "target",
    "categories",
    "fingerprint",
)


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = Random(seed)
    syllables = ["ka", "lo", "mi", "ré", "tu", "sen", "vo", "dra", "pi", "nü"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def block(*texts: str | None) -> TextBlock:
    return TextBlock.of(pa.array(texts, pa.string()))


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (ID, text, optional source) rows, adding `CONFLICTING_COLUMNS`."""
    docs = table(spark, "doc_id long, text string, source string, n_chars long", rows)
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def inject_task_failures(docs: DataFrame) -> DataFrame:
    """Return the same rows in nondeterministic order, failing each task on its first attempt."""

    def reorder_and_fail_once(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(Random().sample(range(len(batch)), len(batch)))
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return docs.mapInArrow(reorder_and_fail_once, docs.schema)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for name in ("documents", "benchmark"):
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()
