"""Union one source per event type into a single table, tagging each row with its source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventknit.spec import slot_field

LOG_LINE_SCHEMA = "log_id BIGINT, transaction STRING, log STRING, arrived_at TIMESTAMP"


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sources, adding the source name as `topic` and the matching `slot_name`."""
    tagged_dfs = (
        df.withColumns({"topic": F.lit(topic), "slot_name": F.lit(slot_field(topic))})
        for topic, df in sources.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def read_log_folders(
    spark: SparkSession, root: str, topics: Sequence[str], streaming: bool = False
) -> DataFrame:
    """Read the JSON lines in the folders `root/<topic>` as one event table, one row per line.

    Lines have no type field, so the folder determines the event type. Timestamps without an
    offset are parsed as UTC.
    """

    def read_topic(topic: str) -> DataFrame:
        reader = spark.readStream if streaming else spark.read
        return (
            reader.schema(LOG_LINE_SCHEMA)
            .option("timeZone", "UTC")
            .json(f"{root}/{topic}")
        )

    return union_sources({topic: read_topic(topic) for topic in topics}).select(
        "log_id",
        "topic",
        "slot_name",
        F.col("transaction").alias("transaction_id"),
        F.col("log").alias("payload"),
        "arrived_at",
    )
