"""Write raw messages to a permanent archive, from which correlation can be replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventknit.functions.times import to_utc_date
from eventknit.jobs.outputs import Outputs
from eventknit.sinks.topics import open_topics, send_messages
from eventknit.streaming.runner import cached, start_batches


def start_archiver(messages: DataFrame, outputs: Outputs) -> StreamingQuery:
    """Archive each message once and unchanged, valid or not, partitioned by date and topic.

    Messages are deduplicated against the archive itself, so redeliveries are detected however
    late they arrive, without unbounded streaming state.
    """
    open_topics(messages.sparkSession, outputs.results)

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch) as cached_batch:
            send_messages(cached_batch, outputs.results)

    return start_batches(messages, outputs.checkpoint("archive"), write_batch)


def build_manifest(archive: DataFrame) -> DataFrame:
    """Return the message count, offset range and payload size per date, topic and partition."""
    return archive.groupBy(
        to_utc_date("broker_ts").alias("broker_date"), "topic", "partition_no"
    ).agg(
        F.count("*").alias("n_messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias("value_bytes"),
    )
