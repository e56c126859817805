"""Re-key event topics by transaction id so one consumer receives all messages of a transaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventknit import storage
from eventknit.jobs.outputs import Outputs
from eventknit.jobs.quarantine import start_quarantine
from eventknit.operators.decode import MESSAGE_ID, get_valid_messages
from eventknit.operators.sequences import with_running_measures, sum_preceding
from eventknit.operators.skew import skew_join, split_hot_keys
from eventknit.operators.slicing import TimeSlicing
from eventknit.sinks.tables import KeyedTable, append_batch
from eventknit.sources.topics import stream_topics
from eventknit.spec import EVENT_TOPICS
from eventknit.streaming.runner import cached, start_batches

KEY = "transaction_id"
REKEYED_SCHEMA = (
    "topic STRING, partition_no INT, msg_offset BIGINT, transaction_id STRING, new_key BINARY, "
    "new_partition INT, seq_no BIGINT, msg_value BINARY, broker_ts TIMESTAMP"
)


def rekey_topics(
    spark: SparkSession,
    source: str | DataFrame,
    outputs: Outputs,
    topics: Sequence[str] = EVENT_TOPICS,
    n_partitions: int = 2,
) -> list[StreamingQuery]:
    """Start or resume writing deduplicated valid messages, partitioned by topic and new partition.

    The new key is the transaction id, and its hash determines the new partition. `seq_no` numbers
    each transaction's messages across all topics, ordered by micro-batch and then by timestamp.
    Invalid messages are quarantined.
    """
    if storage.get_or_create_setting(
        spark, outputs.table("partitions"), str(n_partitions)
    ) != str(n_partitions):
        raise ValueError(
            f"{outputs.folder} was started with another number of partitions"
        )
    messages = (
        stream_topics(spark, source, topics) if isinstance(source, str) else source
    )
    storage.make_folder(spark, outputs.results)
    counters = KeyedTable(
        spark,
        outputs.table("counters"),
        f"{KEY} STRING, seq_no BIGINT",
        [KEY],
        lambda df: df.groupBy(KEY).agg(F.max("seq_no").alias("seq_no")),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as deduplicated:
            new_messages = _drop_already_stored(deduplicated, outputs.results)
            sequenced = _with_sequence_numbers(
                new_messages, counters.read(before=batch_id)
            )
            batch_path = append_batch(
                sequenced, outputs.results, batch_id, ["topic", "new_partition"]
            )
        counters.upsert(read_rekeyed(spark, batch_path), batch_id)

    rekeyed = get_valid_messages(messages, topics).select(
        *MESSAGE_ID,
        KEY,
        F.col(KEY).cast("binary").alias("new_key"),
        F.pmod(F.xxhash64(KEY), F.lit(n_partitions)).cast("int").alias("new_partition"),
        "msg_value",
        "broker_ts",
    )
    return [
        start_quarantine(messages, topics, outputs),
        start_batches(rekeyed, outputs.checkpoint("rekey"), write_batch),
    ]


def read_rekeyed(spark: SparkSession, path: str) -> DataFrame:
    columns = (column.split()[0] for column in REKEYED_SCHEMA.split(", "))
    return spark.read.schema(REKEYED_SCHEMA).parquet(path).select(*columns)


def _drop_already_stored(messages: DataFrame, path: str) -> DataFrame:
    """Drop redelivered messages, checking only stored rows within the batch's time range."""
    broker_ts_us = F.unix_micros("broker_ts")
    time_range = messages.agg(F.min(broker_ts_us), F.max(broker_ts_us)).first()
    min_ts, max_ts = (
        F.timestamp_micros(F.lit(value).cast("long")) for value in time_range
    )
    stored = read_rekeyed(messages.sparkSession, path)
    stored_in_range = stored.filter(F.col("broker_ts").between(min_ts, max_ts))
    return messages.join(
        stored_in_range.select(*MESSAGE_ID), list(MESSAGE_ID), "left_anti"
    )


def _with_sequence_numbers(messages: DataFrame, counters: DataFrame) -> DataFrame:
    """Add `seq_no`, continuing each transaction's counter. Hot keys are sorted in time slices."""
    timestamped = messages.withColumn("at_us", F.unix_micros("broker_ts"))
    order_cols = ["at_us", *MESSAGE_ID]
    preceding_count = sum_preceding(F.lit(1))

    def count_preceding_in_slices(hot_df: DataFrame) -> DataFrame:
        slice_id = (
            TimeSlicing().fitted_to(timestamped, order_cols).number(hot_df, order_cols)
        )
        return with_running_measures(
            hot_df, [KEY], order_cols, slice_id, n_before=preceding_count
        )

    counted = split_hot_keys(timestamped, KEY).map(
        lambda normal_df: with_running_measures(
            normal_df, [KEY], order_cols, None, n_before=preceding_count
        ),
        count_preceding_in_slices,
    )
    joined = counted.map(
        lambda normal_df: normal_df.join(counters, KEY, "left"),
        lambda hot_df: skew_join(hot_df, counters, KEY),
    )
    seq_no = F.zeroifnull("seq_no") + F.col("n_before") + 1
    return joined.union().select(*messages.columns, seq_no.alias("seq_no"))
