"""Backfill archived event topics in batch, then start the streaming job from the saved state.

Together, the two jobs emit the same result messages as a single uninterrupted stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventknit import storage
from eventknit.functions.times import epoch_micros
from eventknit.jobs.aggregate import decode_archive, emit_closed, start_aggregator
from eventknit.jobs.outputs import Outputs
from eventknit.operators.correlate import correlate
from eventknit.operators.decode import decode_states
from eventknit.operators.encode import encode_states
from eventknit.sinks.tables import (
    count_versions,
    get_current_version_path,
    replace_table,
)
from eventknit.sources.tables import SCHEMAS, stream_files
from eventknit.sources.topics import read_topics, stream_topics
from eventknit.spec import EVENT_TOPICS, TIMEOUT_MINUTES, CorrelationSpec
from eventknit.streaming.options import DEFAULT_OPTIONS, StreamOptions

# Orders the backfill's messages and log entries before those of the stream's first micro-batch.
BACKFILL_BATCH = -1


def backfill_and_start_stream(
    spark: SparkSession,
    archive: str,
    source: str | DataFrame,
    outputs: Outputs,
    cutoff: datetime,
    topics: Sequence[str] = EVENT_TOPICS,
    timeout_minutes: float = TIMEOUT_MINUTES,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> list[StreamingQuery]:
    """Correlate `archive` up to and including `cutoff`, then stream later messages from `source`.

    The backfill writes its status table last. If that table exists, the backfill is skipped and the
    stream resumes; otherwise the backfill is rerun and writes only the missing output.
    """
    spec = CorrelationSpec.for_topics(topics, timeout_minutes)
    states_path = outputs.table("saved_states")
    cutoff_us = str(epoch_micros(cutoff))
    if (
        storage.get_or_create_setting(spark, outputs.table("cut"), cutoff_us)
        != cutoff_us
    ):
        raise ValueError(
            f"{outputs.folder} was backfilled up to another time than {cutoff}"
        )
    if not count_versions(spark, states_path):
        history = read_topics(spark, archive, topics).filter(~is_after_cutoff(cutoff))
        with storage.scratch_folder(spark, "backfill") as scratch_dir:
            events = decode_archive(history, spec, outputs, scratch_dir, as_json=True)
            records = storage.materialize(
                correlate(events, spec, as_of=cutoff), scratch_dir
            )
            emit_closed(records, spec, outputs, BACKFILL_BATCH)
            replace_table(
                encode_states(records, spec, slots_are_json=True), states_path
            )

    raw_states = stream_files(
        spark,
        get_current_version_path(spark, states_path),
        SCHEMAS["saved_states"],
        at_once=True,
    )
    saved_states = decode_states(raw_states, spec, as_json=True)
    messages = (
        stream_topics(spark, source, topics) if isinstance(source, str) else source
    )
    return start_aggregator(
        messages.filter(is_after_cutoff(cutoff)), spec, outputs, options, saved_states
    )


def is_after_cutoff(cutoff: datetime) -> Column:
    return F.col("broker_ts") > F.timestamp_micros(F.lit(epoch_micros(cutoff)))
