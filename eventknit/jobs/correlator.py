"""Jobs that correlate a stream of typed events into a table of closed records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventknit import storage
from eventknit.jobs.outputs import Outputs
from eventknit.operators.decode import decode_states
from eventknit.sinks.tables import append_batch
from eventknit.sources.tables import SCHEMAS, stream_files
from eventknit.spec import SERVICE_LOGS, CorrelationSpec
from eventknit.streaming.correlate import correlate_stream
from eventknit.streaming.options import DEFAULT_OPTIONS, StreamOptions
from eventknit.streaming.resequence import exceeds_max_delay, resequence
from eventknit.streaming.runner import start_with_backpressure, start_parquet_sink


def start_correlator(
    rows: DataFrame,
    spec: CorrelationSpec,
    outputs: Outputs,
    options: StreamOptions = DEFAULT_OPTIONS,
    saved: DataFrame | None = None,
    run_no: int = 1,
) -> StreamingQuery:
    """Append each record to the results as it closes, partitioned by status.

    When restarted with the same outputs, the job resumes from its checkpoint. A changed timeout
    also applies to transactions that are still open. Records are labelled with `run_no`.
    """
    checkpoint = outputs.checkpoint()
    records = correlate_stream(rows, spec, checkpoint, options, saved)
    labelled = records.drop("first_us", "last_us").withColumn("run_no", F.lit(run_no))
    return start_parquet_sink(
        labelled, checkpoint, outputs.results, ["status"], options.trigger
    )


def resume_from_saved_states(
    rows: DataFrame,
    states_path: str,
    spec: CorrelationSpec,
    outputs: Outputs,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> list[StreamingQuery]:
    """Resume correlation from a stopped worker's status table at `states_path`.

    Open transactions are resumed, closed ones are never re-emitted, and malformed states are
    quarantined. The table is read as a second streaming source, so the checkpoint marks it as
    processed and a restart does not reload it.
    """
    raw = stream_files(
        rows.sparkSession, states_path, SCHEMAS["saved_states"], at_once=True
    )
    states = decode_states(raw, spec)
    invalid_states = states.filter(F.isnotnull("reason")).select(*raw.columns, "reason")
    valid_states = states.filter(F.isnull("reason")).withColumnRenamed(
        "transaction_id", spec.key
    )
    return [
        start_parquet_sink(
            invalid_states, outputs.checkpoint("quarantine"), outputs.quarantine
        ),
        start_correlator(rows, spec, outputs, options, saved=valid_states),
    ]


def start_out_of_order_correlator(
    rows: DataFrame,
    spec: CorrelationSpec,
    arrival_col: str,
    max_delay: timedelta,
    outputs: Outputs,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> list[StreamingQuery]:
    """Correlate by event time (`spec.time`) when the input is ordered by `arrival_col`.

    Rows delayed by more than `max_delay` are written to the `overdue` side table. The rest are
    reordered by one query and correlated by a downstream query.
    """
    spark = rows.sparkSession
    ordered_path = outputs.table("in_order")
    storage.make_folder(spark, ordered_path)
    ordered_rows = stream_files(spark, ordered_path, rows.schema, at_once=True)
    correlator = start_correlator(ordered_rows, spec, outputs, options)
    overdue_rows = rows.filter(exceeds_max_delay(spec, arrival_col, max_delay))
    return [
        start_parquet_sink(
            overdue_rows, outputs.checkpoint("overdue"), outputs.table("overdue")
        ),
        start_with_backpressure(
            resequence(rows, spec, arrival_col, max_delay, options),
            outputs.checkpoint("resequence"),
            lambda batch, batch_id: append_batch(batch, ordered_path, batch_id),
            correlator,
            options.wall_clock,
        ),
        correlator,
    ]


def read_log_records(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Read the records written so far by a service log correlator. The result may be empty."""
    schema = (
        f"transaction_id STRING, status STRING, {SERVICE_LOGS.slots_ddl}, n_types INT, "
        "missing_types STRING, first_ts TIMESTAMP, last_ts TIMESTAMP, closed_at TIMESTAMP, "
        "n_accepted BIGINT, resumed BOOLEAN, position STRUCT<log_id: BIGINT>, run_no INT"
    )
    return spark.read.schema(schema).parquet(outputs.results)
