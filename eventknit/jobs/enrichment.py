"""Enrich closed records with the transaction context recorded by the gateway."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventknit.functions.times import to_utc_date
from eventknit.jobs.outputs import Outputs
from eventknit.operators.contexts import (
    get_latest_contexts,
    with_context_as_of,
    with_latest_context,
)
from eventknit.operators.correlate import correlate
from eventknit.operators.enrich import enrich
from eventknit.operators.events import is_closed, get_rejected_rows
from eventknit.operators.outcomes import outcomes
from eventknit.sinks.tables import read_current, replace_table
from eventknit.sources.tables import stream_files
from eventknit.spec import SERVICE_LOGS
from eventknit.streaming.contexts import with_streamed_context
from eventknit.streaming.correlate import correlate_stream
from eventknit.streaming.options import DEFAULT_OPTIONS, StreamOptions
from eventknit.streaming.runner import start_parquet_sink

CONTEXT_COLUMNS = ("tenant_id", "flow_name", "channel")


def store_enriched_records(
    logs: DataFrame, contexts: DataFrame, tenants: DataFrame, outputs: Outputs
) -> DataFrame:
    """Correlate service logs, join context and tenant data, and write closed records partitioned
    by close date and status. Invalid rows are quarantined. A rerun overwrites both tables.
    """
    replace_table(get_rejected_rows(logs, SERVICE_LOGS).distinct(), outputs.quarantine)
    records = (
        correlate(logs, SERVICE_LOGS)
        .filter(is_closed())
        .select("transaction_id", "status", *SERVICE_LOGS.slots, "closed_at")
        .withColumn("close_date", to_utc_date("closed_at"))
    )
    with_context = with_latest_context(records, contexts, *CONTEXT_COLUMNS)
    enriched = enrich(with_context, tenants, "tenant_id")
    result = enriched.select(*with_context.columns, "tenant_name", "tier")
    return replace_table(result, outputs.results, ["close_date", "status"])


def store_with_context_at_close(
    logs: DataFrame, contexts: DataFrame, path: str
) -> DataFrame:
    """Write each closed transaction with its context as of the close time."""
    closed_outcomes = outcomes(logs, SERVICE_LOGS).filter(is_closed())
    records = closed_outcomes.select("transaction_id", "status", "closed_at")
    return replace_table(
        with_context_as_of(records, contexts, "closed_at", *CONTEXT_COLUMNS), path
    )


def refresh_contexts(contexts: DataFrame, path: str) -> DataFrame:
    """Merge the latest contexts into stored records and return old and new values of changed rows.

    Records without a matching context are unchanged, and no records are inserted.
    """
    existing = read_current(contexts.sparkSession, path)
    latest = get_latest_contexts(contexts, *CONTEXT_COLUMNS).select(
        "transaction_id", F.struct(*CONTEXT_COLUMNS).alias("new")
    )
    old_context = F.struct(*CONTEXT_COLUMNS)
    new_context = F.col("new")
    updates = {
        name: F.coalesce(new_context, old_context)[name] for name in CONTEXT_COLUMNS
    }
    updates["replaced_context"] = F.when(new_context != old_context, old_context)
    merged = (
        existing.join(latest, "transaction_id", "left").withColumns(updates).drop("new")
    )

    change_columns = []
    for name in CONTEXT_COLUMNS:
        change_columns.append(F.col("replaced_context")[name].alias(f"old_{name}"))
        change_columns.append(F.col(name).alias(f"new_{name}"))
    refreshed = replace_table(merged, path)
    return refreshed.filter(F.isnotnull("replaced_context")).select(
        "transaction_id", *change_columns
    )


def read_enriched_outcomes(spark: SparkSession, path: str) -> DataFrame:
    schema = (
        "transaction_id STRING, status STRING, closed_at TIMESTAMP, tenant_id BIGINT, "
        "channel STRING, tier STRING"
    )
    return spark.read.schema(schema).parquet(path)


def start_enrichment(
    logs: DataFrame,
    contexts: DataFrame,
    tenants: DataFrame,
    outputs: Outputs,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> list[StreamingQuery]:
    """Append each transaction to the results as it closes, with its context as of the close time.

    `logs` and `contexts` are streams, each ordered by its own timestamp; `tenants` is static. One
    query correlates the logs. A second buffers each record until `contexts` catches up with it,
    so the result does not depend on how far either stream lags behind the other.
    """
    checkpoint = outputs.checkpoint()
    closed_path = outputs.table("closings")
    records = correlate_stream(
        logs, replace(SERVICE_LOGS, payload=None), checkpoint, options
    )
    records = records.select("transaction_id", "status", "closed_at")
    correlator = start_parquet_sink(
        records, checkpoint, closed_path, trigger=options.trigger
    )

    closed = stream_files(logs.sparkSession, closed_path, records.schema)
    enrich_checkpoint = outputs.checkpoint("enrich")
    with_context = with_streamed_context(
        closed,
        contexts,
        "tenant_id",
        "channel",
        checkpoint=enrich_checkpoint,
        options=options,
    )
    enriched = enrich(with_context, tenants.select("tenant_id", "tier"), "tenant_id")
    return [
        correlator,
        start_parquet_sink(enriched, enrich_checkpoint, outputs.results),
    ]
