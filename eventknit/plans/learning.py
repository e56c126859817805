"""Train and apply the models on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.functions.times import get_max_timestamp, start_of_day
from eventknit.models.forecasts import (
    forecast_duration,
    forecast_expiry,
    build_first_event_features,
)
from eventknit.models.outliers import (
    rank_outliers,
    score_outliers,
    build_transaction_features,
)
from eventknit.models.routes import timing_profiles
from eventknit.models.templates import learn_templates, extract_line_shapes
from eventknit.operators.contexts import with_active_deployment, with_latest_context
from eventknit.operators.correlate import correlate
from eventknit.operators.enrich import enrich
from eventknit.operators.events import has_status
from eventknit.sources.tables import read_table
from eventknit.spec import COMPLETE, SERVICE_LOGS

WAIT_COLUMNS = ("wait_a", "wait_b", "wait_c", "wait_d", "wait_e")
N_PROFILES = 6


@storage.with_scratch
def predict_expiry(spark: SparkSession, data_dir: str, scratch: str) -> DataFrame:
    """Predict expiry probability for the last day's transactions, training on earlier days."""
    logs = read_table(spark, data_dir, "service_logs")
    last_day = start_of_day(get_max_timestamp(logs, "arrived_at"))
    features = build_first_event_features(
        logs, read_table(spark, data_dir, "txn_contexts")
    )
    deployments = read_table(spark, data_dir, "deployments")
    transactions = storage.materialize(
        with_active_deployment(features, deployments, "logged_at"), scratch
    )
    return forecast_expiry(
        closed=transactions.filter(F.col("closed_at") < last_day),
        upcoming=transactions.filter(F.col("first_ts") >= last_day),
    ).select("transaction_id", "status", "p_expire")


@storage.with_scratch
def predict_completion_time(
    spark: SparkSession, data_dir: str, scratch: str
) -> DataFrame:
    """Return predicted and actual durations for the last day's completed transactions."""
    logs = read_table(spark, data_dir, "service_logs")
    last_day = start_of_day(get_max_timestamp(logs, "arrived_at"))
    features = build_first_event_features(
        logs, read_table(spark, data_dir, "txn_contexts")
    )
    transactions = storage.materialize(features.filter(has_status(COMPLETE)), scratch)
    return forecast_duration(
        completed=transactions.filter(F.col("closed_at") < last_day),
        upcoming=transactions.filter(F.col("first_ts") >= last_day),
    ).select("transaction_id", F.col("duration_us").alias("actual_us"), "predicted_us")


@storage.with_scratch
def cluster_timing_profiles(
    spark: SparkSession, data_dir: str, scratch: str
) -> DataFrame:
    """Cluster completed transactions into six profiles by the timing of each service's event."""
    logs = read_table(spark, data_dir, "service_logs")
    return timing_profiles(logs, SERVICE_LOGS, WAIT_COLUMNS, N_PROFILES, scratch)


@storage.with_scratch
def mine_log_templates(spark: SparkSession, data_dir: str, scratch: str) -> DataFrame:
    """Mine templates from each service's free-text logs and count the lines per template."""
    logs = read_table(spark, data_dir, "service_logs").select(
        "log_id", "event_type", "payload"
    )
    shapes = storage.materialize(
        extract_line_shapes(logs.distinct(), "payload")
        .groupBy("event_type", "shape")
        .agg(F.count("*").alias("n_lines"), F.min("line").alias("example")),
        scratch,
    )
    return (
        shapes.join(
            learn_templates(shapes, "event_type", scratch), ["event_type", "shape"]
        )
        .groupBy("event_type", "template_id", "template")
        .agg(F.sum("n_lines").alias("n_lines"), F.min("example").alias("example"))
    )


@storage.with_scratch
def index_records_by_template(
    spark: SparkSession, data_dir: str, scratch: str
) -> DataFrame:
    """Build an inverted index from log templates to the correlated record slots containing them."""
    logs = read_table(spark, data_dir, "service_logs")
    slot_cols = [
        F.col(slot).alias(name)
        for name, slot in zip(SERVICE_LOGS.types, SERVICE_LOGS.slots)
    ]
    payloads = correlate(logs, SERVICE_LOGS).unpivot(
        ["transaction_id", "status"], slot_cols, "event_type", "payload"
    )
    shape_id = F.md5(F.concat_ws("\n", "event_type", "shape")).alias("shape_id")
    templates = learn_templates(
        extract_line_shapes(logs, "payload"), "event_type", scratch
    )
    templates = storage.materialize(templates.select(shape_id, "template_id"), scratch)
    return (
        enrich(
            extract_line_shapes(payloads, "payload").select("*", shape_id),
            templates,
            "shape_id",
        )
        .groupBy("template_id", "transaction_id", "status", "event_type")
        .agg(F.count("*").alias("n_lines"))
    )


@storage.with_scratch
def flag_unusual_transactions(
    spark: SparkSession, data_dir: str, scratch: str
) -> DataFrame:
    """Rank completed and expired transactions that are outliers for their flow, with a reason."""
    features = with_latest_context(
        build_transaction_features(
            read_table(spark, data_dir, "service_logs"), SERVICE_LOGS
        ),
        read_table(spark, data_dir, "txn_contexts"),
        "flow_name",
    )
    scored = storage.materialize(
        score_outliers(features, "flow_name", scratch), scratch
    )
    return rank_outliers(scored, "transaction_id", scratch)
