"""Read the Parquet tables in a data folder using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventknit import storage
from eventknit.session import BYTES_PER_ROW, max_batch_rows

MESSAGE_SCHEMA = (
    "msg_offset BIGINT, topic STRING, partition_no INT, msg_key BINARY, msg_value BINARY, "
    "broker_ts TIMESTAMP"
)

SCHEMAS = {
    "service_logs": (
        "log_id BIGINT, transaction_id STRING, event_type STRING, payload STRING, "
        "event_ts TIMESTAMP, arrived_at TIMESTAMP, instance_id BIGINT"
    ),
    "topic_messages": MESSAGE_SCHEMA,
    "result_messages": MESSAGE_SCHEMA,
    "saved_states": "transaction_id STRING, state_json STRING",
    "txn_contexts": (
        "context_id BIGINT, transaction_id STRING, tenant_id BIGINT, flow_name STRING, "
        "channel STRING, retry_of STRING, recorded_at TIMESTAMP"
    ),
    "tenants": "tenant_id BIGINT, tenant_name STRING, tier STRING",
    "service_instances": (
        "instance_id BIGINT, service_name STRING, host_name STRING, zone_name STRING"
    ),
    "deployments": "deployment_id BIGINT, instance_id BIGINT, build STRING, deployed_at TIMESTAMP",
    "flow_specs": "flow_name STRING, expected_types ARRAY<STRING>, ttl_minutes INT",
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, "
        "props STRING"
    ),
    "customer": "c_custkey BIGINT, c_name STRING, c_mktsegment STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, with no ordering guarantee."""
    return stream_files(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_files(
    spark: SparkSession, path: str, schema: StructType | str, at_once: bool = False
) -> DataFrame:
    """Stream a Parquet file, or the files that land in a folder, oldest file first.

    Each micro-batch reads whole files totaling roughly `max_batch_rows` rows, or all available
    files if `at_once` is set.
    """
    if storage.is_file(spark, path):
        # The file source only accepts a single file if it is given as a glob pattern.
        folder, separator, filename = path.rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if not at_once:
        reader = reader.option(
            "maxBytesPerTrigger", max_batch_rows(spark) * BYTES_PER_ROW
        )
    return reader.parquet(path)
