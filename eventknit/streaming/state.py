"""Read-only access to the checkpointed state of a streaming correlation query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.functions.type_sets import format_missing_types
from eventknit.spec import CorrelationSpec

# Stateful operator IDs, which Spark assigns from the sink toward the source.
LANES, KEYS_SEEN = 0, 1


def read_state(
    spark: SparkSession, spec: CorrelationSpec, checkpoint: str
) -> DataFrame:
    """Return one row per transaction in state as of the last committed batch, with `is_closed`.

    Open transactions also include their slots, `missing_types`, `last_ts` and `expires_at`.
    Non-string keys and payloads are returned in their stored JSON form.
    """
    is_open = F.col("value").isNotNull()
    return _read_state_entries(spark, checkpoint).select(
        F.col("key").alias(spec.key),
        (~is_open).alias("is_closed"),
        *(
            F.col("value.slots")[index].payload.alias(slot)
            for index, slot in enumerate(spec.slots)
        ),
        F.when(is_open, format_missing_types("value.seen", spec.types)).alias(
            "missing_types"
        ),
        F.timestamp_micros("value.last_us").alias("last_ts"),
        F.timestamp_micros(F.col("value.last_us") + spec.ttl_us).alias("expires_at"),
    )


def _read_state_entries(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return each `key` in state, with its open transaction as `value` (null if closed)."""
    if not storage.glob(spark, f"{checkpoint}/commits/[0-9]*"):
        value_ddl = "STRUCT<slots: ARRAY<STRUCT<payload: STRING>>, seen: BIGINT, last_us: BIGINT>"
        return spark.createDataFrame([], f"key STRING, value {value_ddl}")

    def read_state_store(operator_id: int) -> DataFrame:
        return (
            spark.read.format("statestore")
            .option("operatorId", operator_id)
            .load(checkpoint)
        )

    buckets_df = read_state_store(LANES).select("value.groupState.*")
    open_df = buckets_df.select(F.explode("open"))
    if storage.glob(spark, f"{checkpoint}/state/{KEYS_SEEN}"):
        return (
            read_state_store(KEYS_SEEN).select("key.key").join(open_df, "key", "left")
        )
    closed_keys_df = buckets_df.select(F.explode(F.map_keys("closed")).alias("key"))
    return open_df.unionByName(closed_keys_df, allowMissingColumns=True)
