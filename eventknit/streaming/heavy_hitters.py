"""Detect heavy-hitter keys in a stream using a fixed amount of memory per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventknit.functions.times import to_utc_date

SHARDS = 16
# Tracking this many keys keeps a sketch's error below 0.2% of its row count.
TRACKED_KEYS = 1_500
# At most this many keys can each account for 0.5% of a day's rows.
REPORTED_KEYS = 200
# Midpoint between the frequency that must be reported (1%) and the one that must not (0.5%).
HEAVY_HITTER_THRESHOLD = 0.0075


def build_frequent_key_sketches(df: DataFrame, key: str, time: str) -> DataFrame:
    """Compute the exact `n_rows` and the top keys (`leaders`) of a frequent-items sketch per UTC
    `day` and key shard. Sharding avoids merging a whole day in a single task.
    """
    top_keys = F.call_function(
        "approx_top_k", F.col(key), F.lit(REPORTED_KEYS), F.lit(TRACKED_KEYS)
    )
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(
            to_utc_date(time).alias("day"),
            F.pmod(F.xxhash64(key), F.lit(SHARDS)).alias("shard"),
        )
        .agg(F.count("*").alias("n_rows"), top_keys.alias("leaders"))
    )


def find_heavy_hitters(sketches: DataFrame, key: str) -> DataFrame:
    """Return each day's heavy hitters, given the latest sketch rows.

    Includes every key with at least 1% of the day's rows, and none with less than 0.5%.
    """
    n_day_rows = F.sum("n_rows").over(Window.partitionBy("day"))
    return (
        sketches.withColumn("n_day_rows", n_day_rows)
        .select("day", F.inline("leaders").alias(key, "est_rows"), "n_day_rows")
        .filter(F.col("est_rows") >= HEAVY_HITTER_THRESHOLD * F.col("n_day_rows"))
    )
