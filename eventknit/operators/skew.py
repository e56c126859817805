"""Mitigate data skew by spreading hot keys, such as placeholder ids, across tasks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampType

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 6
# Caps the size of any broadcast that has one row per hot key.
MAX_HOT_KEYS = 10_000

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20
FIXED_WIDTH = (BooleanType, NumericType, TimestampType)
N_SALTS = 64


@dataclass(frozen=True)
class KeySplit:
    """A DataFrame split into two parts with disjoint keys.

    All rows of an `ordinary` key can be processed in one task. Rows of a `hot` key must stay
    distributed across the cluster. `hot` is None if there are no hot keys.
    """

    ordinary: DataFrame
    hot: DataFrame | None

    def map(
        self,
        transform: Callable[[DataFrame], DataFrame],
        hot_transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> KeySplit:
        """Apply a per-key transform to each part, preserving the partitioning of `ordinary`."""
        hot_df = None if self.hot is None else (hot_transform or transform)(self.hot)
        return KeySplit(transform(self.ordinary), hot_df)

    def filter(self, condition: Column | str) -> KeySplit:
        return self.map(lambda part: part.filter(condition))

    def union(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def hot_key_test(df: DataFrame, key: str) -> Column | None:
    """Return a predicate matching the most frequent keys, or None if there are no hot keys.

    Hot keys are detected by sampling. The sample only determines which of two exact plans handles
    a key, so it never affects the result.
    """
    hot_keys = (
        df.select(key)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(F.xxhash64(key).alias("fingerprint"))
        .count()
        .filter(F.col("count") >= MIN_SAMPLED_ROWS)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    fingerprints = ", ".join(f"{row.fingerprint}L" for row in hot_keys)
    return F.expr(f"xxhash64(`{key}`) IN ({fingerprints})")


def split_hot_keys(df: DataFrame, key: str) -> KeySplit:
    is_hot = hot_key_test(df, key)
    if is_hot is None:
        return KeySplit(df, None)
    return KeySplit(df.filter(~is_hot), df.filter(is_hot))


def chain_aggregations_by_key(
    df: DataFrame, key: str, steps: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a chain of aggregations whose grouping columns all include `key`.

    Ordinary keys are shuffled once for the whole chain; hot keys are reduced at each step.
    """
    return (
        split_hot_keys(df, key)
        .map(lambda part: steps(part.repartition(key)), steps)
        .union()
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join `df` with a lookup table of any size that has at most one row per key.

    Lookup rows for hot keys are broadcast to avoid shuffling the skewed rows. Falls back to a
    salted join if those lookup rows are variable-width and too large to broadcast.
    """
    is_hot = hot_key_test(df, key)
    if is_hot is None:
        return df.join(lookup, key, how)
    hot_df = df.filter(is_hot)
    hot_lookup = lookup.filter(is_hot)
    if all(
        isinstance(f.dataType, FIXED_WIDTH) for f in lookup.schema
    ) or fits_broadcast(hot_lookup):
        hot_df = hot_df.join(F.broadcast(hot_lookup), key, how)
    else:
        salt = F.pmod(F.xxhash64(F.to_json(F.struct("*"))), F.lit(N_SALTS))
        salted_lookup = hot_lookup.withColumn(
            "_salt", F.explode(F.lit(list(range(N_SALTS))))
        )
        hot_df = (
            hot_df.withColumn("_salt", salt)
            .join(salted_lookup, [key, "_salt"], how)
            .drop("_salt")
        )
    return df.filter(~is_hot).join(lookup, key, how).unionByName(hot_df)


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether `df` is within the row and byte limits for broadcasting.

    Stops reading once the row limit is exceeded.
    """
    row_sizes = df.select(F.octet_length(F.to_json(F.struct("*"))).alias("size"))
    collected_sizes = row_sizes.take(max_rows + 1)
    return (
        len(collected_sizes) <= max_rows
        and sum(row.size for row in collected_sizes) <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits. Otherwise the join shuffles and splits skewed partitions."""
    return F.broadcast(df) if fits_broadcast(df) else df
