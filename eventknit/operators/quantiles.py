"""Exact percentiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS_PER_DOUBLING = 256


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: dict[str, int]
) -> DataFrame:
    """Return `n_values`, `mean` and the named percentiles per group. Percentile `p` is the value
    at rank ceiling(p * n_values / 100) in ascending order.

    A logarithmic histogram locates the bin containing each target rank, and only the distinct
    values in those bins are sorted. A group has at most 32,256 bins, regardless of its row count.
    """
    value = F.col(value_col)
    magnitude = F.log2(F.abs(value.cast("double")) + 1)
    bin_no = F.floor(F.signum(value) * magnitude * BINS_PER_DOUBLING)
    # Drop nulls after counting so that a shuffle within `df` can be reused by other consumers.
    value_counts = (
        df.groupBy(*by, value_col)
        .agg(F.count(value_col).alias("n"))
        .filter(F.col("n") > 0)
        .withColumn("bin_no", bin_no)
    )
    # A struct join key makes the join null-safe on the grouping columns.
    bin_key = F.struct(*by, "bin_no").alias("bin")

    def reaches_percentile(count: Column, percentile: int) -> Column:
        return count * 100 >= F.col("n_values") * percentile

    group_window = Window.partitionBy(*by)
    preceding_count = F.col("through") - F.col("n")
    cumulative_count = F.col("through")
    target_bins = (
        value_counts.groupBy(*by, "bin_no")
        .agg(
            F.sum("n").alias("n"),
            F.sum(value.cast("double") * F.col("n")).alias("total"),
        )
        .withColumns(
            {
                "n_values": F.sum("n").over(group_window),
                "mean": F.sum("total").over(group_window)
                / F.sum("n").over(group_window),
                "through": F.sum("n").over(group_window.orderBy("bin_no")),
            }
        )
        .filter(
            reduce(
                or_,
                (
                    reaches_percentile(cumulative_count, p)
                    & ~reaches_percentile(preceding_count, p)
                    for p in percentiles.values()
                ),
            )
        )
        .select(bin_key, "n_values", "mean", preceding_count.alias("below"))
    )
    rank = F.col("below") + F.sum("n").over(
        Window.partitionBy("bin").orderBy(value_col)
    )
    percentile_aggs = (
        F.min(F.when(reaches_percentile(cumulative_count, p), value)).alias(name)
        for name, p in percentiles.items()
    )
    return (
        value_counts.select("*", bin_key)
        .join(target_bins, "bin")
        .withColumn("through", rank)
        .groupBy(*by, "n_values", "mean")
        .agg(*percentile_aggs)
    )
