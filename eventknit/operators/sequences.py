"""Window functions over groups that are too large for one task.

Each group is split into consecutive slices that are sorted in parallel. Values carried across
slice boundaries are computed from one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class WindowMeasure:
    """A window function and the operations needed to combine its results across slices."""

    value: Column | str
    over: Callable[[Column | str, WindowSpec], Column]
    summarise: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_preceding(value: Column | str) -> WindowMeasure:
    """Build a measure for the sum of all preceding rows (0 for the first row)."""
    return WindowMeasure(
        value,
        lambda column, window: F.coalesce(
            F.sum(column).over(_preceding_rows(window)), F.lit(0)
        ),
        F.sum,
        lambda local, carry: local + carry,
    )


def bit_or_preceding(value: Column | str) -> WindowMeasure:
    """Build a measure for the bitwise OR of all preceding rows (0 for the first row)."""
    return WindowMeasure(
        value,
        lambda column, window: F.coalesce(
            F.bit_or(column).over(_preceding_rows(window)), F.lit(0)
        ),
        F.bit_or,
        lambda local, carry: local.bitwiseOR(carry),
    )


def max_preceding(value: Column | str) -> WindowMeasure:
    """Build a measure for the maximum of all preceding rows (null for the first row)."""
    return WindowMeasure(
        value,
        lambda column, window: F.max(column).over(_preceding_rows(window)),
        F.max,
        F.greatest,
    )


def lag_monotonic(value: Column | str) -> WindowMeasure:
    """Build a lag measure. `value` must be non-null and non-decreasing in the window order."""
    return WindowMeasure(
        value, lambda column, window: F.lag(column).over(window), F.max, F.coalesce
    )


def lead_monotonic(value: Column | str) -> WindowMeasure:
    """Build a lead measure. `value` must be non-null and non-decreasing in the window order."""
    return WindowMeasure(
        value, lambda column, window: F.lead(column).over(window), F.min, F.coalesce
    )


def with_running_measures(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    slice_of: Column | None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by `by` and sorted by `order`.

    `slice_of` gives each row's slice number and must be non-decreasing in `order`. Pass None if
    every group is known to be small.
    """
    if slice_of is None:
        window = Window.partitionBy(*by).orderBy(*order)
        return df.withColumns(
            {name: m.over(m.value, window) for name, m in measures.items()}
        )

    cross_slice_window = Window.partitionBy(*by).orderBy("_slice_no")
    # A struct join key makes the join null-safe on the grouping columns.
    slice_key = F.struct(*by, "_slice_no").alias("_slice")
    sliced_df = df.withColumn("_slice_no", slice_of)
    carry_df = (
        sliced_df.groupBy(*by, "_slice_no")
        .agg(*(m.summarise(m.value).alias(name) for name, m in measures.items()))
        .select(
            slice_key,
            F.struct(
                *(
                    m.over(name, cross_slice_window).alias(name)
                    for name, m in measures.items()
                )
            ).alias("_carried"),
        )
    )
    slice_window = Window.partitionBy("_slice").orderBy(*order)
    measure_cols = (
        m.combine(m.over(m.value, slice_window), F.col("_carried")[name]).alias(name)
        for name, m in measures.items()
    )
    return (
        sliced_df.select("*", slice_key)
        .join(carry_df, "_slice")
        .select(*df.columns, *measure_cols)
    )
