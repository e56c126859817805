"""Post-processing helpers for small reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_missing_groups(
    report: DataFrame, keys: Sequence[str], required_values: Sequence
) -> DataFrame:
    """Ensure the report's first key column includes all `required_values`, even those with no data.

    Added rows have counts of 0 and nulls in the remaining columns.
    """
    required_groups = report.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(required_values))).alias(keys[0])
    )
    measure_types = {
        name: sql_type for name, sql_type in report.dtypes if name not in keys
    }
    return (
        report.unionByName(required_groups, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in measure_types))
        .fillna(
            {
                name: 0
                for name, sql_type in measure_types.items()
                if sql_type == "bigint"
            }
        )
    )
