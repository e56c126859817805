"""A binned range join that avoids a Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventknit.functions.times import floor_to_multiple
from eventknit.operators.skew import broadcast_if_small


def range_join(
    points: DataFrame, intervals: DataFrame, bin_size_us: int, on: Sequence[str] = ()
) -> DataFrame:
    """Join points to intervals where `start_us < at_us < end_us` and the `on` columns match.

    Exploding each interval into the time bins it overlaps makes this an equi-join.
    """
    at_us = F.col("at_us")
    start_us = F.col("start_us")
    end_us = F.col("end_us")
    bins = F.sequence(
        floor_to_multiple(start_us, bin_size_us), end_us, F.lit(bin_size_us)
    )
    binned_intervals = broadcast_if_small(
        intervals.withColumn("_cell", F.explode(bins))
    )
    return (
        points.withColumn("_cell", floor_to_multiple(at_us, bin_size_us))
        .join(binned_intervals, ["_cell", *on])
        .filter((start_us < at_us) & (at_us < end_us))
        .drop("_cell")
    )
