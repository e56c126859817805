"""Partition a timeline into consecutive slices, each small enough for one task."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from eventknit.functions.times import SECOND, floor_to_multiple
from eventknit.operators.skew import SAMPLE_FRACTION

SAMPLES_PER_PARTITION = 16
MAX_SAMPLES = 2**14
# A slice with at least this many samples holds too large a share of the rows.
HOT_SLICE_SAMPLES = 4


@dataclass(frozen=True)
class TimeSlicing:
    """Time slices of `width_us`, with hot slices subdivided at the split points in `cuts`.

    A split point is a JSON-encoded sort key, so it can separate rows with the same timestamp.
    Slicing only affects how evenly the work is distributed, never the results.
    """

    width_us: int = 10 * SECOND
    cuts: tuple[str, ...] = ()

    def fitted_to(self, df: DataFrame, order: Sequence[str]) -> TimeSlicing:
        """Pick split points from a bounded random sample. `order[0]` is the time in microseconds."""
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_samples = min(SAMPLES_PER_PARTITION * n_partitions, MAX_SAMPLES)
        samples = (
            df.dropna(subset=order[0])
            .select(_build_sort_key(order).alias("place"))
            .sample(SAMPLE_FRACTION, seed=0)
            .groupBy(F.pmod(F.hash("place"), F.lit(n_samples)))
            .agg(F.min_by("place", F.xxhash64("place")).alias("place"))
            .select(
                floor_to_multiple(F.col("place._0"), self.width_us), F.to_json("place")
            )
            .collect()
        )
        sample_counts = Counter(start for start, _ in samples)
        split_points = sorted(
            sort_key
            for start, sort_key in samples
            if sample_counts[start] >= HOT_SLICE_SAMPLES
        )
        return TimeSlicing(self.width_us, tuple(split_points))

    def number(self, df: DataFrame, order: Sequence[str]) -> Column:
        """Return each row's slice id as a (`start`, `piece`) struct, non-decreasing in `order`."""
        start = floor_to_multiple(F.col(order[0]), self.width_us)
        subslice = F.lit(0)
        if self.cuts:
            hot_slice_starts = {
                json.loads(point)["_0"] // self.width_us * self.width_us
                for point in self.cuts
            }
            subslice = F.when(
                start.isin(*hot_slice_starts), self._cuts_passed(df, order)
            ).otherwise(0)
        return F.struct(start.alias("start"), subslice.alias("piece"))

    def _cuts_passed(self, df: DataFrame, order: Sequence[str]) -> Column:
        """Count the split points at or before each row's sort key using binary search."""
        sort_key = _build_sort_key(order)
        schema = ArrayType(df.select(sort_key).schema[0].dataType)
        split_points = F.sort_array(
            F.from_json(F.lit(f"[{','.join(self.cuts)}]"), schema)
        )
        strides = F.lit(
            [2**power for power in reversed(range(len(self.cuts).bit_length()))]
        )

        def search_step(index: Column, stride: Column) -> Column:
            can_advance = F.try_element_at(split_points, index + stride) <= sort_key
            return F.when(can_advance, index + stride).otherwise(index)

        return F.aggregate(strides, F.lit(0), search_step)


def _build_sort_key(order: Sequence[str]) -> Column:
    return F.struct(
        *(F.col(name).alias(f"_{index}") for index, name in enumerate(order))
    )
