"""Event type sets encoded as BIGINT bitmasks: bit `i` represents the `i`-th expected type."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def type_index(event_type: Column, types: Sequence[str]) -> Column:
    """Return the zero-based index of `event_type` in `types`, or -1 if it is not found."""
    index = F.when(event_type == types[0], 0)
    for position, name in enumerate(types[1:], start=1):
        index = index.when(event_type == name, position)
    return index.otherwise(-1)


def singleton_type_mask(index: Column) -> Column:
    """Return a bitmask with only the bit at `index` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), index)


def build_type_mask(conditions: Iterable[Column]) -> Column:
    """Build a bitmask from one condition per type, setting each bit whose condition is true."""
    bits = (
        F.when(cond, 1 << index).otherwise(0) for index, cond in enumerate(conditions)
    )
    return reduce(add, bits, F.lit(0).cast("long"))


def has_type(mask: Column | str, index: Column | int) -> Column:
    return F.bit_get(mask, F.lit(index)) == 1


def format_types(mask: Column, types: Sequence[str]) -> Column:
    """Return the types in `mask` as a comma-separated string in alphabetical order."""
    names = (F.when(has_type(mask, types.index(name)), name) for name in sorted(types))
    return F.concat_ws(",", *names)


def format_missing_types(mask: Column | str, types: Sequence[str]) -> Column:
    """Return the types missing from `mask` as a comma-separated string in alphabetical order."""
    return format_types(F.bitwise_not(mask), types)
