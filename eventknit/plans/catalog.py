"""Registry of built-in queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventknit.plans import (
    audits,
    chains,
    enrichment,
    learning,
    messages,
    outcomes,
    records,
    sketches,
    streams,
    timing,
    workers,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    workers,
    messages,
    records,
    streams,
    enrichment,
    outcomes,
    timing,
    audits,
    sketches,
    chains,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in `MODULES`, keyed by name."""
    return {
        name: value
        for module in MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
