"""Output locations for jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from eventknit import storage


@dataclass(frozen=True)
class Outputs:
    """A job's output `folder`, with an optional `target` that overrides the results location.

    For jobs that emit messages, the target may be a `kafka://` location.
    """

    folder: str
    target: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Outputs:
        """Outputs in a new folder under `spark.checkpoint.dir`, for a one-off run."""
        return cls(storage.create_unique_folder(spark, label))

    @property
    def results(self) -> str:
        return self.target or self.table("results")

    @property
    def quarantine(self) -> str:
        return self.table("quarantine")

    @property
    def outcome_log(self) -> str:
        return self.table("outcome_log")

    def table(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def checkpoint(self, query_name: str = "correlate") -> str:
        return self.table(f"checkpoints/{query_name}")

    def stage(self, name: str, target: str | None = None) -> Outputs:
        """Return the outputs for one stage of a multi-stage job."""
        return Outputs(self.table(name), target)
