"""Replay a stored table as a stream, in its original arrival order."""

from __future__ import annotations

import math
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.session import max_batch_rows, stream_parallelism

# Split even small tables into several micro-batches, so that state is carried across batches.
MIN_MICRO_BATCHES = 3


class Replay:
    """Range-partitions rows into files that the streaming file source reads in order.

    Each micro-batch reads one file per task and is limited to roughly `max_batch_rows` rows.
    """

    def __init__(self, table: DataFrame, order: Sequence[str], folder: str) -> None:
        self._spark = table.sparkSession
        self._table = table
        self._order = order
        self._folder = folder
        self._n_parts = 0
        self._stamp_ms = int(time.time()) * 1000
        self._files_per_batch = stream_parallelism(self._spark)

    def deliver(self, part: Column | None = None) -> None:
        """Append the table to the stream, or only the rows that match the `part` filter.

        Those rows must sort after all previously delivered rows.
        """
        df = self._table if part is None else self._table.filter(part)
        n_batches = max(
            math.ceil(df.count() / max_batch_rows(self._spark)), MIN_MICRO_BATCHES
        )
        self._append(self._in_ranges(df, n_batches * self._files_per_batch))

    def heartbeat(self, *timestamps: dict[str, datetime]) -> None:
        """Advance event time by appending rows that are null except for the given timestamps."""
        schema = self._table.schema
        heartbeats = [
            F.struct(
                *(F.lit(ts.get(f.name)).cast(f.dataType).alias(f.name) for f in schema)
            )
            for ts in timestamps
        ]
        self._append(
            self._spark.range(1, numPartitions=1).select(F.inline(F.array(*heartbeats)))
        )

    def stream(self) -> DataFrame:
        """Return the delivered rows as a streaming DataFrame."""
        reader = self._spark.readStream.schema(self._table.schema)
        reader = reader.option("maxFilesPerTrigger", self._files_per_batch)
        return reader.parquet(f"{self._folder}/delivered", recursiveFileLookup=True)

    def _in_ranges(self, df: DataFrame, n_files: int) -> DataFrame:
        # Salt the range key so that many identical rows can be spread across several files.
        return df.repartitionByRange(n_files, *self._order, F.rand(seed=0))

    def _append(self, df: DataFrame) -> None:
        """Publish `df` as files ordered by modification time, as the file source expects. If that
        time cannot be set, as on object stores, rewrite the files one micro-batch at a time.
        """
        staging_dir = self._stage(df)
        files = sorted(
            storage.glob(self._spark, f"{staging_dir}/part-*"), key=_part_number
        )
        if all(map(self._stamp, files)):
            self._release(staging_dir)
            return
        for start in range(0, len(files), self._files_per_batch):
            batch_files = files[start : start + self._files_per_batch]
            batch_df = self._in_ranges(
                self._spark.read.parquet(*batch_files), len(batch_files)
            )
            self._release(self._stage(batch_df))

    def _stage(self, df: DataFrame) -> str:
        self._n_parts += 1
        staging_dir = f"{self._folder}/staged/{self._n_parts}"
        df.write.option("maxRecordsPerFile", 0).parquet(staging_dir)
        return staging_dir

    def _stamp(self, file: str) -> bool:
        self._stamp_ms += 1000
        return storage.set_modified(self._spark, file, self._stamp_ms)

    def _release(self, staging_dir: str) -> None:
        storage.rename_folder(
            self._spark, staging_dir, f"{self._folder}/delivered/{self._n_parts:09}"
        )


@contextmanager
def replaying(
    table: DataFrame, order: Sequence[str], first: Column | None = None
) -> Iterator[Replay]:
    """Yield a replay in a scratch folder, preloaded with `table` (filtered by `first` if given)."""
    with storage.scratch_folder(table.sparkSession, "replay") as folder:
        replay = Replay(table, order, folder)
        replay.deliver(first)
        yield replay


def _part_number(file: str) -> int:
    return int(file.rpartition("/part-")[2].partition("-")[0])
