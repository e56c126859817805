"""Idempotent Parquet writers that never delete files.

Append-only tables are plain Parquet. Replaced or upserted tables store their versions in a
directory that Spark's file listing ignores, so a direct read fails instead of returning duplicates.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.functions.times import to_utc_date
from eventknit.session import stream_parallelism


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as a new table version and read it back. `df` may derive from the same table."""
    spark = df.sparkSession
    version_dir = f"_versions/{count_versions(spark, path)}-0"
    _write_atomically(
        _repartition_for_write(df, partition_by), path, version_dir, partition_by
    )
    return (
        spark.read.schema(df.schema)
        .parquet(f"{path}/{version_dir}")
        .select(*df.columns)
    )


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the Parquet directory of the latest version written by `replace_table`."""
    versions = _list_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no finished version under {path}")
    return versions[max(versions)]


def read_current(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(get_current_version_path(spark, path))


def count_versions(spark: SparkSession, path: str) -> int:
    return len(_list_versions(spark, path))


def append_batch(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> str:
    """Append `df` as a `batch` partition unless it already exists. Return the partition path."""
    batch_dir = f"batch={batch_id}"
    if storage.glob(df.sparkSession, f"{path}/{batch_dir}"):
        _force_evaluation(df)
    else:
        _write_atomically(df, path, batch_dir, partition_by)
    return f"{path}/{batch_dir}"


def append_deduplicated(
    df: DataFrame,
    path: str,
    dedup_keys: Sequence[str],
    time_col: str,
    date_col: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Deduplicate `df` and append the rows that are not already in the table at `path`.

    The table is partitioned by `partition_by` and `date_col`, the UTC date of `time_col`. Rows with
    the same `dedup_keys` must be exact duplicates, so only the dates and time range covered by `df`
    are scanned.
    """
    spark = df.sparkSession
    new_rows = df.distinct().withColumn(date_col, to_utc_date(time_col))
    if storage.glob(spark, f"{path}/*=*"):
        time_us = F.unix_micros(time_col)
        dates, *bounds_us = df.agg(
            F.collect_set(to_utc_date(time_col)), F.min(time_us), F.max(time_us)
        ).first()
        if not dates:
            return
        min_ts, max_ts = (F.timestamp_micros(F.lit(value)) for value in bounds_us)
        existing = spark.read.schema(new_rows.schema).parquet(path)
        overlapping = existing.filter(
            F.col(date_col).isin(dates) & F.col(time_col).between(min_ts, max_ts)
        )
        new_rows = new_rows.join(
            overlapping.select(*dedup_keys), list(dedup_keys), "left_anti"
        )
    partition_cols = [*partition_by, date_col]
    _repartition_for_write(new_rows, partition_cols).write.mode("append").partitionBy(
        *partition_cols
    ).parquet(path)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, hash-bucketed by `keys`.

    `merge` reduces existing and incoming rows to one per key. An upsert rewrites the affected
    buckets as a numbered version, and a read uses the latest version of each bucket. `n_buckets` is
    fixed on the first write and defaults to one bucket per task.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    n_buckets: int | None = None

    def versions(self) -> list[int]:
        return sorted(_list_versions(self.spark, self.path))

    def folders(self, before: int | None = None) -> dict[int, str]:
        """Return each bucket's latest Parquet directory, optionally prior to version `before`."""
        bucket_paths: dict[int, str] = {}
        for version, version_path in sorted(
            _list_versions(self.spark, self.path).items(), reverse=True
        ):
            if before is None or version < before:
                for bucket_path in storage.glob(self.spark, f"{version_path}/bucket=*"):
                    bucket_paths.setdefault(
                        int(bucket_path.rpartition("=")[2]), bucket_path
                    )
                if len(bucket_paths) == self._count_buckets():
                    break
        return bucket_paths

    def read(self, before: int | None = None) -> DataFrame:
        return self._load(list(self.folders(before).values()))

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert `df` as `version` unless it exists. Usable as a `foreachBatch` callback."""
        if version in self.versions():
            _force_evaluation(df)
        else:
            self.redo(df, version)

    def redo(self, df: DataFrame, version: int) -> None:
        """Merge `df` into the snapshot before `version`, superseding any prior attempt at it."""
        changes = self.merge(df)
        bucket_paths = self.folders(before=version)
        attempt = len(storage.glob(self.spark, f"{self.path}/_versions/{version}-*"))
        try:
            merged = changes
            if bucket_paths:
                affected_buckets = (
                    changes.persist().select(self._bucket()).distinct().collect()
                )
                existing = self._load(
                    [
                        bucket_paths[bucket]
                        for (bucket,) in affected_buckets
                        if bucket in bucket_paths
                    ]
                )
                merged = self.merge(existing.unionByName(changes))
            bucketed = merged.withColumn("bucket", self._bucket()).repartition("bucket")
            _write_atomically(
                bucketed, self.path, f"_versions/{version}-{attempt}", ["bucket"]
            )
        finally:
            changes.unpersist()

    def _count_buckets(self) -> int:
        requested = self.n_buckets or stream_parallelism(self.spark)
        return int(
            storage.get_or_create_setting(
                self.spark, f"{self.path}/_buckets", str(requested)
            )
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self._count_buckets()))

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)


def _list_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Map each version to the directory of its latest write attempt."""
    paths = storage.glob(spark, f"{path}/_versions/*")
    attempts = sorted(([*map(int, p.rpartition("/")[2].split("-"))], p) for p in paths)
    return {version: version_path for (version, _), version_path in attempts}


def _write_atomically(
    df: DataFrame, path: str, subdir: str, partition_by: Sequence[str]
) -> None:
    """Write to a staging directory and then rename it, so readers never see a partial write."""
    staging_path = f"{path}/_staged/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(staging_path)
    storage.rename_folder(df.sparkSession, staging_path, f"{path}/{subdir}")


def _repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files.

    Skipped when AQE is disabled, because only AQE can split oversized partitions.
    """
    aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return df.hint("rebalance", *partition_by) if partition_by and aqe_enabled else df


def _force_evaluation(df: DataFrame) -> None:
    """Evaluate `df` without writing any output.

    A streaming query only commits its state if a replayed micro-batch is fully evaluated.
    """
    df.write.format("noop").mode("append").save()
