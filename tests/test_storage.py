"""Test table replacement, upserts and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.sinks.tables import (
    KeyedTable,
    get_current_version_path,
    read_current,
    replace_table,
)
from tests.support.tables import to_multiset

SCHEMA = "key STRING, n BIGINT"


def test_upserts_are_idempotent_and_rewrite_only_affected_buckets(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], sum_by_key, n_buckets=4)
    assert table.read().isEmpty()
    table.upsert(spark.range(40).selectExpr("string(id) AS key", "1L AS n"), 0)
    for version in (1, 1, 2):
        table.upsert(spark.sql("SELECT '7' AS key, 1L AS n"), version)
    assert dict(table.read().collect()) == {
        str(key): 3 if key == 7 else 1 for key in range(40)
    }
    bucket_versions = sorted(
        Path(folder).parent.name for folder in table.folders().values()
    )
    assert bucket_versions == ["0-0", "0-0", "0-0", "2-0"]


def test_replace_table_is_atomic_and_readers_never_mix_versions(spark, tmp_path):
    path = str(tmp_path)
    original = replace_table(spark.sql("SELECT 'old' AS key, 1L AS n"), path)
    with pytest.raises(SparkRuntimeException):
        replace_table(
            original.withColumn("n", F.raise_error("lost").cast("long")), path
        )
    assert to_multiset(read_current(spark, path)) == {("old", 1): 1}
    replace_table(original.withColumn("n", F.col("n") + 1), path)
    assert to_multiset(spark.read.parquet(get_current_version_path(spark, path))) == {
        ("old", 2): 1
    }
    with pytest.raises(AnalysisException):
        spark.read.parquet(path)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_current(spark, str(tmp_path))


def test_scratch_folder_cleanup_preserves_other_data(spark):
    materialized = storage.materialize(spark.range(3))
    with storage.scratch_folder(spark, "test") as folder:
        assert storage.materialize(materialized, folder).count() == 3
    assert storage.glob(spark, folder) == []
    assert materialized.count() == 3


def test_cluster_without_shared_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_unique_folder(
            SimpleNamespace(sparkContext=context, conf={}), "test"
        )
