"""Helpers for building small test tables and comparing query results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from eventknit.sources.tables import SCHEMAS, stream_files, table_path

START = datetime(2025, 3, 8, tzinfo=UTC)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


class Log(NamedTuple):
    log_id: int
    transaction_id: str | None
    event_type: str
    payload: str | None
    event_ts: datetime
    arrived_at: datetime
    instance_id: int | None = None


class Message(NamedTuple):
    msg_offset: int
    topic: str
    partition_no: int
    msg_key: bytes | None
    msg_value: bytes | None
    broker_ts: datetime


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def log(
    log_id: int,
    key: str | None,
    type_code: str,
    seconds: float,
    payload: str | None = "",
) -> Log:
    return Log(log_id, key, f"Type{type_code}", payload, at(seconds), at(seconds))


def message(
    offset: int, topic: str, value: bytes | None, seconds: float = 0
) -> Message:
    return Message(offset, topic, 0, None, value, at(seconds))


def arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all source tables to `folder` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


class StreamInputFolder:
    """File source directory for one table. Tests can add files while a stream is reading it."""

    def __init__(self, spark: SparkSession, folder: Path, name: str) -> None:
        folder.mkdir()
        self._spark = spark
        self._folder = folder
        self._name = name
        self.path = str(folder)

    def add(self, rows: Iterable[Sequence]) -> None:
        staging_path = self._folder / ".incoming"
        pq.write_table(arrow_table(self._name, rows), staging_path)
        staging_path.rename(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )

    def stream(self) -> DataFrame:
        return stream_files(self._spark, self.path, SCHEMAS[self._name])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str = "transaction_id") -> dict:
    """Collect rows into a dictionary indexed by `key`, asserting that the key is unique."""
    rows = collect_dicts(df)
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows), f"{key} repeats"
    return by_key


def to_multiset(table: pa.Table | DataFrame) -> Counter:
    """Return a multiset of rows for order-independent comparison.

    Floats are rounded to ten significant digits and aware timestamps are converted to naive UTC.
    """

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.10g}")
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return value

    rows = collect_dicts(table) if isinstance(table, DataFrame) else table.to_pylist()
    return Counter(tuple(map(normalize, row.values())) for row in rows)
