"""Append-only Parquet tables for pipeline metadata."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime, timedelta
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pagelake import filesystem
from pagelake.session import create_arrow_table, create_literal_df

_EPOCH = datetime.fromtimestamp(0, UTC)


class AppendOnlyTable:
    """A table of immutable rows that reads as empty before its first write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return filesystem.exists(self._spark, self._path)

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        if not self.exists():
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            filesystem.glob_literal(self._path)
        )

    def read_stream(self) -> DataFrame:
        """Stream existing and newly appended rows."""
        filesystem.create_directory(self._spark, self._path)
        return (
            filesystem.create_stream_reader(self._spark)
            .schema(self._schema)
            .parquet(self._path)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name and filling missing columns with null."""
        df.to(self._schema).write.parquet(self._path, mode="append")

    def append_row(self, *values: Any) -> None:
        """Append one row. Safe for concurrent writers.

        Concurrent Spark appends to one path share a staging directory and can lose each other's
        output, so the row is written directly as a complete Parquet file instead.
        """
        sink = pa.BufferOutputStream()
        pq.write_table(create_arrow_table([values], self._schema), sink)
        file_path = f"{self._path}/row-{uuid.uuid4().hex}.parquet"
        filesystem.create_file(self._spark, file_path, sink.getvalue().to_pybytes())


def next_monotonic_timestamp(previous_micros: int | None) -> datetime:
    """Return the later of the current time and one microsecond after the given Unix time.

    Logs are ordered by timestamp, so a new row must sort last despite clock skew between machines.
    """
    now = datetime.now(UTC)
    if previous_micros is None:
        return now
    return max(now, _EPOCH + timedelta(microseconds=previous_micros + 1))
