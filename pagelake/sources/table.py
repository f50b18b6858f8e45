"""Storage-agnostic table interfaces used by the jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagelake.operators.changes import CommitHistory
from pagelake.operators.partitions import count_rows_per_partition, list_partitions
from pagelake.schemas import columns


class WriteResult(NamedTuple):
    """Write metrics: the row count and the non-null partitions written."""

    rows: int
    partitions: list[str]


class Table(ABC):
    """A table partitioned by a single string column.

    `name` identifies the table in reports and checkpoints.
    """

    def __init__(self, spark: SparkSession, name: str, partition_column: str = "dt"):
        self.spark = spark
        self.name = name
        self.partition_column = partition_column

    @abstractmethod
    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""

    @property
    def schema(self) -> StructType:
        """The table schema."""
        return self.read([]).schema

    def read_for_copying(self, partitions: Sequence[str]) -> DataFrame:
        """Read with few table partitions per task, as a direct storage scan usually does."""
        return self.read(partitions)

    def partitions(self) -> list[str]:
        """Return the sorted, non-null partitions that contain rows."""
        return list_partitions(self.read(), self.partition_column)

    def counts(self, partitions: Sequence[str]) -> dict[str, int]:
        """Return the row count of each given partition, with 0 for empty or missing ones."""
        return count_rows_per_partition(
            self.read(partitions), partitions, self.partition_column
        )


class WritableTable(Table):
    """A table updated by overwriting whole partitions, which makes writes idempotent."""

    @abstractmethod
    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def replace(self, rows: DataFrame, partitions: Sequence[str]) -> WriteResult:
        """Overwrite the given partitions with `rows`, truncating any that receive no rows."""

    def overwrite(self, rows: DataFrame) -> WriteResult:
        """Overwrite only the partitions present in `rows`, creating the table if needed."""
        return self.replace(rows, list_partitions(rows, self.partition_column))

    def add_columns(self, fields: StructType) -> list[str]:
        """Add missing columns to the schema without rewriting data, and return their names."""
        existing = {field.name.lower(): field for field in self.schema}
        for field in fields:
            resolved_field = existing.get(field.name.lower(), field)
            if (resolved_field.name, resolved_field.dataType) != (
                field.name,
                field.dataType,
            ):
                raise ValueError(
                    f"{self.name} already has the column {resolved_field.simpleString()}"
                )
        missing = columns(
            **{f.name: f.dataType for f in fields if f.name.lower() not in existing}
        )
        if missing:
            self._add_columns(missing)
        return missing.names

    @abstractmethod
    def _add_columns(self, fields: StructType) -> None:
        """Append new nullable columns to the table schema."""


class TrackedTable(Table):
    """A table with a commit history, which allows it to be replicated."""

    @abstractmethod
    def history(self) -> CommitHistory:
        """Return the table's commits and the partitions they added files to."""


def write_with_metrics(
    rows: DataFrame, column: str, write: Callable[[DataFrame], None]
) -> WriteResult:
    """Call `write` on `rows`, collecting the row count and partition values in the same pass."""
    observation = Observation()
    write(
        rows.observe(
            observation,
            F.count("*").alias("rows"),
            F.collect_set(column).alias("values"),
        )
    )
    metrics = observation.get
    return WriteResult(metrics["rows"], sorted(metrics["values"]))
