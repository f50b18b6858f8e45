"""Load audit table that provides a commit history for a plain Parquet table."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pagelake.operators.changes import (
    CommitHistory,
    get_added_files,
    get_commit_entries,
    get_latest_commit,
)
from pagelake.schemas import COMMITS_SCHEMA, FILE_ADDED, LONG, TEXT, TIME, columns
from pagelake.sources.log_table import AppendOnlyTable, next_monotonic_timestamp

_SCHEMA = columns(
    snapshot_id=LONG,
    committed_at=TIME,
    parent_id=LONG,
    operation=TEXT,
    partitions=ArrayType(TEXT),
)


class CommitLog:
    """A log with one row per table write, listing the partitions that files were added to."""

    def __init__(
        self, spark: SparkSession, path: str, table_name: str, partition_column: str
    ):
        self._table = AppendOnlyTable(spark, path, _SCHEMA)
        self._table_name = table_name
        self._column = partition_column

    def history(self) -> CommitHistory:
        """Return the history as of this call; the returned DataFrames exclude later commits.

        Individual files are not tracked, so each entry represents a partition and has a null size.
        """
        log_df = self._table.read()
        data_file = F.struct(
            F.concat(F.lit(f"{self._column}="), self._column).alias("file_path"),
            F.struct(self._column).alias("partition"),
            F.lit(None).cast(LONG).alias("file_size_in_bytes"),
        )
        entries_df = log_df.select(
            "snapshot_id", F.explode("partitions").alias(self._column)
        ).select(
            F.lit(FILE_ADDED).alias("status"),
            "snapshot_id",
            data_file.alias("data_file"),
        )
        return CommitHistory(self._commits(log_df), entries_df)

    def commit_stream(self) -> DataFrame:
        """Read the commits as a stream, starting from the earliest."""
        return self._commits(self._table.read_stream())

    def record(self, operation: str, partitions: Sequence[str]) -> int:
        """Append a commit timestamped after all existing commits and return its snapshot ID."""
        parent_id = parent_micros = None
        if self._table.exists():
            latest_commit_df = get_latest_commit(self._table.read())
            parent_commit = latest_commit_df.select(
                "snapshot_id", F.unix_micros("committed_at")
            ).first()
            parent_id, parent_micros = parent_commit or (None, None)
        snapshot_id = secrets.randbits(63)
        self._table.append_row(
            snapshot_id,
            next_monotonic_timestamp(parent_micros),
            parent_id,
            operation,
            list(partitions),
        )
        return snapshot_id

    def adopt(self, history: CommitHistory) -> None:
        """Import the table's existing commit history so that checkpoints remain valid."""
        partitions_df = (
            get_added_files(
                get_commit_entries(history.entries, history.commits), self._column
            )
            .groupBy("snapshot_id")
            .agg(F.collect_set(self._column).alias("partitions"))
        )
        self._table.append(history.commits.join(partitions_df, "snapshot_id", "left"))

    def _commits(self, log_df: DataFrame) -> DataFrame:
        return log_df.withColumn("table_name", F.lit(self._table_name)).select(
            *COMMITS_SCHEMA.names
        )
