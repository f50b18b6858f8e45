"""Checkpoint log that tracks replication progress for each serving replica."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.operators.changes import CHECKPOINT_ORDER
from pagelake.schemas import LONG, TEXT, TIME, columns
from pagelake.sources.log_table import AppendOnlyTable, next_monotonic_timestamp

_SCHEMA = columns(
    table_name=TEXT, target=TEXT, last_snapshot_id=LONG, last_replicated_at=TIME
)


class _Checkpoint(NamedTuple):
    snapshot_id: int | None = None
    microseconds: int | None = None


class CheckpointLog:
    """Append-only checkpoints keyed by source and target; the latest row per key is current.

    Rows with a null target, such as those from a legacy single-target log, belong to
    `default_target`.
    """

    def __init__(
        self, spark: SparkSession, path: str, default_target: str | None = None
    ):
        self._table = AppendOnlyTable(spark, path, _SCHEMA)
        self._default_target = default_target
        self._last_read: dict[tuple[str, str], _Checkpoint] = {}

    def read(self) -> DataFrame:
        """Read the full log, filling null targets with the default target."""
        target = F.coalesce("target", F.lit(self._default_target))
        return self._table.read().withColumn("target", target)

    def read_stream(self) -> DataFrame:
        """Read the log as a stream, starting from the earliest row."""
        return self._table.read_stream()

    def append(self, checkpoints_df: DataFrame) -> None:
        """Append checkpoints for any number of tables."""
        self._table.append(checkpoints_df)

    def last_snapshot_id(self, source: str, target: str) -> int | None:
        """Return the last `source` commit replicated to `target`, or None if a full load is due."""
        self._last_read[source, target] = checkpoint = self._current(source, target)
        return checkpoint.snapshot_id

    def record(self, source: str, target: str, snapshot_id: int | None) -> None:
        """Record the last `source` commit replicated to `target`; None forces a full load."""
        # Reuse the cached checkpoint that this run supersedes to avoid rescanning the log.
        previous = self._last_read.pop((source, target), None) or self._current(
            source, target
        )
        self._table.append_row(
            source, target, snapshot_id, next_monotonic_timestamp(previous.microseconds)
        )

    def _current(self, source: str, target: str) -> _Checkpoint:
        latest_row = (
            self.read()
            .where((F.col("table_name") == source) & (F.col("target") == target))
            .orderBy(*map(F.desc_nulls_last, CHECKPOINT_ORDER))
            .select("last_snapshot_id", F.unix_micros("last_replicated_at"))
            .first()
        )
        return _Checkpoint(*(latest_row or ()))
