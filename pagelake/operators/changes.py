"""Detect changed partitions from a table's commit history without scanning its data."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.operators.latest import get_latest_per_key
from pagelake.operators.partitions import get_distinct_partitions
from pagelake.schemas import FILE_ADDED

# Two ways to order commits. Ids are usually random, so ordering by id can miss a later commit.
ORDER_BY_TIME = ("committed_at", "snapshot_id")
ORDER_BY_ID = ("snapshot_id",)

CHECKPOINT_ORDER = ("last_replicated_at", "last_snapshot_id")


class CommitHistory(NamedTuple):
    """Commits (`snapshot_id`, `committed_at`) and their file entries."""

    commits: DataFrame
    entries: DataFrame


def get_latest_commit(commits: DataFrame) -> DataFrame:
    """Return a single table's latest commit, or an empty DataFrame if it has none."""
    return commits.orderBy(*map(F.desc, ORDER_BY_TIME)).limit(1)


def get_commits_after(
    commits: DataFrame, since_id: int, order_by: Sequence[str] = ORDER_BY_TIME
) -> DataFrame:
    """Return a single table's commits after snapshot `since_id`; empty if that id is not found."""
    sort_key = F.struct(*order_by)
    start_key = commits.where(F.col("snapshot_id") == since_id).agg(F.max(sort_key))
    return commits.where(sort_key > start_key.scalar())


def get_commit_entries(entries: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the file entries that belong to the given commits."""
    return entries.join(commits.select("snapshot_id"), "snapshot_id", "left_semi")


def get_added_files(entries: DataFrame, column: str = "dt") -> DataFrame:
    """Return the files added to non-null partitions, with the partition value as `column`."""
    partition = F.col("data_file.partition")[column]
    return entries.where(
        (F.col("status") == FILE_ADDED) & partition.isNotNull()
    ).select("snapshot_id", partition.alias(column), "data_file")


def changed_partitions(
    history: CommitHistory,
    since_id: int,
    order_by: Sequence[str] = ORDER_BY_TIME,
    column: str = "dt",
) -> DataFrame:
    """Return a single table's partitions with files added after snapshot `since_id`."""
    new_entries = get_commit_entries(
        history.entries, get_commits_after(history.commits, since_id, order_by)
    )
    return get_distinct_partitions(get_added_files(new_entries, column), column)


def current_checkpoints(
    checkpoint_log: DataFrame, keys: Sequence[str] = ("table_name",)
) -> DataFrame:
    """Return the latest row for each key in an append-only checkpoint log.

    A null snapshot id in that row overrides all older ids, letting an operator force a full reload.
    """
    current = get_latest_per_key(checkpoint_log, keys, CHECKPOINT_ORDER)
    return current.withColumn("first_run", F.col("last_snapshot_id").isNull())
