"""Compute the replication backlog across all tables.

The inputs are a multi-table commit history keyed by `table_name` and a checkpoint log with one
target per table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.functions.days import run_timestamp, whole_seconds_between
from pagelake.operators.changes import (
    ORDER_BY_TIME,
    CommitHistory,
    get_added_files,
    current_checkpoints,
    get_commit_entries,
)
from pagelake.operators.skew import join_summary


def changed_partitions(history: CommitHistory, checkpoint_log: DataFrame) -> DataFrame:
    """Flag partitions with files added since each table's checkpoint, by commit time and by id.

    Where the flags differ, ordering by id would miss a partition or reload one unnecessarily.
    Tables whose checkpoint is not in their commit history are excluded.
    """
    commits = _flag_pending_commits(history.commits, checkpoint_log)
    return (
        _get_written_partitions(history.entries)
        .join(commits.where(F.col("by_time") | F.col("by_id")), "snapshot_id")
        .groupBy("table_name", "dt")
        .agg(F.bool_or("by_time").alias("by_time"), F.bool_or("by_id").alias("by_id"))
    )


def replication_plan(history: CommitHistory, checkpoint_log: DataFrame) -> DataFrame:
    """Choose each table's action: `error`, `up_to_date`, `full`, `incremental` or `nothing`."""
    commits = _flag_pending_commits(history.commits, checkpoint_log)
    latest_commits = commits.groupBy("table_name").agg(
        F.max(F.struct(*ORDER_BY_TIME))["snapshot_id"].alias("latest_snapshot_id"),
        F.bool_or(F.col("by_time").isNotNull()).alias("start_is_known"),
    )
    change_counts = (
        _get_written_partitions(history.entries)
        .join(commits.where("by_time"), "snapshot_id")
        .groupBy("table_name")
        .agg(F.count_distinct("dt").alias("changed_days"))
    )
    checkpoints = current_checkpoints(checkpoint_log).select(
        "table_name", F.col("last_snapshot_id").alias("start_snapshot_id")
    )
    action = (
        F.when(F.col("latest_snapshot_id").isNull(), "error")
        .when(F.col("start_snapshot_id") == F.col("latest_snapshot_id"), "up_to_date")
        .when(~F.col("start_is_known"), "full")
        .when(F.col("changed_days") > 0, "incremental")
        .otherwise("nothing")
    )
    return (
        latest_commits.join(change_counts, "table_name", "left")
        .join(checkpoints, "table_name", "full")
        .select(
            "table_name",
            "latest_snapshot_id",
            "start_snapshot_id",
            action.alias("action"),
            F.coalesce("changed_days", F.lit(0)).alias("changed_days"),
        )
    )


def build_checkpoint_rows(
    plan: DataFrame, replicated_at: datetime | None = None
) -> DataFrame:
    """Build the rows to append to the checkpoint log after a replication plan has been executed."""
    return plan.where(F.col("action").isin("full", "incremental")).select(
        "table_name",
        F.col("latest_snapshot_id").alias("last_snapshot_id"),
        run_timestamp(replicated_at).alias("last_replicated_at"),
    )


def replication_lag(history: CommitHistory, checkpoint_log: DataFrame) -> DataFrame:
    """Compute each table's replication lag in commits, files, bytes and seconds.

    Without a valid checkpoint, all commits are pending. Lag is measured against the latest commit
    across all tables, so the report does not depend on when it is run.
    """
    commits = _flag_pending_commits(history.commits, checkpoint_log)
    is_pending = F.coalesce("by_time", F.lit(True))
    file_stats = (
        get_commit_entries(get_added_files(history.entries), commits.where(is_pending))
        .distinct()
        .groupBy("snapshot_id")
        .agg(
            F.count("*").alias("files"),
            F.sum("data_file.file_size_in_bytes").alias("bytes"),
        )
    )
    latest_commit_at = history.commits.agg(F.max("committed_at")).scalar()
    return (
        commits.join(file_stats, "snapshot_id", "left")
        .groupBy("table_name")
        .agg(
            F.count_if(is_pending).alias("commits_behind"),
            F.sum(F.when(is_pending, F.col("files"))).alias("files_behind"),
            F.sum(F.when(is_pending, F.col("bytes"))).alias("bytes_behind"),
            F.min(F.when(is_pending, F.col("committed_at"))).alias("oldest_pending_at"),
        )
        .withColumn(
            "lag_seconds",
            whole_seconds_between(F.col("oldest_pending_at"), latest_commit_at),
        )
        .fillna(0)
    )


def _get_written_partitions(entries: DataFrame) -> DataFrame:
    return get_added_files(entries).select("snapshot_id", "dt").distinct()


def _flag_pending_commits(commits: DataFrame, checkpoint_log: DataFrame) -> DataFrame:
    """Flag commits after their table's checkpoint; null if the checkpoint is not in its history."""
    checkpoints = current_checkpoints(checkpoint_log).withColumnRenamed(
        "last_snapshot_id", "snapshot_id"
    )
    start_commits = commits.join(
        checkpoints, ["table_name", "snapshot_id"], "left_semi"
    ).select("table_name", F.struct(*ORDER_BY_TIME).alias("start"))
    return join_summary(commits, start_commits, ["table_name"], "left").select(
        "table_name",
        *ORDER_BY_TIME,
        (F.struct(*ORDER_BY_TIME) > F.col("start")).alias("by_time"),
        (F.col("snapshot_id") > F.col("start.snapshot_id")).alias("by_id"),
    )
