"""Audit table commit histories for problems that replication does not detect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.operators.chains import compute_ancestor_depths
from pagelake.operators.changes import (
    ORDER_BY_TIME,
    CHECKPOINT_ORDER,
    CommitHistory,
    current_checkpoints,
)
from pagelake.operators.latest import get_latest_per_key
from pagelake.operators.skew import join_summary
from pagelake.schemas import FILE_ADDED, FILE_DELETED


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit for each table."""
    return get_latest_per_key(commits, ["table_name"], ORDER_BY_TIME)


def detect_checkpoint_regressions(
    commits: DataFrame, checkpoint_log: DataFrame
) -> DataFrame:
    """Compare each table's current checkpoint with the latest commit it has ever checkpointed.

    `set_back` is true if they differ, either after a manual replay or because a slow run
    superseded a newer run's checkpoint. `resets` counts log rows with a null snapshot ID, and
    `unknown_ids` counts rows whose ID matches none of the table's commits.
    """
    log_entries = checkpoint_log.distinct().withColumn(
        "snapshot_id", F.col("last_snapshot_id")
    )
    has_commit = F.col("committed_at").isNotNull()
    furthest_id = F.col("furthest_snapshot_id")
    return (
        join_summary(log_entries, commits, ["table_name", "snapshot_id"], "left")
        .groupBy("table_name")
        .agg(
            F.max(F.struct(*CHECKPOINT_ORDER))["last_snapshot_id"].alias(
                "last_snapshot_id"
            ),
            F.max(F.when(has_commit, F.struct(*ORDER_BY_TIME)))["snapshot_id"].alias(
                "furthest_snapshot_id"
            ),
            F.count_if(F.isnull("snapshot_id")).alias("resets"),
            F.count_if(F.isnotnull("snapshot_id") & ~has_commit).alias("unknown_ids"),
        )
        .withColumn(
            "set_back",
            furthest_id.isNotNull() & ~F.equal_null(furthest_id, "last_snapshot_id"),
        )
    )


def partition_write_history(history: CommitHistory) -> DataFrame:
    """Return the write count, live file count and live bytes for each table partition.

    A partition is `removed` if it has no live files. Replication only tracks added files, so a
    removed partition remains in the serving table.
    """
    partition_keys = ["table_name", "dt"]
    is_added = F.col("status") == FILE_ADDED
    entries = (
        history.entries.where(F.col("status").isin(FILE_ADDED, FILE_DELETED))
        .select("snapshot_id", "status", "data_file.*")
        .withColumn("dt", F.col("partition.dt"))
        .dropna(subset=["file_path", "dt"])
        .join(history.commits, "snapshot_id")
    )
    write_stats = entries.groupBy(*partition_keys).agg(
        F.count_distinct(F.when(is_added, F.col("snapshot_id"))).alias("writes"),
        F.max(F.when(is_added, F.col("committed_at"))).alias("last_written_at"),
    )
    live_stats = (
        get_latest_per_key(
            entries,
            [*partition_keys, "file_path"],
            [*ORDER_BY_TIME, "status", "file_size_in_bytes"],
        )
        .groupBy(*partition_keys)
        .agg(
            F.count_if(is_added).alias("live_files"),
            F.sum(F.when(is_added, F.col("file_size_in_bytes"))).alias("live_bytes"),
        )
    )
    return (
        write_stats.join(live_stats, partition_keys)
        .fillna(0)
        .withColumn("removed", F.col("live_files") == 0)
    )


def trace_commit_ancestry(commits: DataFrame, checkpoint_log: DataFrame) -> DataFrame:
    """Return each commit's `depth` from its table's latest commit and flag the current checkpoint.

    Depth is null if the commit was rolled back or is unreachable because a parent has expired. If
    the checkpoint is a rolled-back commit, the replica may contain rows no longer in the source.
    """
    depths = compute_ancestor_depths(
        commits.select("table_name", "snapshot_id", "parent_id").toDF(
            "family", "node", "parent"
        ),
        latest_commits(commits)
        .select("table_name", "snapshot_id")
        .toDF("family", "head"),
    )
    checkpoints = current_checkpoints(checkpoint_log).select(
        "table_name",
        F.col("last_snapshot_id").alias("snapshot_id"),
        F.lit(True).alias("is_checkpoint"),
    )
    return (
        commits.join(
            depths.withColumnRenamed("node", "snapshot_id"), "snapshot_id", "left"
        )
        .join(checkpoints, ["snapshot_id", "table_name"], "left")
        .select("snapshot_id", "table_name", "depth", "is_checkpoint")
        .fillna(False)
    )
