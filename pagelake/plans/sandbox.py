"""Restore an export into a sandbox lake so jobs can run without touching production data."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

from pagelake.operators.partitions import repartition_for_write
from pagelake.plans.replicate import NoCommitsError, replicate
from pagelake.session import new_scratch_path, run_concurrently
from pagelake.sources.checkpoint_log import CheckpointLog
from pagelake.sources.export import ExportedTable, read_export
from pagelake.sources.lake import Lake
from pagelake.sources.parquet import ParquetTable
from pagelake.sources.table import TrackedTable, WritableTable

log = logging.getLogger(__name__)

SOURCE_TABLES = ("silver_games", "table_commits")
TARGET_TABLES = ("serving_games", "replication_state")


def create_sandbox(spark: SparkSession, data_dir: str, *tables: str) -> Lake:
    """Create a lake containing only the given tables, restored unchanged from the export.

    `table_commits` refers to the silver table's commit history, including its file entries.
    """
    lake = Lake.under(spark, new_scratch_path(spark, "sandbox"))
    if tables:
        run_concurrently(
            spark, *[partial(_restore_table, data_dir, lake, table) for table in tables]
        )
    return lake


@contextmanager
def missing_commits_reported() -> Iterator[None]:
    """Log and suppress `NoCommitsError` so that a sandbox run still returns a result."""
    try:
        yield
    except NoCommitsError as error:
        log.error("%s", error)


def try_replication(
    source: TrackedTable,
    target: WritableTable,
    checkpoints: CheckpointLog,
    **parameters,
) -> dict[str, int]:
    """Replicate and return rows written per partition; `NoCommitsError` is logged, not raised."""
    with missing_commits_reported():
        return replicate(source, target, checkpoints, **parameters).rows
    return {}


def _restore_table(data_dir: str, lake: Lake, table: str) -> None:
    spark = lake.spark
    if table == "landing_files":
        lake.landing.write(read_export(spark, data_dir, table, spread=True))
    elif table == "replication_state":
        lake.checkpoints.append(read_export(spark, data_dir, table))
    elif table == "table_commits":
        lake.silver.log.adopt(
            ExportedTable(spark, data_dir, lake.silver.name).history()
        )
    else:
        # A restore is not a new commit, so bypass the table's commit log.
        table_paths = {
            lake_table.name: lake_table.path
            for lake_table in (lake.bronze, lake.silver, lake.serving)
        }
        df = repartition_for_write(read_export(spark, data_dir, table))
        ParquetTable(spark, table_paths[table]).append(df)
