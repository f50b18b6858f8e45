"""Read a pipeline export: a directory with one `TABLE.parquet` file or directory per table.

A `Lake` root can be used in place of an export, so reports also run on live tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake import schemas
from pagelake import filesystem
from pagelake.operators.changes import CommitHistory
from pagelake.operators.partitions import (
    repartition_for_write,
    filter_partitions,
    list_partitions,
)
from pagelake.sources.lake import Lake
from pagelake.sources.table import TrackedTable

EXPORT_SCHEMAS = {
    "api_responses": schemas.RESPONSES_SCHEMA,
    "landing_files": schemas.LANDING_FILES_SCHEMA,
    "bronze_pages": schemas.BRONZE_SCHEMA,
    "silver_games": schemas.SILVER_SCHEMA,
    "serving_games": schemas.SILVER_SCHEMA,
    "table_commits": schemas.COMMITS_SCHEMA,
    "file_entries": schemas.FILE_ENTRIES_SCHEMA,
    "replication_state": schemas.CHECKPOINTS_SCHEMA,
    "fetch_requests": schemas.REQUESTS_SCHEMA,
    "landing_rescan": schemas.LANDING_FILES_SCHEMA,
}

# Spark's minimum input split size, which applies regardless of the processing cost per row.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_export(
    spark: SparkSession, data_dir: str, table: str, spread: bool = False
) -> DataFrame:
    """Read one table from the export.

    Set `spread` when per-row processing is expensive. It repartitions across all cores if the
    table is too small on disk for a fully parallel scan; larger tables are not shuffled.
    """
    table_path = f"{data_dir}/{table}.parquet"
    if not filesystem.exists(spark, table_path):
        lake = Lake.under(spark, data_dir)
        if not lake.exists():
            raise FileNotFoundError(
                f"{data_dir} has no {table}.parquet and is not a lake either"
            )
        return lake.read(table)

    df = spark.read.schema(EXPORT_SCHEMAS[table]).parquet(
        filesystem.glob_literal(table_path)
    )
    parallelism = spark.sparkContext.defaultParallelism
    if spread and filesystem.size(spark, table_path) < parallelism * _MIN_SPLIT_BYTES:
        return df.repartition(parallelism)
    return df


def read_landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landing files with `size` instead of `payload`. For a lake, no file is opened."""
    lake = Lake.under(spark, data_dir)
    if lake.exists():
        return lake.landing.listing()
    files_df = read_export(spark, data_dir, "landing_files")
    return files_df.withColumn("size", F.octet_length("payload")).drop("payload")


def read_history(spark: SparkSession, data_dir: str) -> CommitHistory:
    """Read the commits and file entries for all tables in the export."""
    return CommitHistory(
        read_export(spark, data_dir, "table_commits"),
        read_export(spark, data_dir, "file_entries"),
    )


class ExportedTable(TrackedTable):
    """An exported table and its commit history, used as a read-only job input."""

    def __init__(
        self, spark: SparkSession, data_dir: str, name: str, spread: bool = False
    ):
        super().__init__(spark, name)
        self._data_dir = data_dir
        self._spread = spread

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given date partitions, or the whole table by default."""
        df = read_export(self.spark, self._data_dir, self.name, self._spread)
        return filter_partitions(df, partitions)

    def read_for_copying(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions and repartition by date, since export files mix all dates."""
        return repartition_for_write(self.read(partitions))

    def partitions(self) -> list[str]:
        """Return the sorted, non-null date partitions that contain rows."""
        return list_partitions(read_export(self.spark, self._data_dir, self.name))

    def history(self) -> CommitHistory:
        """Return this table's commits along with all file entries in the export."""
        commits_df, entries_df = read_history(self.spark, self._data_dir)
        return CommitHistory(
            commits_df.where(F.col("table_name") == self.name), entries_df
        )
