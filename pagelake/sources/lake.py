"""The standard lake layout: all pipeline directories and tables under one root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake import filesystem
from pagelake.sources.catalog import CatalogTable
from pagelake.sources.checkpoint_log import CheckpointLog
from pagelake.sources.landing import LandingFolder
from pagelake.sources.parquet import ParquetTable, TrackedParquetTable
from pagelake.sources.table import WritableTable


@dataclass(frozen=True)
class Lake:
    """Storage for each pipeline stage, from fetched responses to the serving replica.

    `under` builds the standard layout; use `dataclasses.replace` to override individual locations.
    """

    spark: SparkSession
    root: str
    responses: ParquetTable
    landing: LandingFolder
    runs: ParquetTable
    bronze: TrackedParquetTable | CatalogTable
    silver: TrackedParquetTable | CatalogTable
    serving: WritableTable
    checkpoints: CheckpointLog

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Lake:
        """Return a lake with the standard file-based layout under `root`."""
        root = filesystem.qualify_path(spark, root)
        return cls(
            spark,
            root,
            responses=ParquetTable(
                spark, f"{root}/api_responses", name="api_responses"
            ),
            landing=LandingFolder(spark, f"{root}/landing"),
            runs=ParquetTable(spark, f"{root}/fetch_runs"),
            bronze=TrackedParquetTable(
                spark, f"{root}/bronze_pages", name="bronze_pages"
            ),
            silver=TrackedParquetTable(
                spark, f"{root}/silver_games", name="silver_games"
            ),
            serving=ParquetTable(spark, f"{root}/serving_games", name="serving_games"),
            checkpoints=CheckpointLog(
                spark, f"{root}/replication_state", "serving_games"
            ),
        )

    def exists(self) -> bool:
        """Return whether any pipeline stage exists under the root."""
        stages = {
            "api_responses",
            "landing",
            "bronze_pages",
            "silver_games",
            "serving_games",
        }
        return not stages.isdisjoint(filesystem.list_directory(self.spark, self.root))

    def read(self, table_name: str) -> DataFrame:
        """Read a lake table using the name and schema it has in an export."""
        if table_name == "landing_files":
            return self.landing.all_files()
        if table_name == "table_commits":
            return self.bronze.history().commits.union(self.silver.history().commits)
        if table_name == "file_entries":
            return self.bronze.history().entries.union(self.silver.history().entries)
        if table_name == "replication_state":
            checkpoints_df = self.checkpoints.read()
            return checkpoints_df.where(F.col("target") == self.serving.name).drop(
                "target"
            )
        for table in (self.responses, self.bronze, self.silver, self.serving):
            if table.name == table_name:
                return table.read()
        raise FileNotFoundError(
            f"A lake keeps no {table_name}; put {table_name}.parquet into {self.root}"
        )
