"""Tables registered in a Spark catalog."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriterV2, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagelake.operators.changes import CommitHistory
from pagelake.operators.partitions import filter_partitions
from pagelake.session import create_literal_df, overridden
from pagelake.sources.parquet import TrackedParquetTable
from pagelake.sources.table import (
    TrackedTable,
    WritableTable,
    WriteResult,
    write_with_metrics,
)


class CatalogTable(WritableTable, TrackedTable):
    """A table with `snapshots` and `entries` metadata tables, such as an Apache Iceberg table.

    `name` is its Spark SQL table identifier.
    """

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        return filter_partitions(
            self.spark.table(self.name), partitions, self.partition_column
        )

    def history(self) -> CommitHistory:
        """Return the table's commits and their file entries."""
        return CommitHistory(
            self.spark.table(f"{self.name}.snapshots"),
            self.spark.table(f"{self.name}.entries"),
        )

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._create_with(create_literal_df(self.spark, [], schema))

    def overwrite(self, rows: DataFrame) -> WriteResult:
        """Overwrite only the partitions present in `rows`, creating the table if needed."""
        return self._write(rows, lambda writer: writer.overwritePartitions())

    def replace(self, rows: DataFrame, partitions: Sequence[str]) -> WriteResult:
        """Overwrite the given partitions with `rows`, truncating those with no matching rows."""
        partition_filter = F.col(self.partition_column).isin(list(partitions))
        return self._write(
            rows.where(partition_filter),
            lambda writer: writer.overwrite(partition_filter),
        )

    def _add_columns(self, fields: StructType) -> None:
        add_catalog_columns(self.spark, self.name, fields)

    def _create_with(self, rows: DataFrame) -> None:
        rows.writeTo(self.name).partitionedBy(F.col(self.partition_column)).create()

    def _write(
        self, rows: DataFrame, write_action: Callable[[DataFrameWriterV2], None]
    ) -> WriteResult:
        def write_or_create(observed_df: DataFrame) -> None:
            if self.exists():
                write_action(observed_df.writeTo(self.name))
            else:
                self._create_with(observed_df)

        return write_with_metrics(rows, self.partition_column, write_or_create)


class NamedParquetTable(TrackedParquetTable):
    """A tracked Parquet table registered in Spark's session catalog and accessed by name.

    No table format is required. Spark SQL lists the partition column last, after any added columns.
    """

    def __init__(
        self, spark: SparkSession, name: str, path: str, partition_column: str = "dt"
    ):
        super().__init__(spark, path, partition_column, name)

    def create(self, schema: StructType) -> None:
        """Register the table in the catalog if missing, recovering any partitions at its path."""
        super().create(schema)
        if not self.spark.catalog.tableExists(self.name):
            self.spark.sql(
                f"CREATE TABLE IDENTIFIER(:table) ({self.schema.toDDL()}) USING parquet "
                f"PARTITIONED BY (`{self.partition_column}`) LOCATION :path",
                {"table": self.name, "path": self.path},
            )
            self.spark.catalog.recoverPartitions(self.name)

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        df = self._unescaped(self.spark.table(self.name), self.schema)
        return filter_partitions(df, partitions, self.partition_column)

    def _save(self, rows: DataFrame, mode: str) -> None:
        # insertInto matches columns by position and reads the overwrite mode only from the session.
        aligned_df = rows.select(
            *[rows[name] for name in self.spark.table(self.name).columns]
        )
        with overridden(
            rows.sparkSession, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            aligned_df.write.insertInto(self.name, overwrite=mode == "overwrite")

    def _empty(self, partitions: set[str]) -> None:
        super()._empty(partitions)
        self.spark.catalog.refreshTable(self.name)

    def _add_columns(self, fields: StructType) -> None:
        # The catalog may already have the columns if a prior attempt failed between the two steps.
        catalog_columns = self.spark.table(self.name).columns
        if missing_fields := StructType(
            [
                struct_field
                for struct_field in fields
                if struct_field.name not in catalog_columns
            ]
        ):
            add_catalog_columns(self.spark, self.name, missing_fields)
        super()._add_columns(fields)


def add_catalog_columns(
    spark: SparkSession, table_name: str, fields: StructType
) -> None:
    """Add columns to a table in any catalog. This is a metadata-only operation."""
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({fields.toDDL()})",
        {"table": table_name},
    )
