"""Path-based partitioned Parquet tables."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import count
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagelake import filesystem
from pagelake.operators.changes import CommitHistory
from pagelake.operators.partitions import filter_partitions
from pagelake.schemas import LONG, TEXT, extend_schema
from pagelake.session import create_literal_df, override_write_settings
from pagelake.sources.commit_log import CommitLog
from pagelake.sources.table import (
    TrackedTable,
    WritableTable,
    WriteResult,
    write_with_metrics,
)

# Spark reads these two partition values back as null, so they are stored with an escape prefix.
_NULL_PARTITION_VALUES = ("", "__HIVE_DEFAULT_PARTITION__")
_ESCAPE_PREFIX = "~"


class ParquetTable(WritableTable):
    """A Parquet table partitioned by a string column.

    The first write sets the schema. Concurrent writers are not supported. Partitions are replaced
    only through Spark's partition overwrite, which commits nothing until every task has succeeded,
    so a write tolerates executor loss and can read the partitions it replaces.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_column: str = "dt",
        name: str | None = None,
    ):
        self.path = filesystem.qualify_path(spark, path)
        super().__init__(spark, name or self.path, partition_column)

    @property
    def schema(self) -> StructType:
        """The latest stored schema, or the inferred schema for an externally written table."""
        if num_versions := self._schema_versions():
            schema_json = filesystem.read_text(
                self.spark, self._schema_file(num_versions - 1)
            )
            return StructType.fromJson(json.loads(schema_json))
        inferred_schema = self.spark.read.parquet(
            filesystem.glob_literal(self.path)
        ).schema
        return extend_schema(inferred_schema, **{self.partition_column: TEXT})

    def exists(self) -> bool:
        """Return whether the path holds a partitioned table, even an externally written one."""
        has_schema = filesystem.exists(self.spark, self._schema_file(0))
        return has_schema or bool(self._partition_folders())

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if self.exists():
            return
        if any(
            name[0] not in "_."
            for name in filesystem.list_directory(self.spark, self.path)
        ):
            raise ValueError(
                f"{self.path} holds data not partitioned by {self.partition_column}"
            )
        self._store_schema(schema, 0)

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), pruning the rest before listing files.

        Unpartitioned Parquet data can also be read, but not written.
        """
        if not self.exists():
            unpartitioned_df = self.spark.read.parquet(
                filesystem.glob_literal(self.path)
            )
            return filter_partitions(
                unpartitioned_df, partitions, self.partition_column
            )
        schema = self.schema
        paths = [self.path]
        if partitions is not None:
            path_by_value = self._partition_folders()
            paths = [
                path_by_value[value]
                for value in set(partitions)
                if value in path_by_value
            ]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return self._unescaped(self._scan(schema, paths), schema)

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream the rows of each new file. Only suitable for append-only tables."""
        schema = self.schema
        reader = filesystem.create_stream_reader(
            self.spark, max_files_per_batch
        ).schema(schema)
        return self._unescaped(reader.parquet(self.path), schema)

    def append(self, rows: DataFrame) -> WriteResult:
        """Append rows to the table."""
        return self._write(rows, "append")

    def overwrite(self, rows: DataFrame) -> WriteResult:
        """Overwrite only the partitions present in `rows`, creating the table if needed."""
        return self._write(rows, "overwrite")

    def replace(self, rows: DataFrame, partitions: Sequence[str]) -> WriteResult:
        """Overwrite the given partitions with `rows`, truncating any that receive no rows."""
        result = self.overwrite(
            filter_partitions(rows, partitions, self.partition_column)
        )
        self._empty(set(partitions) - set(result.partitions))
        return result

    def _folder_levels(self) -> list[str]:
        return [self.partition_column]

    def _schema_file(self, version: int) -> str:
        return f"{self.path}/_schema{f'.{version}' if version else ''}.json"

    def _schema_versions(self) -> int:
        return next(
            n
            for n in count()
            if not filesystem.exists(self.spark, self._schema_file(n))
        )

    def _store_schema(self, schema: StructType, version: int) -> None:
        content = extend_schema(schema).json().encode()
        filesystem.create_file(self.spark, self._schema_file(version), content)

    def _add_columns(self, fields: StructType) -> None:
        self._store_schema(StructType([*self.schema, *fields]), self._schema_versions())

    def _write(self, rows: DataFrame, mode: str) -> WriteResult:
        self.create(rows.schema)
        schema = self.schema
        if sorted(rows.columns) != sorted(schema.names):
            raise ValueError(
                f"{self.name} has the columns {schema.names}, not {rows.columns}"
            )

        def write(observed_df: DataFrame) -> None:
            with override_write_settings(observed_df.sparkSession):
                self._save(self._escaped(observed_df), mode)

        return write_with_metrics(rows.to(schema), self.partition_column, write)

    def _save(self, rows: DataFrame, mode: str) -> None:
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode=mode, partitionBy=self._folder_levels())

    def _empty(self, partitions: set[str]) -> None:
        """Truncate partitions, which Spark supports only via a static partition spec in SQL."""
        path_by_value = self._partition_folders() if partitions else {}
        paths = [path_by_value[value] for value in partitions if value in path_by_value]
        if not paths:
            return
        schema = self.schema
        table_df = self._scan(schema, [self.path])
        empty_df = create_literal_df(self.spark, [], schema).drop(self.partition_column)
        for path in paths:
            self.spark.sql(
                f"INSERT OVERWRITE {{table}} PARTITION (`{self.partition_column}` = :value) "
                "SELECT * FROM {no_rows}",
                args={"value": _parse_partition_value(path)},
                table=table_df,
                no_rows=empty_df,
            )

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(filesystem.glob_literal, paths))

    def _partition_folders(self) -> dict[str, str]:
        names = filesystem.list_directory(self.spark, self.path)
        return {
            _parse_partition_value(name).removeprefix(
                _ESCAPE_PREFIX
            ): f"{self.path}/{name}"
            for name in names
            if name.startswith(f"{self.partition_column}=")
            and _parse_partition_value(name) not in _NULL_PARTITION_VALUES
        }

    def _escaped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            self.partition_column, _escape(F.col(self.partition_column))
        )

    def _unescaped(self, escaped_df: DataFrame, schema: StructType) -> DataFrame:
        df = escaped_df.withColumn(
            self.partition_column, _unescape(F.col(self.partition_column))
        )
        return df.select(*schema.names)


class TrackedParquetTable(ParquetTable, TrackedTable):
    """A `ParquetTable` that records each write as a commit to support replication.

    The commit is recorded after the data is written. A job that fails in between must be rerun.
    """

    @property
    def log(self) -> CommitLog:
        """The table's commit log."""
        log_path = f"{self.path}/_history/commits"
        return CommitLog(self.spark, log_path, self.name, self.partition_column)

    def history(self) -> CommitHistory:
        """Return the table's commits and the partitions they added files to."""
        return self.log.history()

    def _write(self, rows: DataFrame, mode: str) -> WriteResult:
        result = super()._write(rows, mode)
        self.log.record(mode, result.partitions)
        return result


class StreamingSinkTable(ParquetTable):
    """A `ParquetTable` used as an exactly-once append sink for a single stream.

    Each partition is subpartitioned by an extra `batch_id` column, so a retried micro-batch
    overwrites the output of its previous attempt.
    """

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        super().create(extend_schema(schema, batch_id=LONG))

    def append_batch(self, rows: DataFrame, batch_id: int) -> WriteResult:
        """Append one micro-batch idempotently."""
        return self.overwrite(rows.withColumn("batch_id", F.lit(batch_id)))

    def _folder_levels(self) -> list[str]:
        return [self.partition_column, "batch_id"]


def _parse_partition_value(partition_dir: str) -> str:
    return unquote(partition_dir.rpartition("=")[2])


def _escape(value: Column) -> Column:
    needs_escape = value.isin(*_NULL_PARTITION_VALUES) | value.startswith(
        _ESCAPE_PREFIX
    )
    return F.when(needs_escape, F.concat(F.lit(_ESCAPE_PREFIX), value)).otherwise(value)


def _unescape(value: Column) -> Column:
    return F.when(
        value.startswith(_ESCAPE_PREFIX), F.substr(value, F.lit(2))
    ).otherwise(value)
