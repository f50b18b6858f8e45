"""The landing zone: raw data that is written and read as whole files."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BinaryType

from pagelake import filesystem
from pagelake.functions.landing_names import (
    FULL_LISTING_REQUEST,
    day_of,
    is_hidden,
    source_of,
)
from pagelake.operators.partitions import filter_partitions
from pagelake.schemas import LONG, TEXT, TIME, columns
from pagelake.session import create_literal_df, overridden
from pagelake.sources.raw_files import (
    list_files,
    stream_file_listing,
    read_files,
    read_listed_files,
    write_files,
)

_BINARY_FILE_SCHEMA = columns(
    path=TEXT, modificationTime=TIME, length=LONG, content=BinaryType()
)

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
READ_SETTINGS = {
    # By default Spark lists each path in a separate task and reads at most 32 files per task,
    # which suits large files but is inefficient for pages of a few kilobytes.
    _LISTING_PARALLELISM_KEY: "256",
    "spark.sql.files.openCostInBytes": "128k",
    # No streaming sink writes here, and checking a glob path for sink metadata logs a stack trace.
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true",
}

# Beyond this many days, one listing per source is cheaper than one lookup per source and day.
_MAX_DIRECT_LOOKUP_DAYS = 3

# Hadoop's suffix for in-progress copies. Spark's file sources also skip these files.
_PARTIAL_COPY_SUFFIX = "._COPYING_"


class LandingFolder:
    """A directory of fetched pages on storage shared by all executors."""

    def __init__(
        self, spark: SparkSession, root: str, request: str = FULL_LISTING_REQUEST
    ):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.request = request

    def write(self, files: DataFrame, modified_at: datetime | None = None) -> int:
        """Write or overwrite files (`object_name`, `payload`) and return the file count."""
        return write_files(files, self.root, modified_at)

    def listing(self) -> DataFrame:
        """List each file's `object_name`, `modified_at` and `size` without opening it."""
        return list_files(self.spark, self.root)

    def all_files(self) -> DataFrame:
        """Read every file as `object_name`, `payload` and `modified_at`."""
        return read_files(self.spark, self.root)

    def files(self) -> DataFrame:
        """Return `all_files`, excluding empty and hidden files."""
        return self.all_files().where(
            ~is_hidden(F.col("object_name")) & (F.col("payload") != "")
        )

    def day_files(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the `files` in every source's date partitions, adding `source` and `dt`.

        If `days` is given, other partitions are pruned before their files are listed.
        """
        try:
            with self.tuned_for_pages():
                raw_df = _load_files_recursively(
                    self.spark.read, self._day_folders(days)
                )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raw_df = create_literal_df(self.spark, [], _BINARY_FILE_SCHEMA)
        return filter_partitions(self._placed(raw_df), days)

    def day_file_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Return `day_files` as a stream, deduplicated by object name.

        Executors list the directory, track processed names in streaming state and read the new
        files, so no single process holds all names. A recomputed micro-batch may find more files,
        so a job that uses a batch twice should snapshot it with `frozen`.

        Enforcing `max_files_per_batch` requires a central file list. When it is set, Spark's file
        source is used instead, which maintains that list and has its own checkpoint format.
        """
        if max_files_per_batch is not None:
            reader = filesystem.create_stream_reader(self.spark, max_files_per_batch)
            return self._placed(
                _load_files_recursively(reader, self._day_folders(None))
            )
        listing_df = stream_file_listing(self.spark, self.root)
        is_ready = (F.col("size") > 0) & ~F.col("object_name").endswith(
            _PARTIAL_COPY_SUFFIX
        )
        ready_df = self._in_day_folders(listing_df.where(is_ready)).select(
            *listing_df.columns
        )
        return self._in_day_folders(
            read_listed_files(ready_df.dropDuplicates(["object_name"]), self.root)
        )

    def tuned_for_pages(self) -> AbstractContextManager:
        """Temporarily apply `READ_SETTINGS` for page reads, with one listing task per core."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return overridden(
            self.spark, READ_SETTINGS | {_LISTING_PARALLELISM_KEY: parallelism}
        )

    def _day_folders(self, days: Sequence[str] | None) -> str:
        root, request = map(filesystem.glob_literal, (self.root, self.request))
        base_glob = f"{root}/*/raw/request={request}"
        if not days or not all(re.fullmatch(r"[\w.-]+", day) for day in days):
            return base_glob
        if len(days) > _MAX_DIRECT_LOOKUP_DAYS:
            return base_glob + "/dt=" + _build_glob_alternation(days)
        # Glob alternatives containing a slash are looked up directly, without listing other days.
        return base_glob + _build_glob_alternation(f"/dt={day}" for day in days)

    def _placed(self, raw_df: DataFrame) -> DataFrame:
        files_df = raw_df.where(F.col("length") > 0).select(
            F.substr("path", F.lit(len(self.root.rstrip("/")) + 2)).alias(
                "object_name"
            ),
            F.col("content").cast("string").alias("payload"),
            F.col("modificationTime").alias("modified_at"),
        )
        return self._in_day_folders(files_df)

    def _in_day_folders(self, files: DataFrame) -> DataFrame:
        name = F.col("object_name")
        partition_cols = {
            "source": source_of(name, self.request),
            "dt": day_of(name, self.request),
        }
        return files.withColumns(partition_cols).where(
            F.col("dt").isNotNull() & ~is_hidden(name)
        )


def _build_glob_alternation(alternatives: Iterable[str]) -> str:
    return "{" + ",".join(sorted(set(alternatives))) + "}"


def _load_files_recursively(
    reader: DataFrameReader | DataStreamReader, pattern: str
) -> DataFrame:
    # Unlike the text source, binaryFile never infers a compression codec from the file extension.
    reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return reader.option("recursiveFileLookup", True).load(pattern)
