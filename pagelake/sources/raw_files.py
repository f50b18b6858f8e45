"""File I/O that Spark's sources lack: writing one file per row and reading hidden or empty files.

Tasks are closures that use Arrow file systems, so executors do not need this package installed.
"""

from __future__ import annotations

import math
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, BooleanType

from pagelake import filesystem
from pagelake.schemas import LONG, TEXT, TIME, columns, extend_schema
from pagelake.session import create_literal_df, materialize

_ENTRIES_SCHEMA = columns(
    object_name=TEXT, modified_at=TIME, size=LONG, is_file=BooleanType()
)
_ROOT_ENTRY = ("", None, None, False)
_FILES_PER_BATCH = 100
_FILES_PER_TASK = 2000
# Depth of the date partitions below a source directory.
_DAY_FOLDER_DEPTH = 3

# An empty, `.` or `..` path segment would resolve to a path that differs from the object name.
_UNSAFE_PATH_PATTERN = r"(^|/)\.{0,2}(/|\z)"

_Batches = Iterator[pa.RecordBatch]


def write_files(
    files_df: DataFrame, root: str, modified_at: datetime | None = None
) -> int:
    """Write each row's `payload` to its `object_name` under `root` and return the file count.

    Files with the same name are overwritten; others are untouched. Each file is written atomically,
    so task retries and duplicate attempts are safe. `modified_at` sets the modification time on
    locally mounted file systems and is ignored on other stores.
    """
    uri = _to_arrow_uri(files_df.sparkSession, root)

    def write_partition(batches: _Batches) -> _Batches:
        fs, base_path = FileSystem.from_uri(uri)
        # Object store uploads are atomic; file systems need a temporary file and a rename.
        needs_rename = fs.type_name in ("local", "hdfs")
        for batch in batches:
            for name, content in zip(
                batch["name"].to_pylist(), batch["content"], strict=True
            ):
                target_path = write_path = posixpath.join(base_path, name)
                if needs_rename:
                    parent_dir = posixpath.dirname(target_path)
                    fs.create_dir(parent_dir)
                    write_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
                with fs.open_output_stream(write_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                if modified_at and fs.type_name == "local":
                    os.utime(write_path, (modified_at.timestamp(),) * 2)
                if needs_rename:
                    fs.move(write_path, target_path)
            yield pa.record_batch({"files": [batch.num_rows]})

    name = F.col("object_name")
    error_message = F.format_string("%s is not a name inside the landing folder", name)
    validated_df = files_df.select(
        F.when(
            name.rlike(_UNSAFE_PATH_PATTERN), F.raise_error(error_message)
        ).otherwise(name),
        F.col("payload").cast("binary"),
    ).toDF("name", "content")
    return (
        validated_df.mapInArrow(write_partition, "files long")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List `object_name`, `modified_at` and `size` of all files under `root`, even hidden ones.

    Listing runs on the executors and is distributed first by source and then by date partition,
    so a source with a long history is listed by many tasks.
    """
    return _list_files_recursively(
        create_literal_df(spark, [_ROOT_ENTRY], _ENTRIES_SCHEMA), root
    )


def stream_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Return `list_files` as a stream that relists the whole directory in every micro-batch."""
    trigger_df = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    root_entry_cols = [
        F.lit(value).cast(field.dataType).alias(field.name)
        for value, field in zip(_ROOT_ENTRY, _ENTRIES_SCHEMA, strict=True)
    ]
    return _list_files_recursively(trigger_df.select(*root_entry_cols), root)


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all files as `object_name`, `payload` and `modified_at`, balanced across tasks."""
    listing_df = materialize(list_files(spark, root))
    num_tasks = max(
        spark.sparkContext.defaultParallelism, listing_df.count() // _FILES_PER_TASK
    )
    return read_listed_files(listing_df.repartition(num_tasks), root)


def read_listed_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Read files from a batch or streaming listing as `object_name`, `payload`, `modified_at`."""
    uri = _to_arrow_uri(listing_df.sparkSession, root)

    def read_partition(batches: _Batches) -> _Batches:
        fs, base_path = FileSystem.from_uri(uri)

        def read_bytes(name: str) -> bytes:
            with fs.open_input_file(posixpath.join(base_path, name)) as file:
                return file.read()

        for batch in batches:
            for start in range(0, batch.num_rows, _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                contents = pa.array(
                    map(read_bytes, chunk["object_name"].to_pylist()), pa.binary()
                )
                yield chunk.append_column("content", contents)

    files_df = listing_df.mapInArrow(
        read_partition, extend_schema(listing_df.schema, content=BinaryType())
    )
    payload = F.col("content").cast("string").alias("payload")
    return files_df.select("object_name", payload, "modified_at")


def _list_files_recursively(root_entry_df: DataFrame, root: str) -> DataFrame:
    spark = root_entry_df.sparkSession
    uri = _to_arrow_uri(spark, root)
    parallelism = spark.sparkContext.defaultParallelism
    # Partition by name so a retried task keeps its directories even if new ones have appeared.
    sources_df = _expand_folders(root_entry_df, uri, 1).repartition(
        parallelism, "object_name"
    )
    days_df = _expand_folders(sources_df, uri, _DAY_FOLDER_DEPTH).repartition(
        parallelism, "object_name"
    )
    return _expand_folders(days_df, uri, math.inf).drop("is_file")


def _expand_folders(entries_df: DataFrame, uri: str, max_depth: float) -> DataFrame:
    """Replace each directory entry with its contents, recursing up to `max_depth` levels."""
    arrow_schema = to_arrow_schema(_ENTRIES_SCHEMA)

    def list_directories(batches: _Batches) -> _Batches:
        fs, base_path = FileSystem.from_uri(uri)
        prefix = posixpath.join(base_path, "")
        for batch in batches:
            yield batch.filter(batch["is_file"]).cast(arrow_schema)
            rows = batch.to_pylist()
            pending_dirs = [
                (prefix + row["object_name"], 1) for row in rows if not row["is_file"]
            ]
            while pending_dirs:
                directory, depth = pending_dirs.pop()
                entries = fs.get_file_info(
                    FileSelector(directory, allow_not_found=True)
                )
                if depth < max_depth:
                    pending_dirs += [
                        (e.path, depth + 1) for e in entries if not e.is_file
                    ]
                    entries = [e for e in entries if e.is_file]
                values = [
                    (e.path.removeprefix(prefix), e.mtime, e.size, e.is_file)
                    for e in entries
                ]
                if values:
                    yield pa.record_batch(list(map(list, zip(*values))), arrow_schema)

    return entries_df.mapInArrow(list_directories, _ENTRIES_SCHEMA)


def _to_arrow_uri(spark: SparkSession, root: str) -> str:
    _, path = filesystem.resolve_path(spark, root)
    return re.sub(r"^s3[an]:", "s3:", path.toUri().toASCIIString())
