"""File utilities built on the session's Hadoop FileSystem, supporting any URI Spark can read."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the path as Spark reports it: absolute, with a scheme and no trailing slash."""
    fs, path = resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = resolve_path(spark, location)
    return fs.getContentSummary(path).getLength()


def list_directory(spark: SparkSession, location: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it is missing."""
    fs, path = resolve_path(spark, location)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small metadata file as text."""
    fs, path = resolve_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = resolve_path(spark, location)
    fs.mkdirs(path)


def create_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically write a small metadata file, which must not already exist."""
    temp_location = f"{location.rpartition('/')[0]}/.{uuid.uuid4().hex}.part"
    fs, path = resolve_path(spark, temp_location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)
    commit_path(spark, temp_location, location)


def commit_path(spark: SparkSession, temp_location: str, location: str) -> None:
    """Rename a file or directory this job just wrote to its final path, which must not exist."""
    fs, path = resolve_path(spark, location)
    if fs.exists(path) or not fs.rename(resolve_path(spark, temp_location)[1], path):
        raise OSError(f"Could not publish {temp_location} as {location}")


def create_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader for files of any age, optionally limiting files per micro-batch."""
    # By default Spark ignores files modified more than a week before the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "3650000d")
    if max_files_per_batch is None:
        return reader
    return reader.option("maxFilesPerTrigger", max_files_per_batch)


def glob_literal(text: str) -> str:
    """Escape glob metacharacters so that Spark readers match the text literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)
