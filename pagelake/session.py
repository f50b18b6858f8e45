"""Spark session setup and helpers for shared scratch storage, config overrides and concurrency."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagelake import filesystem

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Rows take about ten times as much space during a sort as they do in Parquet.
_MAX_SORTED_SPLIT_BYTES = 32 * 1024 * 1024

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The default batch of 4,096 rows can reach a gigabyte when each row holds a whole page.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Let tasks that write to only a few partitions skip the pre-write sort.
    _MAX_FILE_WRITERS_KEY: "8",
    # Each job runs in its own Spark application and executes many similar query plans.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session. Master, memory and storage credentials come from the deployment."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that all executors share and that survives executor loss."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pagelake-")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize_to_folder(frame: DataFrame, output_dir: str) -> DataFrame:
    """Write `frame` as Parquet to `output_dir`, which must not exist yet, and read it back."""
    frame.write.parquet(output_dir)
    return frame.sparkSession.read.schema(frame.schema).parquet(
        filesystem.glob_literal(output_dir)
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize `frame` to a scratch table and return a DataFrame that reads from it.

    The result survives executor loss, has truncated lineage, and gives Spark accurate size
    statistics for join planning. The scratch table is deleted when the application exits.
    """
    scratch_dir = new_scratch_path(frame.sparkSession, "intermediate")
    materialized_df = materialize_to_folder(frame, scratch_dir)
    fs, path = filesystem.resolve_path(frame.sparkSession, scratch_dir)
    fs.deleteOnExit(path)
    return materialized_df


@contextmanager
def frozen(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch table when the context exits."""
    scratch_dir = new_scratch_path(frame.sparkSession, "frozen")
    materialized_df = materialize_to_folder(frame, scratch_dir)
    try:
        yield materialized_df
    finally:
        fs, path = filesystem.resolve_path(frame.sparkSession, scratch_dir)
        fs.delete(path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` on the executors until the context exits; lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Create an Arrow table from a small number of job metadata rows."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of job metadata that can be read without a Python worker."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Override session settings and restore them when the context exits."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_write_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that bounds task memory for partitioned writes in any session.

    By default each task sorts all its rows by partition. With these settings it uses concurrent
    file writers and only sorts if partitions outnumber writers. Small input splits bound that sort.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        _MAX_FILE_WRITERS_KEY: int(spark.conf.get(_MAX_FILE_WRITERS_KEY))
        or SESSION_SETTINGS[_MAX_FILE_WRITERS_KEY],
        _MAX_PARTITION_BYTES_KEY: min(
            parse_bytes(spark.conf.get(_MAX_PARTITION_BYTES_KEY)),
            _MAX_SORTED_SPLIT_BYTES,
        ),
    }
    return overridden(spark, settings)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    # Threads share session settings. Override them here so one write cannot reset them for another.
    with override_write_settings(spark), ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
