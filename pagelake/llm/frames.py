"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake import filesystem
from pagelake.session import (
    materialize,
    overridden,
    new_scratch_path,
    materialize_to_folder,
)

Batches = Iterator[pa.RecordBatch]

_MATERIALIZE_CONFIG = {
    # Once a step's table is written, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_VALUES_PER_SLICE = 4096


def select_id_and_text(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `doc_id`, `text` with nulls replaced by empty strings, and any extra columns."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long"), text.alias("text"), *extra_columns
    )


def with_row_struct(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and nest all columns in a `row` struct to avoid name collisions."""
    return select_id_and_text(documents, F.struct("*").alias("row"))


def store(frame: DataFrame) -> DataFrame:
    """Materialize `frame` to shared scratch storage and clean up its shuffle files."""
    with overridden(frame.sparkSession, _MATERIALIZE_CONFIG):
        return materialize(frame)


@contextmanager
def stored_briefly(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large table like `store`, in a temporary directory that is deleted on exit."""
    spark = frame.sparkSession
    scratch_dir = new_scratch_path(spark, "intermediate")
    with overridden(spark, _MATERIALIZE_CONFIG):
        materialized_df = materialize_to_folder(frame, scratch_dir)
    try:
        yield materialized_df
    finally:
        file_system, path = filesystem.resolve_path(spark, scratch_dir)
        file_system.delete(path, True)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join between the texts and a narrow table that grows with the corpus.

    Spark builds a hash table per partition of `df` and streams the texts without sorting them. The
    hint also prevents a broadcast based on a compressed size far below the in-memory size.
    """
    return df.hint("shuffle_hash")


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the number of shuffle partitions, which each deployment tunes to its data volume."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def uniform(seed: int, value: Column) -> Column:
    """Hash `seed` and `value` to a deterministic, uniformly distributed number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), value), 11) / float(1 << 53)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def sum_over_partitions(
    rows: DataFrame,
    partition_func: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `partition_func` to each partition and sum the resulting arrays of a fixed `shape`.

    The arrays are split into slices, which are summed within groups of partitions and then across
    groups. No task reads a slice from every partition, and only the total is collected.
    """
    schema = "first INT, numbers BINARY"

    def serialize_slices(slices: dict[int, np.ndarray]) -> Batches:
        if slices:
            buffers = [
                values.astype(np.float64).tobytes() for values in slices.values()
            ]
            yield pa.record_batch(
                {"first": pa.array(list(slices), pa.int32()), "numbers": buffers}
            )

    def compute_slices(batches: Batches) -> Batches:
        flattened = partition_func(batches).ravel()
        offsets = range(0, len(flattened), _VALUES_PER_SLICE)
        slices = {
            offset: flattened[offset : offset + _VALUES_PER_SLICE] for offset in offsets
        }
        yield from serialize_slices(
            {offset: values for offset, values in slices.items() if values.any()}
        )

    def sum_slices(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, buffer in zip(batch["first"].to_pylist(), batch["numbers"]):
                sums[offset] = sums.get(offset, 0) + np.frombuffer(buffer.as_buffer())
        yield from serialize_slices(sums)

    total = np.zeros(shape)
    slice_sums = (
        rows.mapInArrow(compute_slices, schema)
        .withColumn(
            "group", F.spark_partition_id() % isqrt(get_shuffle_partitions(rows))
        )
        .repartition("first", "group")
        .mapInArrow(sum_slices, schema)
        .repartition("first")
        .mapInArrow(sum_slices, schema)
    )
    for offset, buffer in slice_sums.collect():
        total.ravel()[offset : offset + _VALUES_PER_SLICE] = np.frombuffer(buffer)
    return total
