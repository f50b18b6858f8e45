"""Read a corpus, stored as a directory with one `TABLE.parquet` file or directory per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake import filesystem


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the corpus's `documents`, `labels`, `pages` or `benchmark` table."""
    return spark.read.parquet(
        filesystem.glob_literal(f"{data_dir}/{table_name}.parquet")
    )


def held_out() -> Column:
    """Return whether a row's `doc_id` is in the 25% held-out split, which is never trained on."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
