"""Parse raw pages into typed records, then clean and deduplicate them by key and day."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagelake.functions.json_pages import page_fault, parse_page_records, cast_record
from pagelake.operators.latest import get_latest_per_key
from pagelake.schemas import GAMES_DATASET, DatasetSpec

# Deduplication order. A day's rows share one ingestion timestamp, so tie-breakers usually decide.
RECORD_PRECEDENCE = ["ingestion_timestamp", "page", "source_file", "position"]

# Each task sorts all records from its pages, and parsed records use more memory than the raw text.
_PAGE_BYTES_PER_TASK = 128 * 1024 * 1024


def explode_entries(rows: DataFrame, entries: Column, keep: Sequence[str]) -> DataFrame:
    """Explode a map into (`position`, `entry_key`, `record`) rows. A null map yields no rows."""
    return rows.select(
        *keep, F.posexplode(entries).alias("position", "entry_key", "record")
    )


def flatten(rows: DataFrame, struct_column: str) -> DataFrame:
    """Replace a struct column with its fields."""
    return rows.select("*", f"{struct_column}.*").drop(rows[struct_column])


def lowercase_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lowercase string columns without trimming them."""
    return rows.withColumns({name: F.lower(name) for name in columns})


def project(
    rows: DataFrame, columns: Sequence[str], renames: Mapping[str, str]
) -> DataFrame:
    """Rename columns, then select `columns` in the given order."""
    return rows.withColumnsRenamed(dict(renames)).select(*columns)


def parse_pages(
    pages: DataFrame, record: StructType, keep: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse pages into one row per record, with the `keep` columns, its position and its fields.

    A malformed page yields no rows or, with `strict`, fails the query and reports its source file.
    """
    payload = F.col("payload")
    entries = parse_page_records(payload, record)
    if strict:
        error_message = F.format_string(
            "%s is no page: %s", "source_file", page_fault(payload)
        )
        entries = F.coalesce(entries, F.raise_error(error_message))
    raw_records = explode_entries(pages, entries, keep)
    return flatten(
        raw_records.withColumn("record", cast_record(F.col("record"), record)), "record"
    )


def rebalance_if_skewed(pages: DataFrame) -> DataFrame:
    """Repartition pages only if a scan finds a task with over twice the target payload size.

    Small input splits cannot prevent skew: pages compress heavily and row groups are never split.
    """
    payload_bytes = F.sum(F.octet_length("payload")).alias("size")
    partition_sizes = pages.groupBy(F.spark_partition_id()).agg(payload_bytes)
    max_bytes, total_bytes = partition_sizes.agg(F.max("size"), F.sum("size")).first()
    if (max_bytes or 0) <= 2 * _PAGE_BYTES_PER_TASK:
        return pages
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_bytes / _PAGE_BYTES_PER_TASK))
    # Use hash partitioning: round-robin would sort all of a task's pages before the shuffle.
    return pages.repartition(num_partitions, "source_file", "ingestion_timestamp")


def build_silver_candidates(
    pages: DataFrame, dataset: DatasetSpec = GAMES_DATASET, strict: bool = False
) -> DataFrame:
    """Return all records from bronze pages in the silver schema, followed by the precedence columns."""
    lineage_columns = ["dt", "run_id", "ingestion_timestamp", "page", "source_file"]
    parsed = parse_pages(
        rebalance_if_skewed(pages), dataset.record, lineage_columns, strict
    )
    records = lowercase_columns(parsed, dataset.lowercased)
    columns = list(dict.fromkeys([*dataset.staged.names, *RECORD_PRECEDENCE]))
    return project(records, columns, dataset.renames)


def staged_rows(
    pages: DataFrame, dataset: DatasetSpec = GAMES_DATASET, strict: bool = False
) -> DataFrame:
    """Build silver rows from bronze pages, keeping the highest-precedence record per day and key."""
    candidates = build_silver_candidates(pages, dataset, strict)
    deduplicated = get_latest_per_key(candidates, dataset.staged_key, RECORD_PRECEDENCE)
    return deduplicated.select(*dataset.staged.names)
