"""Audit issues that staging handles silently: unusable pages, schema drift and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagelake.functions.json_limits import evaluate_once
from pagelake.functions.json_pages import (
    field_name,
    json_type,
    page_fault,
    parse_page_records,
    parse_tagged_records,
    cast_record,
)
from pagelake.operators.partitions import list_partitions
from pagelake.operators.records import parse_pages
from pagelake.operators.skew import join_summary
from pagelake.schemas import GAMES_DATASET, DatasetSpec
from pagelake.session import materialize
from pagelake.sources.table import Table, WriteResult

# Bronze rows that match on these columns are duplicates of the same ingested file.
_INGESTED_FILE_KEYS = ["source_file", "ingestion_timestamp"]


def find_unusable_pages(pages: DataFrame) -> DataFrame:
    """Return the distinct pages that yield no records, with their payload and a `reason`."""
    payload = F.col("payload")
    has_records = F.size(parse_page_records(payload, StructType())) > 0
    return (
        pages.where(~has_records.eqNullSafe(True))
        .select(*_INGESTED_FILE_KEYS, "dt", "page", "payload")
        .distinct()
        .withColumn("reason", page_fault(payload))
        .withColumn("payload_bytes", F.octet_length(payload).cast("long"))
    )


def quarantine_pages(pages: DataFrame, quarantine: Table) -> WriteResult:
    """Overwrite each input day's quarantine partition, clearing it if all its pages are usable."""
    return quarantine.replace(find_unusable_pages(pages), list_partitions(pages))


def detect_schema_drift(
    pages: DataFrame, dataset: DatasetSpec = GAMES_DATASET
) -> DataFrame:
    """Count records per day, field and JSON type.

    Pages are aggregated map-side, and each file's counts are then divided by its number of
    copies. This avoids shuffling payloads to deduplicate them.
    """
    duplicate_files = (
        pages.groupBy(*_INGESTED_FILE_KEYS)
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
    )
    counts_by_file = (
        pages.select(
            *_INGESTED_FILE_KEYS,
            "dt",
            F.explode(parse_tagged_records(F.col("payload"))),
        )
        .select(*_INGESTED_FILE_KEYS, "dt", F.inline(_deduplicate_fields(F.col("col"))))
        .groupBy(
            *_INGESTED_FILE_KEYS,
            "dt",
            "key",
            json_type(F.col("value")).alias("json_type"),
        )
        .count()
    )
    deduplicated_count = F.call_function(
        "div", F.col("count"), F.coalesce("copies", F.lit(1))
    )
    return (
        counts_by_file.join(duplicate_files, _INGESTED_FILE_KEYS, "left")
        .groupBy("dt", "key", "json_type")
        .agg(F.sum(deduplicated_count).alias("records"))
        .select("dt", field_name(F.col("key")).alias("field"), "json_type", "records")
        .withColumn("in_schema", F.col("field").isin(dataset.record.names))
    )


def find_duplicate_records(
    pages: DataFrame, dataset: DatasetSpec = GAMES_DATASET
) -> DataFrame:
    """Find duplicate keys within each day and count their distinct record versions.

    If `newest_versions` is greater than 1, conflicting versions tie on the latest ingestion time.
    """
    record_keys = ["dt", *dataset.keys]
    records = materialize(
        parse_pages(pages, dataset.record, ["dt", *_INGESTED_FILE_KEYS])
        .dropna(subset=list(dataset.keys))
        .select(
            *record_keys,
            *_INGESTED_FILE_KEYS,
            "position",
            F.struct(*dataset.record.names).alias("content"),
        )
    )
    duplicates = (
        records.groupBy(*record_keys, "source_file")
        .agg(
            F.count_distinct("ingestion_timestamp", "position").alias("copies"),
            F.max("ingestion_timestamp").alias("newest"),
        )
        .groupBy(*record_keys)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("files"),
            F.max("newest").alias("newest"),
        )
        .where(F.col("copies") > 1)
    )
    return (
        join_summary(records, duplicates, record_keys)
        .groupBy(*record_keys, "copies", "files", "content")
        .agg(
            F.bool_or(F.col("ingestion_timestamp") == F.col("newest")).alias(
                "is_newest"
            )
        )
        .groupBy(*record_keys, "copies", "files")
        .agg(
            F.count("*").alias("versions"),
            F.count_if("is_newest").alias("newest_versions"),
        )
    )


def reconcile_staging(
    pages: DataFrame, dataset: DatasetSpec = GAMES_DATASET
) -> DataFrame:
    """Reconcile each day's bronze page and record counts with the rows staging produces."""
    key_schema = StructType([dataset.record[name] for name in dataset.keys])
    entries = F.posexplode_outer(parse_page_records(F.col("payload"), key_schema))
    key = cast_record(F.col("record"), key_schema)
    position = F.col("position")
    record_count = F.col("records")
    has_null_key = F.coalesce(
        *[F.col(name).cast("string") for name in dataset.keys]
    ).isNull()
    return (
        pages.select("dt", entries.alias("position", "entry_key", "record"))
        .groupBy("dt", *[key[name].alias(name) for name in dataset.keys])
        .agg(
            F.count_if(position.isNull() | (position == 0)).alias("pages"),
            F.count_if(position.isNull()).alias("lost_pages"),
            F.count(position).alias("records"),
        )
        .groupBy("dt")
        .agg(
            F.sum("pages").alias("pages"),
            F.sum("lost_pages").alias("lost_pages"),
            F.sum(record_count).alias("records"),
            F.sum(F.when(has_null_key, record_count).otherwise(0)).alias(
                "records_without_id"
            ),
            F.count_if(record_count > 0).alias("staged_rows"),
        )
        .withColumn("dropped_records", record_count - F.col("staged_rows"))
    )


def _deduplicate_fields(record: Column) -> Column:
    """Return a record's map entries, keeping the last occurrence of each key."""
    keys = F.map_keys(record)
    entries = F.map_entries(record)

    def add_index(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"), index.alias("index"), entry.alias("entry")
        )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        def is_last(item: Column, index: Column) -> Column:
            return ~item["key"].eqNullSafe(F.get(sorted_entries, index + 1)["key"])

        return F.filter(sorted_entries, is_last)["entry"]

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    sorted_entries = F.sort_array(F.transform(entries, add_index))
    return F.when(
        has_duplicates, evaluate_once(sorted_entries, keep_last_per_key)
    ).otherwise(entries)
