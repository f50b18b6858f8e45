"""Validate the landing folder before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.functions.digests import row_digest
from pagelake.functions.landing_names import (
    day_of,
    is_hidden,
    format_page_name,
    page_number,
    source_of,
)
from pagelake.operators.latest import get_latest_per_key
from pagelake.operators.skew import join_summary, with_preceding_aggregates

_PARTITION_COLUMNS = ["source", "dt"]


def validate_file_names(files: DataFrame) -> DataFrame:
    """Add `source`, `dt` and `verdict` for every file, plus `page` and `proper_name` for pages.

    The verdict depends only on `object_name` and `size`. Ingestion skips `out_of_scope`, `hidden`
    and `empty` files, rejects any day with a `no_page` file, and loads `misnamed` and `ok` files.
    """
    object_name = F.col("object_name")
    page_num = F.col("number")
    expected_name = format_page_name(F.col("source"), F.col("dt"), page_num)
    verdict = (
        F.when(F.col("dt").isNull(), "out_of_scope")
        .when(is_hidden(object_name), "hidden")
        .when(F.col("size") == 0, "empty")
        .when(page_num.isNull(), "no_page")
        .when(object_name != expected_name, "misnamed")
        .otherwise("ok")
    )
    is_page = F.col("verdict").isin("misnamed", "ok")
    return (
        files.withColumns(
            {
                "source": source_of(object_name),
                "dt": day_of(object_name),
                "number": page_number(object_name),
            }
        )
        .withColumn("verdict", verdict)
        .withColumns(
            {
                "page": F.when(is_page, page_num),
                "proper_name": F.when(is_page, expected_name),
            }
        )
        .drop("number")
    )


def ingest_backlog(files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count the file changes that ingestion would apply to bronze, per source and day.

    A page is `new`, `changed` since its last ingestion, or `unchanged`. A `vanished` file exists
    only in bronze and would be lost when its partition is overwritten. Payloads are compared by
    digest.
    """
    file_keys = [*_PARTITION_COLUMNS, "source_file"]
    digest = F.struct(*row_digest(["payload"]))
    landed = (
        validate_file_names(files.withColumn("size", F.octet_length("payload")))
        .where(F.col("page").isNotNull())
        .select(
            *_PARTITION_COLUMNS,
            F.col("object_name").alias("source_file"),
            digest.alias("landed"),
        )
    )
    ingested = get_latest_per_key(
        bronze.withColumn("ingested", digest), file_keys, ["ingestion_timestamp"]
    )
    return (
        landed.join(ingested.select(*file_keys, "ingested"), file_keys, "full")
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.count_if(F.isnull("ingested")).alias("new_files"),
            F.count_if(F.col("landed") != F.col("ingested")).alias("changed_files"),
            F.count_if(F.col("landed") == F.col("ingested")).alias("unchanged_files"),
            F.count_if(F.isnull("landed")).alias("vanished_files"),
        )
    )


def audit_page_sequences(files: DataFrame) -> DataFrame:
    """Count missing, duplicate and stale pages per source and day.

    A run writes pages in order, so a file older than that of a lower-numbered page is stale
    output from an earlier, longer run.
    """
    writes = (
        validate_file_names(files)
        .where(F.col("page").isNotNull())
        .groupBy(*_PARTITION_COLUMNS, "page", "modified_at")
        .agg(F.count("*").alias("files"))
    )
    page_stats = writes.groupBy(*_PARTITION_COLUMNS, "page").agg(
        F.max("modified_at").alias("newest"), (F.sum("files") > 1).alias("doubled")
    )
    page_stats = with_preceding_aggregates(
        page_stats,
        _PARTITION_COLUMNS,
        F.col("page"),
        lower_pages=(F.sum, F.lit(1)),
        newest_below=(F.max, F.col("newest")),
    ).fillna({"lower_pages": 0})

    is_latest_write = F.col("modified_at") == F.col("newest")
    is_stale = F.col("modified_at") < F.col("newest_below")
    # Before the first gap, each page number equals the count of preceding pages.
    is_after_gap = F.col("page") > F.col("lower_pages")
    return (
        join_summary(writes, page_stats, [*_PARTITION_COLUMNS, "page"])
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.sum("files").alias("files"),
            F.max("page").alias("max_page"),
            (F.max("page") - F.count_if(is_latest_write) + 1).alias("missing_pages"),
            F.min(F.when(is_after_gap, F.col("lower_pages")))
            .cast("int")
            .alias("first_missing_page"),
            F.count_if(is_latest_write & F.col("doubled")).alias("doubled_pages"),
            F.sum(F.when(is_stale, F.col("files")).otherwise(0)).alias("stale_files"),
        )
    )
