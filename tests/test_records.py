"""Tests that the page volume each task parses and sorts is bounded for any input partitioning."""

from pyspark.sql import functions as F

from pagelake.operators import records
from tests.builders import bronze_pages, make_page


def test_large_partition_is_split_across_tasks_without_losing_pages(spark, monkeypatch):
    page_bytes, pages_per_task = 100, 10
    monkeypatch.setattr(
        records, "_PAGE_BYTES_PER_TASK", pages_per_task * page_bytes, raising=False
    )
    pages = [{"payload": make_page(appid).ljust(page_bytes)} for appid in range(200)]

    parsed_df = records.build_silver_candidates(bronze_pages(spark, *pages).coalesce(1))
    partitions = (
        parsed_df.groupBy(F.spark_partition_id()).agg(F.collect_list("appid")).collect()
    )

    assert sorted(appid for _, appids in partitions for appid in appids) == list(
        range(200)
    )
    assert max(len(appids) for _, appids in partitions) <= 2 * pages_per_task
