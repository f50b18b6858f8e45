"""Tests that partitioned writes avoid a full per-task sort, regardless of session config."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from pagelake.registry import get_named_queries
from pagelake.session import overridden, override_write_settings

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def sorted_writes(spark, awkward_export, monkeypatch):
    """Return a query runner that uses Spark's default writer and reports (write method, would sort) pairs."""
    spark.sql(
        "CREATE TABLE IF NOT EXISTS days (n INT) USING parquet PARTITIONED BY (dt STRING)"
    )
    recorded_writes = set()

    def patch_writer(method: str) -> None:
        original_write = getattr(DataFrameWriter, method)

        def record_write(writer, *args, **kwargs):
            if method == "insertInto" or "partitionBy" in kwargs:
                explain_sql = "EXPLAIN INSERT INTO days SELECT 1, dt FROM {rows}"
                (plan,) = spark.sql(explain_sql, rows=writer._df).first()
                assert "WriteFiles" in plan
                recorded_writes.add(
                    (method, bool(re.search(r"WriteFiles\n.*Sort", plan)))
                )
            original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, method, record_write)

    def run_query(name: str) -> set[tuple[str, bool]]:
        with overridden(spark, {"spark.sql.maxConcurrentOutputFileWriters": 0}):
            get_named_queries()[name](spark, awkward_export)
            assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
        return recorded_writes

    patch_writer("parquet")
    patch_writer("insertInto")
    return run_query


@pytest.mark.parametrize(("configured", "megabytes"), [("1g", 32), ("16m", 16)])
def test_write_settings_cap_and_restore_max_partition_bytes(
    spark, configured, megabytes
):
    with overridden(spark, {MAX_PARTITION_BYTES_KEY: configured}):
        with override_write_settings(spark):
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(megabytes * 2**20)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == configured


def test_commit_and_replication_writes_do_not_sort(sorted_writes):
    assert sorted_writes("replicate_commit_during_load") == {("parquet", False)}


def test_concurrent_restore_and_full_load_writes_do_not_sort(sorted_writes):
    assert sorted_writes("replicate_full_load") == {("parquet", False)}


def test_schema_migration_catalog_and_path_writes_do_not_sort(sorted_writes):
    assert sorted_writes("schema_migration") == {
        ("insertInto", False),
        ("parquet", False),
    }
