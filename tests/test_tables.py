"""Tests for Parquet, database and catalog tables and their commit and checkpoint logs."""

import uuid
from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from pagelake.plans.replicate import replicate
from pagelake.schemas import (
    CHECKPOINTS_SCHEMA,
    COMMITS_SCHEMA,
    FILE_ENTRIES_SCHEMA,
    columns,
)
from pagelake.session import run_concurrently
from pagelake.sources.catalog import CatalogTable
from pagelake.sources.merging import KeyedTable, keep_latest_rule, merge
from pagelake.sources.parquet import StreamingSinkTable
from tests.builders import (
    NUMBERS_SCHEMA,
    to_local_path,
    make_numbers_df,
    collect_numbers_by_day,
)
from tests.support import to_multiset, get_executed_plan, make_df, timestamp_at_minute


def test_failed_write_leaves_parquet_table_unchanged(spark, lake):
    lake.silver.overwrite(make_numbers_df(spark, {"a": [1]}))
    df = make_numbers_df(spark, {"a": [2, 3]}).repartition(2)
    with pytest.raises(SparkRuntimeException):
        lake.silver.overwrite(
            df.where((F.col("n") == 2) | F.raise_error("broken").isNull())
        )
    assert collect_numbers_by_day(lake.silver) == {"a": [1]}
    assert lake.silver.history().commits.count() == 1


def test_append_rejects_schema_mismatch(spark, lake):
    lake.serving.create(NUMBERS_SCHEMA)
    with pytest.raises(ValueError, match="has the columns"):
        lake.serving.append(
            make_numbers_df(spark, {"a": [1]}).withColumn("extra", F.lit(1))
        )


def test_externally_written_table_keeps_partition_values_as_strings(spark, lake):
    external_df = make_numbers_df(spark, {"2026-03-01": [1], None: [2]})
    external_df.write.parquet(lake.serving.path, partitionBy="dt")
    lake.serving.overwrite(make_numbers_df(spark, {"2026-03-02": [3]}))
    assert collect_numbers_by_day(lake.serving) == {
        "2026-03-01": [1],
        None: [2],
        "2026-03-02": [3],
    }


def test_unpartitioned_table_allows_read_by_day_but_rejects_overwrite(spark, lake):
    make_numbers_df(spark, {"a": [1], "b": [2]}).write.parquet(lake.serving.path)
    assert lake.serving.read(["b"]).collect() == [(2, "b")]
    with pytest.raises(ValueError, match="not partitioned by dt"):
        lake.serving.overwrite(make_numbers_df(spark, {"a": [3]}))


def test_read_prunes_partitions(spark, lake):
    lake.serving.overwrite(make_numbers_df(spark, {"a": [1], "b": [2]}))
    (input_file,) = lake.serving.read(["b"]).inputFiles()
    assert to_local_path(input_file).parent.name == "dt=b"


def test_append_batch_is_idempotent(spark, tmp_path):
    table = StreamingSinkTable(spark, str(tmp_path))
    for batch_id, rows in [
        (0, {"a": [1]}),
        (1, {"a": [2], "b": [3]}),
        (1, {"a": [2], "b": [3]}),
    ]:
        table.append_batch(make_numbers_df(spark, rows), batch_id)
    assert collect_numbers_by_day(table) == {"a": [1, 2], "b": [3]}


def test_merge_rewrites_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["dt"])
    rule = keep_latest_rule(["dt"], ["n"])
    table.merge(make_numbers_df(spark, dict.fromkeys("abcdefgh", [5])), rule)
    files_before = set(table.read().inputFiles())

    table.merge(make_numbers_df(spark, {"a": [4, 6]}), rule)

    assert collect_numbers_by_day(table) == dict.fromkeys("bcdefgh", [5]) | {"a": [6]}
    rewritten_files = files_before - set(table.read().inputFiles())
    assert len({to_local_path(uri).parent for uri in rewritten_files}) == 1


def test_keyed_table_persists_bucket_count(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["dt"], buckets=100).merge(
        make_numbers_df(spark, {"a": [1]})
    )
    assert KeyedTable(spark, str(tmp_path), ["dt"]).buckets == 100
    with pytest.raises(ValueError, match="created with 100 buckets"):
        KeyedTable(spark, str(tmp_path), ["dt"], buckets=4)


def test_small_merge_does_not_shuffle_target_rows(spark, lake, monkeypatch):
    rule, plans = keep_latest_rule(["n"], ["dt"]), []
    merge(lake.serving, make_numbers_df(spark, {"a": range(1000)}), ["n"], rule)
    monkeypatch.setattr(
        lake.serving, "replace", lambda df, _: plans.append(get_executed_plan(df))
    )
    merge(lake.serving, make_numbers_df(spark, {"a": [7]}), ["n"], rule)
    assert "BroadcastHashJoin" in plans[0]
    assert "Exchange hashpartitioning" not in plans[0]


def test_existing_catalog_table_is_overwritten_by_partition(spark, monkeypatch):
    table = CatalogTable(spark, "overwritten")
    table.create(NUMBERS_SCHEMA)
    calls = []

    class RecordingWriter:
        """Fake DataFrameWriterV2 that records calls, since plain Spark has no table format writer."""

        def __init__(self, rows, name):
            self.rows, self.name = rows, name

        def __getattr__(self, method):
            def record_call(*conditions):
                existing_df = make_numbers_df(spark, {"a": [1], "b": [2], "c": [3]})
                matched_partitions = [
                    sorted(to_multiset(existing_df.where(condition), "dt"))
                    for condition in conditions
                ]
                calls.append(
                    (
                        self.name,
                        method,
                        sorted(to_multiset(self.rows)),
                        *matched_partitions,
                    )
                )

            return record_call

    monkeypatch.setattr(
        type(table.read()), "writeTo", lambda *args: RecordingWriter(*args)
    )
    df = make_numbers_df(spark, {"a": [7], "b": [8]})
    assert table.overwrite(df) == (2, ["a", "b"])
    assert table.replace(df, ["b", "c"]) == (1, ["b"])
    assert calls == [
        ("overwritten", "overwritePartitions", [(7, "a"), (8, "b")]),
        ("overwritten", "overwrite", [(8, "b")], [("b",), ("c",)]),
    ]


def test_catalog_table_replication_uses_metadata_tables(spark, lake):
    source = CatalogTable(spark, "cataloged")
    source.overwrite(make_numbers_df(spark, {"a": [1], "b": [2]}))
    assert [
        c.name for c in spark.catalog.listColumns("cataloged") if c.isPartition
    ] == ["dt"]
    # Plain Spark has no metadata tables, so simulate them in a namespace named after the table.
    spark.sql("CREATE NAMESPACE cataloged")
    commits = [
        {"snapshot_id": 9 - n, "committed_at": timestamp_at_minute(n)} for n in range(2)
    ]
    entries = [{"status": 1, "snapshot_id": 8, "data_file": {"partition": {"dt": "b"}}}]
    make_df(spark, COMMITS_SCHEMA, commits).write.saveAsTable("cataloged.snapshots")
    make_df(spark, FILE_ENTRIES_SCHEMA, entries).write.saveAsTable("cataloged.entries")

    replicate(source, lake.serving, lake.checkpoints, from_snapshot=9)

    assert collect_numbers_by_day(lake.serving) == {"b": [2]}
    assert lake.checkpoints.last_snapshot_id("cataloged", lake.serving.name) == 8


def test_commit_parent_id_references_previous_snapshot(spark, lake):
    snapshot_ids = [lake.silver.log.record("append", [day]) for day in "abc"]
    commits_df = lake.silver.history().commits.orderBy("committed_at")
    assert commits_df.select("snapshot_id", "parent_id").collect() == list(
        zip(snapshot_ids, [None, *snapshot_ids])
    )


def test_new_checkpoint_takes_precedence_despite_clock_skew(spark, lake):
    future_checkpoint = {
        "table_name": "t",
        "last_snapshot_id": 9,
        "last_replicated_at": timestamp_at_minute(10**8),
    }
    lake.checkpoints.append(make_df(spark, CHECKPOINTS_SCHEMA, [future_checkpoint]))
    lake.checkpoints.record("t", lake.serving.name, 1)
    assert lake.checkpoints.last_snapshot_id("t", lake.serving.name) == 1


def test_checkpoints_support_concurrent_writes(spark, lake):
    run_concurrently(
        spark, *[partial(lake.checkpoints.record, f"t{n}", "x", n) for n in range(8)]
    )
    checkpoints = to_multiset(lake.checkpoints.read(), "table_name", "last_snapshot_id")
    assert checkpoints == {(f"t{n}", n): 1 for n in range(8)}
