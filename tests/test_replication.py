"""Tests for change detection, replication and failure recovery."""

import tempfile

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pagelake.operators.changes import (
    ORDER_BY_ID,
    ORDER_BY_TIME,
    CommitHistory,
    changed_partitions,
)
from pagelake.operators.partitions import list_partitions
from pagelake.plans.repair import repair
from pagelake.plans.replicate import (
    RowCountMismatchError,
    NoCommitsError,
    replicate,
    parse_run_parameters,
)
from pagelake.schemas import COMMITS_SCHEMA, FILE_ENTRIES_SCHEMA
from pagelake.sources.lake import Lake
from pagelake.sources.parquet import ParquetTable, TrackedParquetTable
from tests.builders import NUMBERS_SCHEMA, make_numbers_df, collect_numbers_by_day
from tests.support import to_multiset, make_df, timestamp_at_minute


def run_replication(lake, **kwargs):
    return replicate(lake.silver, lake.serving, lake.checkpoints, **kwargs)


def get_checkpoint_snapshot_id(lake):
    return lake.checkpoints.last_snapshot_id(lake.silver.name, lake.serving.name)


class DuplicatingTarget(ParquetTable):
    """A target table that writes duplicate rows on the first `times` calls to `replace`."""

    def __init__(self, lake, times):
        super().__init__(lake.spark, lake.serving.path, name=lake.serving.name)
        self.times = times

    def replace(self, rows, partitions):
        write_result = super().replace(rows, partitions)
        if self.times:
            self.times -= 1
            self.append(rows)
        return write_result


@pytest.mark.parametrize(
    ("start", "by_time", "by_id"),
    [(50, "abc", "bc"), (90, "ac", ""), (20, "c", "abc"), (70, "", "b"), (1, "", "")],
)
def test_detects_changed_partitions_by_commit_time_or_snapshot_id(
    spark, start, by_time, by_id
):
    files_by_snapshot = {
        50: [(1, "a")],
        90: [(1, "b")],
        20: [(2, "a"), (1, "a")],
        70: [(1, "c"), (1, "c"), (1, None), (0, "d")],
        30: [(2, "b")],
    }
    commits = [
        {"snapshot_id": id_, "committed_at": timestamp_at_minute(n)}
        for n, id_ in enumerate(files_by_snapshot)
    ]
    entries = [
        {"snapshot_id": id_, "status": status, "data_file": {"partition": {"dt": day}}}
        for id_ in files_by_snapshot
        for status, day in files_by_snapshot[id_]
    ]
    history = CommitHistory(
        make_df(spark, COMMITS_SCHEMA, commits),
        make_df(spark, FILE_ENTRIES_SCHEMA, entries),
    )
    assert list_partitions(changed_partitions(history, start, ORDER_BY_TIME)) == list(
        by_time
    )
    assert list_partitions(changed_partitions(history, start, ORDER_BY_ID)) == list(
        by_id
    )


@pytest.mark.parametrize("full_load", [False, True])
def test_raises_when_source_has_no_commits(lake, full_load):
    with pytest.raises(NoCommitsError):
        run_replication(lake, full_load=full_load)


def test_incremental_load_rewrites_only_changed_partitions(spark, lake):
    lake.silver.overwrite(make_numbers_df(spark, {"a": [1, 1], "b": [2], None: [3]}))
    first_run = run_replication(lake)
    assert (first_run.action, first_run.rows_written, first_run.rows) == (
        "full",
        3,
        {"a": 2, "b": 1},
    )
    files_before = lake.serving.read(["a"]).inputFiles()
    assert run_replication(lake).action == "up_to_date"

    lake.silver.overwrite(make_numbers_df(spark, {"b": [4]}))
    second_run = run_replication(lake)

    assert (second_run.action, second_run.rows) == ("incremental", {"b": 1})
    assert collect_numbers_by_day(lake.serving) == {"a": [1, 1], "b": [4]}
    assert lake.serving.read(["a"]).inputFiles() == files_before
    assert (get_checkpoint_snapshot_id(lake), lake.checkpoints.read().count()) == (
        second_run.snapshot_id,
        2,
    )


def test_partition_delete_is_not_replicated_and_does_not_advance_checkpoint(
    spark, lake
):
    lake.silver.overwrite(make_numbers_df(spark, {"a": [1], "b": [2]}))
    first_run = run_replication(lake)
    lake.silver.replace(make_numbers_df(spark, {}), ["a"])

    assert (run_replication(lake).action, get_checkpoint_snapshot_id(lake)) == (
        "nothing",
        first_run.snapshot_id,
    )
    assert run_replication(lake, full_load=True).rows == {"b": 1}
    assert collect_numbers_by_day(lake.serving) == {"a": [1], "b": [2]}


def test_checkpoint_can_be_overridden(spark, lake):
    lake.silver.overwrite(make_numbers_df(spark, {"a": [1]}))
    first_snapshot_id = run_replication(lake).snapshot_id
    lake.silver.overwrite(make_numbers_df(spark, {"b": [2]}))
    latest_snapshot_id = run_replication(lake).snapshot_id

    assert run_replication(lake, from_snapshot=first_snapshot_id).rows == {"b": 1}
    assert run_replication(lake, from_snapshot=0).action == "full"
    assert (
        run_replication(lake, from_snapshot=latest_snapshot_id, full_load=True).action
        == "full"
    )
    lake.checkpoints.record(lake.silver.name, lake.serving.name, None)
    assert run_replication(lake).action == "full"


def test_row_count_mismatch_is_detected_and_retried(spark, lake):
    lake.silver.overwrite(make_numbers_df(spark, {"a": [1, 2]}))
    with pytest.raises(RowCountMismatchError):
        replicate(lake.silver, DuplicatingTarget(lake, times=3), lake.checkpoints)
    assert get_checkpoint_snapshot_id(lake) is None

    assert replicate(
        lake.silver, DuplicatingTarget(lake, times=1), lake.checkpoints
    ).rows == {"a": 2}
    assert collect_numbers_by_day(lake.serving) == {"a": [1, 2]}


def test_supports_custom_string_partition_column(spark, lake, tmp_path):
    source = TrackedParquetTable(spark, str(tmp_path / "source"), "shop")
    target = ParquetTable(spark, str(tmp_path / "target"), "shop")
    for rows in ({"x": [1], "y": [2]}, {"y": [3]}):
        source.overwrite(make_numbers_df(spark, rows).withColumnRenamed("dt", "shop"))
        assert list(replicate(source, target, lake.checkpoints).rows) == list(rows)
    assert to_multiset(target.read()) == {(1, "x"): 1, (3, "y"): 1}


WRITES_STRATEGY = st.dictionaries(
    st.sampled_from(["a", "b", "", None]), st.lists(st.integers(0, 3))
)


@given(st.lists(st.tuples(WRITES_STRATEGY, st.booleans()), min_size=2, max_size=4))
def test_target_matches_source_after_interleaved_writes_and_replications(
    spark, tmp_path, steps
):
    lake = Lake.under(spark, tempfile.mkdtemp(dir=tmp_path))
    lake.serving.create(NUMBERS_SCHEMA)
    for rows, should_replicate in steps:
        lake.silver.overwrite(make_numbers_df(spark, rows))
        if should_replicate:
            run_replication(lake)
    run_replication(lake)
    assert to_multiset(lake.serving.read()) == to_multiset(
        lake.silver.read().dropna(subset="dt")
    )


def test_repair_rewrites_only_mismatched_partitions_and_is_idempotent(spark, lake):
    lake.silver.overwrite(
        make_numbers_df(spark, {"a": [1, 2], "b": [1, 1, 2], "c": [3], None: [4]})
    )
    lake.serving.overwrite(
        make_numbers_df(spark, {"a": [2, 1], "b": [1, 2, 2], "d": [5]})
    )
    files_before = lake.serving.read(["a"]).inputFiles()

    assert repair(lake.silver, lake.serving) == [
        ("a", "kept", 2, 2),
        ("b", "reloaded", 3, 3),
        ("c", "added", 0, 1),
        ("d", "dropped", 1, 0),
    ]
    assert lake.serving.read(["a"]).inputFiles() == files_before
    assert [result.action for result in repair(lake.silver, lake.serving)] == [
        "kept"
    ] * 3


def test_parses_run_parameters_from_scheduler_strings():
    assert parse_run_parameters(" ", "") == {"from_snapshot": None, "full_load": False}
    assert parse_run_parameters("0", "TRUE") == {"from_snapshot": 0, "full_load": True}
    with pytest.raises(ValueError, match="true or false"):
        parse_run_parameters(full_load="yes")
