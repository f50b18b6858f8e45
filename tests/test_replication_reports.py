"""Tests for replication reports and recovery scenarios, using a small history with hand-computed results."""

import pytest

from pagelake.plans.queries import RUN_TIME
from tests.builders import DAY, NEXT_DAY, THIRD_DAY, game
from tests.support import timestamp_at_minute, rows


def make_commit(snapshot_id, table_name, minute):
    return {
        "snapshot_id": snapshot_id,
        "table_name": table_name,
        "committed_at": timestamp_at_minute(minute),
    }


def make_manifest_entry(snapshot_id, dt, path="f", size=10, status=1):
    data_file = {"file_path": path, "partition": {"dt": dt}, "file_size_in_bytes": size}
    return {"snapshot_id": snapshot_id, "status": status, "data_file": data_file}


def make_checkpoint(table_name, snapshot_id, minute):
    return {
        "table_name": table_name,
        "last_snapshot_id": snapshot_id,
        "last_replicated_at": timestamp_at_minute(minute),
    }


SILVER_TABLE = "silver_games"
# Silver's snapshot IDs in commit order are 70, 40, 50, 60, 10, 20. Its checkpoint is snapshot 50.
HISTORY = {
    "table_commits": [
        *[
            make_commit(id_, SILVER_TABLE, minute)
            for id_, minute in {70: 0, 40: 1, 50: 1, 60: 1, 10: 2, 20: 2}.items()
        ],
        make_commit(1, "reset", 3.51),
        make_commit(2, "idle", 0),
        make_commit(3, "idle", 1),
        make_commit(4, "done", 0),
    ],
    "file_entries": [
        make_manifest_entry(70, DAY),
        make_manifest_entry(40, "gone"),
        make_manifest_entry(50, DAY, size=None),
        *[make_manifest_entry(60, NEXT_DAY, size=5)] * 2,
        make_manifest_entry(60, None),
        make_manifest_entry(10, THIRD_DAY, size=None),
        make_manifest_entry(10, "gone", status=2),
        make_manifest_entry(10, DAY, status=0),
        make_manifest_entry(99, DAY),
        make_manifest_entry(1, DAY, size=7),
        make_manifest_entry(1, DAY, size=7, status=2),
    ],
    "replication_state": [
        *[
            make_checkpoint(SILVER_TABLE, id_, minute)
            for id_, minute in [(70, 0), (40, 5), (50, 5), (None, 5)]
        ],
        make_checkpoint("reset", 1, 0),
        make_checkpoint("reset", None, 1),
        *[make_checkpoint("idle", 2, 0)] * 2,
        make_checkpoint("done", 4, 0),
    ],
    "silver_games": [
        game(1, DAY, ccu=1),
        game(1, NEXT_DAY, ccu=2),
        game(None, NEXT_DAY, ccu=4),
        game(1, THIRD_DAY),
        game(1, None, ccu=8),
    ],
    "serving_games": [*[game(1, DAY, ccu=100)] * 2, game(5, NEXT_DAY, ccu=100)],
}
EXPECTED = {
    "current_checkpoints": rows(
        (SILVER_TABLE, 50, timestamp_at_minute(5), False),
        ("reset", None, timestamp_at_minute(1), True),
        ("idle", 2, timestamp_at_minute(0), False),
        ("done", 4, timestamp_at_minute(0), False),
    ),
    "latest_commits": rows(
        (20, SILVER_TABLE, timestamp_at_minute(2), None, None),
        (1, "reset", timestamp_at_minute(3.51), None, None),
        (3, "idle", timestamp_at_minute(1), None, None),
        (4, "done", timestamp_at_minute(0), None, None),
    ),
    "changed_partitions": rows(
        (SILVER_TABLE, DAY, False, True),
        (SILVER_TABLE, NEXT_DAY, True, True),
        (SILVER_TABLE, THIRD_DAY, True, False),
    ),
    "advance_checkpoints": rows(
        (SILVER_TABLE, 20, RUN_TIME, 5, True),
        ("reset", 1, RUN_TIME, 3, True),
        ("idle", 2, timestamp_at_minute(0), 2, False),
        ("done", 4, timestamp_at_minute(0), 1, False),
    ),
    "replication_lag": rows(
        (SILVER_TABLE, 3, 2, 5, timestamp_at_minute(1), 150),
        ("reset", 1, 1, 7, timestamp_at_minute(3.51), 0),
        ("idle", 1, 0, 0, timestamp_at_minute(1), 150),
        ("done", 0, 0, 0, None, 0),
    ),
    "partition_write_history": rows(
        (SILVER_TABLE, DAY, 2, timestamp_at_minute(1), 1, 0, False),
        (SILVER_TABLE, "gone", 1, timestamp_at_minute(1), 0, 0, True),
        (SILVER_TABLE, NEXT_DAY, 1, timestamp_at_minute(1), 1, 5, False),
        (SILVER_TABLE, THIRD_DAY, 1, timestamp_at_minute(2), 1, 0, False),
        ("reset", DAY, 1, timestamp_at_minute(3.51), 0, 0, True),
    ),
    "replicate_restart": rows(
        (DAY, 2, 1, 200, 50, 20),
        (NEXT_DAY, 2, 1, 6, 50, 20),
        (THIRD_DAY, 1, 1, 0, 50, 20),
    ),
    "replicate_commit_during_load": rows(
        (1, DAY, 1, 1), (1, NEXT_DAY, 2, 2), (2, THIRD_DAY, 1, 1)
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(answer, name):
    assert answer(name, **HISTORY) == EXPECTED[name]


def test_pending_rows_come_from_partitions_written_after_checkpoint(answer):
    pending = answer("pending_rows", "appid", "dt", **HISTORY)
    assert pending == rows((1, NEXT_DAY), (None, NEXT_DAY), (1, THIRD_DAY))
