"""Tests for streaming guarantees across restarts, replayed batches and late or duplicate rows."""

import os
from datetime import UTC, datetime

import pytest

from pagelake.schemas import RESPONSES_SCHEMA, SILVER_SCHEMA
from pagelake.sources.log_table import AppendOnlyTable
from pagelake.sources.merging import KeyedTable
from pagelake.sources.parquet import ParquetTable, StreamingSinkTable
from pagelake.sql_definitions import load_sql_definition
from pagelake.streaming import catalog, load, monitors
from pagelake.streaming.queries import stream_bronze_ingest
from pagelake.streaming.runner import run_available_now
from tests.builders import (
    DAY,
    NEXT_DAY,
    THIRD_DAY,
    bronze_pages,
    games,
    to_local_path,
    make_page,
    write_landing_file,
    responses,
    make_run_responses,
)
from tests.support import assert_same_rows, to_multiset, timestamp_at_minute, run_sql

BASE_TIMESTAMP = timestamp_at_minute(0)


@pytest.fixture
def progress(tmp_path):
    return tmp_path / "progress"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def response_inbox(spark, tmp_path) -> AppendOnlyTable:
    return AppendOnlyTable(spark, str(tmp_path / "inbox"), RESPONSES_SCHEMA)


@pytest.fixture
def game_inbox(spark, tmp_path) -> AppendOnlyTable:
    return AppendOnlyTable(spark, str(tmp_path / "inbox"), SILVER_SCHEMA)


def drain_with_crash(job, checkpoint_dir) -> None:
    """Run a job, simulate a crash between writing and committing its last batch, and restart it."""
    run_available_now(job)
    (commits_dir,) = checkpoint_dir.rglob("commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)
    run_available_now(job)


def test_ingests_files_exactly_once_and_quarantines_unnumbered_files(
    spark, lake, progress, output
):
    bronze = StreamingSinkTable(spark, output)
    quarantine = StreamingSinkTable(spark, f"{output}-quarantine")
    for name in ("page=0000.json", "notes.txt", "page=0001.json"):
        write_landing_file(lake, name, f"content of\n{name}")
        files_df = lake.landing.day_file_stream()
        drain_with_crash(
            load.ingest_files(files_df, bronze, quarantine, str(progress), "r"),
            progress,
        )

    assert to_multiset(bronze.read(), "page", "dt") == {(0, DAY): 1, (1, DAY): 1}
    assert to_multiset(quarantine.read(), "payload") == {("content of\nnotes.txt",): 1}


def test_loads_files_to_serving_exactly_once_regardless_of_age(
    spark, lake, progress, output
):
    bronze = StreamingSinkTable(spark, output)
    quarantine = StreamingSinkTable(spark, f"{output}-quarantine")
    tables = (
        bronze,
        quarantine,
        load.StreamingSilverTable(spark, lake.silver.path),
        lake.serving,
    )
    cases = [
        ("notes", 0, None),
        ("page=1", 0, 1),
        ("page=2", 31, 2),
        ("page=0", 9000, 2),
    ]
    for name, days_old, expected_page in cases:
        write_landing_file(lake, f"{name}.json", make_page(1, name=name))
        (path,) = to_local_path(lake.landing.root).rglob(f"{name}.json")
        os.utime(path, (path.stat().st_mtime - days_old * 86_400,) * 2)
        files_df = lake.landing.day_file_stream()
        job = load.load_files_to_serving(
            files_df,
            *tables,
            lake.checkpoints,
            str(progress),
            run_id="r",
            at=BASE_TIMESTAMP,
        )
        drain_with_crash(job, progress)
        titles = [row.game_title for row in lake.serving.read().collect()]
        assert titles == ([f"page={expected_page}"] if expected_page else [])
    assert to_multiset(bronze.read(), "page") == {(0,): 1, (1,): 1, (2,): 1}


def test_upsert_rewrites_partition_only_on_change_or_replay(spark, output):
    silver = load.StreamingSilverTable(spark, output)
    silver.create()
    newer, older = (
        {"payload": make_page(1, None), "page": page_number} for page_number in (1, 0)
    )
    for batch_id, page, expected_commits in [
        (0, newer, 1),
        (0, newer, 2),
        (1, newer, 2),
        (2, older, 2),
    ]:
        silver.upsert(bronze_pages(spark, page), batch_id)
        assert silver.history().commits.count() == expected_commits
    assert to_multiset(silver.read(), "appid") == {(1,): 1, (None,): 1}


def test_bronze_ingest_adds_ingestion_time_to_every_numbered_file(spark, export):
    start_time = datetime.now(UTC)
    actual = stream_bronze_ingest(spark, export).toArrow()

    ingestion_columns = ["ingestion_timestamp", "ingestion_date"]
    expected = run_sql(export, load_sql_definition("streamed_bronze_rows"))
    assert_same_rows(actual.drop_columns(ingestion_columns), expected)
    for timestamp, day in zip(
        *actual.select(ingestion_columns).to_pydict().values(), strict=True
    ):
        assert start_time <= timestamp <= datetime.now(UTC)
        assert day == timestamp.date()


def test_out_of_order_end_marker_does_not_complete_run(
    spark, response_inbox, progress, output
):
    status_table = ParquetTable(spark, output)
    job = monitors.track_runs(response_inbox.read_stream(), status_table, str(progress))
    first_page, second_page, end_marker = make_run_responses("[1]", "[22]", "{}")
    for batch, expected in [
        ([end_marker, first_page], ("waiting", 1, 3)),
        ([second_page, first_page], ("complete", 2, 7)),
    ]:
        response_inbox.append(responses(spark, batch))
        drain_with_crash(job, progress)
        assert to_multiset(
            status_table.read(), "status", "pages_ready", "bytes_ready"
        ) == {expected: 1}


def test_attempt_log_is_compacted_without_data_loss(
    spark, response_inbox, progress, output
):
    status_table = ParquetTable(spark, output)
    job = monitors.track_runs(
        response_inbox.read_stream(), status_table, str(progress), compact_every=2
    )
    first_page, second_page, end_marker = make_run_responses("[1]", "[22]", "{}")
    for batch in ([end_marker, first_page], [second_page, first_page]):
        response_inbox.append(responses(spark, batch))
        drain_with_crash(job, progress)
    attempts_df = ParquetTable(spark, f"{progress}/attempts").read()
    assert (attempts_df.count(), len(attempts_df.inputFiles())) == (3, 1)
    assert to_multiset(status_table.read(), "status", "pages_ready", "bytes_ready") == {
        ("complete", 2, 7): 1
    }


@pytest.mark.parametrize(("lateness", "timeouts"), [(None, 1), ("1 hour", 0)])
def test_fetch_health_deduplicates_and_drops_late_rows_only_with_watermark(
    spark, response_inbox, progress, output, lateness, timeouts
):
    health_table = ParquetTable(spark, output)
    job = monitors.track_fetch_health(
        response_inbox.read_stream(), health_table, str(progress), lateness
    )
    throttled, timed_out = make_run_responses([429, None])
    for batch in (
        [throttled, *make_run_responses("{}", run_id="b", start=600)],
        [throttled, timed_out],
    ):
        response_inbox.append(responses(spark, batch))
        run_available_now(job)
    windows_df = (
        health_table.read()
        .orderBy("window_start")
        .select("attempts", "throttled", "timeouts")
    )
    assert windows_df.collect() == [(1 + timeouts, 1, timeouts), (1, 0, 0)]


def test_backfill_updates_aggregates_but_not_latest_values(
    spark, game_inbox, progress, output
):
    table = KeyedTable(spark, output, ["appid"])
    job = catalog.track_games(game_inbox.read_stream(), table, str(progress))
    for row in ({"dt": NEXT_DAY, "ccu": 5}, {"dt": DAY, "ccu": 9, "game_title": "old"}):
        game_inbox.append(games(spark, row))
        drain_with_crash(job, progress)
    assert table.read().collect() == [
        (1, DAY, NEXT_DAY, 2, None, None, None, 5, 9, DAY)
    ]


def test_replayed_batch_does_not_duplicate_price_events(
    spark, game_inbox, progress, output
):
    events_table = StreamingSinkTable(spark, output)
    job = catalog.track_price_changes(
        game_inbox.read_stream(), events_table, str(progress)
    )
    prices = {
        DAY: "5",
        NEXT_DAY: "9",
        THIRD_DAY: "n/a",
        "2026-03-04": "07",
        "2026-03-05": "4",
    }
    for day, price in prices.items():
        game_inbox.append(games(spark, {"dt": day, "price": price}))
        drain_with_crash(job, progress)
    assert to_multiset(
        events_table.read(), "previous_dt", "old_price", "new_price", "new_low"
    ) == {
        (DAY, 5, 9, False): 1,
        (NEXT_DAY, 9, 7, False): 1,
        ("2026-03-04", 7, 4, True): 1,
    }
