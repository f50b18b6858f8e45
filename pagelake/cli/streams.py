"""The `stream` commands. Their tables and checkpoints are stored in the lake's `live` directory."""

from __future__ import annotations

import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pagelake import filesystem
from pagelake.cli.options import (
    CommandResult,
    add_buckets_option,
    add_lake_command,
    open_lake,
)
from pagelake.sources.lake import Lake
from pagelake.sources.landing import READ_SETTINGS
from pagelake.sources.merging import KeyedTable
from pagelake.sources.parquet import ParquetTable, StreamingSinkTable
from pagelake.streaming import catalog, load, monitors
from pagelake.streaming.runner import run_available_now, follow

# State grows with the catalogue, so store it in RocksDB on executor disks instead of on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These jobs use the same batch IDs, so one would overwrite the other's bronze pages.
_CONFLICTING_JOBS = {"load": "ingest", "ingest": "load"}

# Takes the lake, the CLI options and the job's streaming checkpoint location.
_StreamBuilder = Callable[[Lake, Namespace, str], DataStreamWriter]


def add_commands(subparsers: Any) -> None:
    """Register the `stream` command, with one subcommand per streaming job."""
    stream_parser = subparsers.add_parser(
        "stream", help="Run a streaming job.", description=__doc__
    )
    jobs = stream_parser.add_subparsers(required=True, metavar="JOB")

    for parser in (
        _add_job(jobs, "load", _load, "landing", "target", "checkpoints"),
        _add_job(jobs, "ingest", _ingest, "landing"),
    ):
        parser.add_argument("--run-id", required=True, help="recorded in every row")
        parser.add_argument(
            "--max-files", type=int, help="per batch; the rest wait for the next"
        )
    _add_job(jobs, "stage", _stage)
    parser = _add_job(jobs, "replicate", _replicate, "target")
    parser.add_argument(
        "--follow", choices=("live", "batch"), default="live", help="silver table"
    )
    _add_job(jobs, "fetch-status", _fetch_status, "responses")
    for parser in (
        _add_job(jobs, "fetch-health", _fetch_health, "responses"),
        _add_job(jobs, "replication-delay", _replication_delay, "checkpoints"),
    ):
        parser.add_argument(
            "--lateness", help="forget state after this long, such as '3 days'"
        )
    for parser in (
        _add_job(jobs, "current-catalog", _current_catalog),
        _add_job(jobs, "price-changes", _price_changes),
    ):
        parser.add_argument(
            "--rows", required=True, help="an append-only table of silver rows"
        )
        add_buckets_option(parser)


def _add_job(
    jobs: Any, name: str, build_stream: _StreamBuilder, *locations: str
) -> ArgumentParser:
    @wraps(build_stream)
    def run(spark: SparkSession, options: Namespace) -> CommandResult:
        lake = open_lake(spark, options)
        conflicting_job = _CONFLICTING_JOBS.get(name)
        if conflicting_job and filesystem.exists(
            spark, _get_live_path(lake, f"progress/{conflicting_job}")
        ):
            raise ValueError(
                f"`stream {conflicting_job}` already feeds the live tables of {lake.root}"
            )
        writer = build_stream(lake, options, _get_live_path(lake, f"progress/{name}"))
        if options.every:
            follow(writer, options.every)
        else:
            run_available_now(writer)
        return CommandResult()

    parser = add_lake_command(jobs, name, run, *locations)
    parser.add_argument(
        "--every", help="run on, such as every '1 minute'; default: catch up once"
    )
    parser.set_defaults(
        settings=_ROCKSDB_STATE_CONFIG
        | (READ_SETTINGS if "landing" in locations else {})
    )
    return parser


def _load(lake: Lake, options: Namespace, progress: str) -> DataStreamWriter:
    """Ingest, stage and replicate each page file as it lands, in place of those three jobs."""
    files_df = lake.landing.day_file_stream(options.max_files)
    tables = (
        *_open_ingest_tables(lake),
        _open_live_silver(lake),
        lake.serving,
        lake.checkpoints,
    )
    return load.load_files_to_serving(
        files_df, *tables, progress, run_id=options.run_id
    )


def _ingest(lake: Lake, options: Namespace, progress: str) -> DataStreamWriter:
    """Append each page file to live/bronze_pages as it lands."""
    files_df = lake.landing.day_file_stream(options.max_files)
    return load.ingest_files(
        files_df, *_open_ingest_tables(lake), progress, options.run_id
    )


def _stage(lake: Lake, _options: Namespace, progress: str) -> DataStreamWriter:
    """Upsert records from live/bronze_pages into live/silver_games."""
    bronze_table, _ = _open_ingest_tables(lake)
    return load.stage_pages(
        bronze_table.read_stream(), _open_live_silver(lake), progress
    )


def _replicate(lake: Lake, options: Namespace, progress: str) -> DataStreamWriter:
    """Reload a day in the target whenever it is committed to the live or batch silver table."""
    source = _open_live_silver(lake) if options.follow == "live" else lake.silver
    # Like the replication checkpoint, the streaming checkpoint is per source-target pair.
    pair_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{source.name} {lake.serving.name}").hex
    commits_df = source.log.commit_stream()
    return load.replicate_commits(
        commits_df, source, lake.serving, f"{progress}-{pair_id}"
    )


def _fetch_status(lake: Lake, _options: Namespace, progress: str) -> DataStreamWriter:
    """Track the status of every fetch run in live/fetch_status."""
    status_table = ParquetTable(lake.spark, _get_live_path(lake, "fetch_status"))
    return monitors.track_runs(lake.responses.read_stream(), status_table, progress)


def _fetch_health(lake: Lake, options: Namespace, progress: str) -> DataStreamWriter:
    """Count timeouts, throttling and errors per ten-minute window in live/fetch_health."""
    health_table = ParquetTable(lake.spark, _get_live_path(lake, "fetch_health"))
    responses_df = lake.responses.read_stream()
    return monitors.track_fetch_health(
        responses_df, health_table, progress, options.lateness
    )


def _replication_delay(
    lake: Lake, options: Namespace, progress: str
) -> DataStreamWriter:
    """Record the replication lag of each silver commit in live/replication_delay."""
    commits_df = lake.silver.log.commit_stream()
    checkpoints_df = lake.checkpoints.read_stream()
    delay_table = StreamingSinkTable(
        lake.spark, _get_live_path(lake, "replication_delay"), "month"
    )
    return monitors.track_replication_delay(
        commits_df, checkpoints_df, delay_table, progress, options.lateness
    )


def _current_catalog(lake: Lake, options: Namespace, progress: str) -> DataStreamWriter:
    """Keep each game's latest state and player record in live/current_catalog."""
    silver_df = ParquetTable(lake.spark, options.rows).read_stream()
    catalog_table = KeyedTable(
        lake.spark, _get_live_path(lake, "current_catalog"), ["appid"], options.buckets
    )
    return catalog.track_games(silver_df, catalog_table, progress)


def _price_changes(lake: Lake, options: Namespace, progress: str) -> DataStreamWriter:
    """Append an event to live/price_changes whenever a game's price changes."""
    silver_df = ParquetTable(lake.spark, options.rows).read_stream()
    events_table = StreamingSinkTable(lake.spark, _get_live_path(lake, "price_changes"))
    return catalog.track_price_changes(
        silver_df, events_table, progress, options.buckets
    )


def _open_ingest_tables(lake: Lake) -> tuple[StreamingSinkTable, ...]:
    table_names = "bronze_pages", "file_quarantine"
    return tuple(
        StreamingSinkTable(lake.spark, _get_live_path(lake, name))
        for name in table_names
    )


def _open_live_silver(lake: Lake) -> load.StreamingSilverTable:
    return load.StreamingSilverTable(lake.spark, _get_live_path(lake, "silver_games"))


def _get_live_path(lake: Lake, name: str) -> str:
    return f"{lake.root}/live/{name}"
