"""Run each streaming job on a replayed export and return its output table.

Every query takes a session and the export directory. The job is stopped after each delivery and
restarted for the next, so it must recover from its checkpoint alone.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pagelake.operators.partitions import list_partitions
from pagelake.plans.queries import RUN_TIME
from pagelake.plans.sandbox import create_sandbox
from pagelake.schemas import BRONZE_SCHEMA
from pagelake.session import overridden, new_scratch_path
from pagelake.sources.export import ExportedTable, read_export
from pagelake.sources.merging import KeyedTable
from pagelake.sources.parquet import ParquetTable, StreamingSinkTable
from pagelake.streaming import catalog, load, monitors
from pagelake.streaming.replay import (
    NUM_DELIVERIES,
    TableReplay,
    assign_delivery_round_robin,
    assign_delivery_by_range,
    assign_delivery_by_hash,
)
from pagelake.streaming.runner import run_available_now

RUN_ID = "stream-1"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landing file exactly once, quarantining files without a page number."""
    landing = create_sandbox(spark, data_dir).landing
    bronze = StreamingSinkTable(spark, new_scratch_path(spark, "bronze"))
    quarantine = StreamingSinkTable(spark, new_scratch_path(spark, "file-quarantine"))
    checkpoint_location = _new_checkpoint_location(spark)
    files = read_export(spark, data_dir, "landing_files")
    for delivery_id in range(NUM_DELIVERIES):
        landing.write(
            files.where(assign_delivery_by_hash("object_name") == delivery_id)
        )
        with landing.tuned_for_pages(), _override_state_partitions(spark):
            run_available_now(
                load.ingest_files(
                    landing.day_file_stream(),
                    bronze,
                    quarantine,
                    checkpoint_location,
                    RUN_ID,
                )
            )
    return bronze.read().select(*BRONZE_SCHEMA.names)


def stream_silver_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert records from out-of-order bronze pages into a silver table."""
    pages = TableReplay(
        read_export(spark, data_dir, "bronze_pages", spread=True),
        assign_delivery_by_hash("source_file", "ingestion_timestamp"),
    )
    silver = load.StreamingSilverTable(spark, new_scratch_path(spark, "silver"))
    _run_replays(
        spark,
        load.stage_pages(pages.stream, silver, _new_checkpoint_location(spark)),
        pages,
    )
    return silver.read()


def stream_landing_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load page files from the landing folder into the serving table, including late arrivals."""
    lake = create_sandbox(spark, data_dir)
    checkpoint_location = _new_checkpoint_location(spark)
    tables = (
        StreamingSinkTable(spark, new_scratch_path(spark, "bronze")),
        StreamingSinkTable(spark, new_scratch_path(spark, "file-quarantine")),
        load.StreamingSilverTable(spark, new_scratch_path(spark, "silver")),
        lake.serving,
        lake.checkpoints,
    )
    files = read_export(spark, data_dir, "landing_files")
    for delivery_id in range(NUM_DELIVERIES):
        # Later deliveries get older modification times to simulate a backfill from an archive.
        modified_at = datetime.now(UTC) - delivery_id * timedelta(days=31)
        lake.landing.write(
            files.where(assign_delivery_by_hash("object_name") == delivery_id),
            modified_at,
        )
        with lake.landing.tuned_for_pages(), _override_state_partitions(spark):
            file_stream = lake.landing.day_file_stream()
            run_available_now(
                load.load_files_to_serving(
                    file_stream,
                    *tables,
                    checkpoint_location,
                    run_id=RUN_ID,
                    at=RUN_TIME,
                )
            )
    return lake.serving.read()


def stream_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the serving partitions affected by each incoming commit."""
    commits = TableReplay(
        read_export(spark, data_dir, "table_commits"),
        assign_delivery_by_hash("snapshot_id"),
    )
    source = ExportedTable(spark, data_dir, "silver_games")
    serving = create_sandbox(spark, data_dir, "serving_games").serving
    _run_replays(
        spark,
        load.replicate_commits(
            commits.stream, source, serving, _new_checkpoint_location(spark)
        ),
        commits,
    )
    return serving.read()


def stream_fetch_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track fetch run status so that a partition is ingested only after its run completes."""
    responses = TableReplay(
        read_export(spark, data_dir, "api_responses"), assign_delivery_round_robin()
    )
    status_table = ParquetTable(spark, new_scratch_path(spark, "run-status"))
    _run_replays(
        spark,
        monitors.track_runs(
            responses.stream, status_table, _new_checkpoint_location(spark)
        ),
        responses,
    )
    return status_table.read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timeouts, throttling and errors of page requests in ten-minute windows."""
    responses = TableReplay(
        read_export(spark, data_dir, "api_responses"), assign_delivery_round_robin()
    )
    health_table = ParquetTable(spark, new_scratch_path(spark, "fetch-health"))
    _run_replays(
        spark,
        monitors.track_fetch_health(
            responses.stream, health_table, _new_checkpoint_location(spark)
        ),
        responses,
    )
    return health_table.read().drop(health_table.partition_column)


def stream_replication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join commits with replication checkpoints to measure replication lag to the serving table."""
    commits = TableReplay(
        read_export(spark, data_dir, "table_commits"),
        assign_delivery_by_hash("snapshot_id"),
    )
    replication_checkpoints = TableReplay(
        read_export(spark, data_dir, "replication_state"),
        assign_delivery_by_hash("last_replicated_at"),
    )
    delays_table = StreamingSinkTable(
        spark, new_scratch_path(spark, "replication-delay"), "month"
    )
    job = monitors.track_replication_delay(
        commits.stream,
        replication_checkpoints.stream,
        delays_table,
        _new_checkpoint_location(spark),
    )
    _run_replays(spark, job, commits, replication_checkpoints)
    return delays_table.read().drop("month", "batch_id")


def stream_current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each game's latest state and peak player count from out-of-order snapshots."""
    silver = read_export(spark, data_dir, "silver_games")
    snapshots = TableReplay(
        silver.select("appid", "dt", *catalog.TRACKED_COLUMNS),
        assign_delivery_by_hash("dt"),
    )
    games_table = KeyedTable(spark, new_scratch_path(spark, "games"), ["appid"])
    _run_replays(
        spark,
        catalog.track_games(
            snapshots.stream, games_table, _new_checkpoint_location(spark)
        ),
        snapshots,
    )
    return games_table.read()


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a game's price changes, marking new lows."""
    silver = read_export(spark, data_dir, "silver_games")
    snapshots = TableReplay(
        silver.select("appid", "dt", "price"),
        assign_delivery_by_range("dt", list_partitions(silver)),
    )
    events_table = StreamingSinkTable(spark, new_scratch_path(spark, "price-changes"))
    _run_replays(
        spark,
        catalog.track_price_changes(
            snapshots.stream, events_table, _new_checkpoint_location(spark)
        ),
        snapshots,
    )
    return events_table.read().drop("batch_id")


def _new_checkpoint_location(spark: SparkSession) -> str:
    return new_scratch_path(spark, "progress")


def _override_state_partitions(spark: SparkSession) -> AbstractContextManager:
    # Spark never coalesces state store partitions, so avoid the default of 200.
    num_partitions = (
        spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    return overridden(spark, {_SHUFFLE_PARTITIONS_KEY: num_partitions})


def _run_replays(
    spark: SparkSession, job: DataStreamWriter, *replays: TableReplay
) -> None:
    with _override_state_partitions(spark):
        for delivery_id in range(NUM_DELIVERIES):
            for replay in replays:
                replay.deliver(delivery_id)
            run_available_now(job)
