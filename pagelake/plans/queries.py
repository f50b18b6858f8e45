"""Run each batch job against an export in a sandbox and return its output.

Every function takes a Spark session and the export directory.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagelake import filesystem
from pagelake.operators import backlog, changes, pagination
from pagelake.operators.partitions import repartition_for_write
from pagelake.operators.records import parse_pages
from pagelake.plans.bronze import ingest
from pagelake.plans.daily import catch_up, run_daily_load
from pagelake.plans.land import land
from pagelake.plans.migrate import migrate
from pagelake.plans.repair import repair
from pagelake.plans.replicate import (
    copy_partitions,
    replicate,
    get_rows_to_reload,
    parse_run_parameters,
)
from pagelake.plans.sandbox import (
    SOURCE_TABLES,
    TARGET_TABLES,
    missing_commits_reported,
    create_sandbox,
    try_replication,
)
from pagelake.plans.silver import stage
from pagelake.schemas import GAMES_DATASET, LONG, TEXT, columns
from pagelake.session import (
    create_literal_df,
    materialize,
    is_local_mode,
    new_scratch_path,
)
from pagelake.sources.catalog import NamedParquetTable
from pagelake.sources.export import ExportedTable, read_export, read_history
from pagelake.sources.parquet import ParquetTable

# A fixed run ID and timestamp make sandbox runs reproducible.
RUN_ID = "manual-1"
RUN_TIME = datetime(2026, 3, 20, 6, tzinfo=UTC)
REPLAY_FROM = datetime(2026, 3, 2, tzinfo=UTC)

# Spark config key for the database URL used by sandbox runs.
TRIAL_DATABASE_URL = "spark.pagelake.trialDatabaseUrl"

_ROWS_WRITTEN_SCHEMA = columns(dt=TEXT, rows_written=LONG)


def fetch_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, landed page count and retry count of each fetch run."""
    responses_df = read_export(spark, data_dir, "api_responses")
    return pagination.summarize_run_outcomes(pagination.classify_attempts(responses_df))


def fetch_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next request and its earliest send time for each interrupted fetch run."""
    responses_df = read_export(spark, data_dir, "api_responses")
    return pagination.plan_next_requests(pagination.classify_attempts(responses_df))


def accepted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages each run would land, with the attempt that fetched them."""
    attempts_df = materialize(
        pagination.classify_attempts(read_export(spark, data_dir, "api_responses"))
    )
    return pagination.get_accepted_attempts(
        attempts_df, pagination.find_run_stop_points(attempts_df)
    )


def land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all fetch runs to an empty landing zone and read the files back."""
    lake = create_sandbox(spark, data_dir)
    land(read_export(spark, data_dir, "api_responses"), lake.landing, lake.runs)
    return lake.landing.files().select("object_name", "payload")


def land_pages_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all runs to a populated landing zone and label each file new, replaced or kept."""
    lake = create_sandbox(spark, data_dir, "landing_files")
    report = land(
        read_export(spark, data_dir, "api_responses"), lake.landing, lake.runs
    )

    landed_df = report.names.withColumn("landed", F.lit(True))
    existing_df = read_export(spark, data_dir, "landing_files").select(
        "object_name", F.lit(True).alias("existed")
    )
    origin = (
        F.when(F.col("landed").isNull(), "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("new")
    )
    return (
        lake.landing.files()
        .join(landed_df.join(existing_df, "object_name", "left"), "object_name", "left")
        .select("object_name", "payload", origin.alias("origin"))
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every landed day into a new bronze table."""
    lake = create_sandbox(spark, data_dir, "landing_files")
    ingest(lake.landing, lake.bronze, run_id=RUN_ID, at=RUN_TIME)
    return lake.bronze.read()


def bronze_rerun_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every landed day into the existing bronze table, overwriting only those partitions."""
    lake = create_sandbox(spark, data_dir, "landing_files", "bronze_pages")
    ingest(lake.landing, lake.bronze, run_id=RUN_ID, at=RUN_TIME)
    return lake.bronze.read()


def parse_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bronze pages into typed records, without deduplicating or lowercasing."""
    pages_df = read_export(spark, data_dir, "bronze_pages", spread=True)
    return parse_pages(
        pages_df,
        GAMES_DATASET.record,
        keep=["dt", "source_file", "ingestion_timestamp"],
    )


def silver_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all bronze partitions into a new silver table with one clean row per game and day."""
    silver = create_sandbox(spark, data_dir).silver
    stage(ExportedTable(spark, data_dir, "bronze_pages", spread=True), silver)
    return silver.read()


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the existing silver table from all bronze partitions, preserving its other ones."""
    silver = create_sandbox(spark, data_dir, "silver_games").silver
    stage(ExportedTable(spark, data_dir, "bronze_pages", spread=True), silver)
    return silver.read()


def schema_migration(
    spark: SparkSession, data_dir: str, fields: str = "genre STRING"
) -> DataFrame:
    """Add record fields to a catalog silver table and the serving table, and return the latter."""
    lake = create_sandbox(spark, data_dir)
    silver = NamedParquetTable(
        spark, f"silver_games_{uuid.uuid4().hex}", lake.silver.path
    )
    silver.overwrite(
        repartition_for_write(read_export(spark, data_dir, "silver_games"))
    )
    lake.serving.create(silver.schema)
    replicate(silver, lake.serving, lake.checkpoints)

    bronze = ExportedTable(spark, data_dir, "bronze_pages", spread=True)
    migrate(bronze, silver, lake.serving, lake.checkpoints, StructType.fromDDL(fields))
    return lake.serving.read()


def pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the next replication run would write to the serving table (dry run)."""
    source = ExportedTable(spark, data_dir, "silver_games")
    checkpoints_df = read_export(spark, data_dir, "replication_state")
    checkpoint = changes.current_checkpoints(
        checkpoints_df.where(F.col("table_name") == source.name)
    ).first()
    with missing_commits_reported():
        return get_rows_to_reload(
            source, checkpoint.last_snapshot_id if checkpoint else None
        )
    return source.read([])


def replicate_incremental(
    spark: SparkSession, data_dir: str, from_snapshot: str = "", full_load: str = ""
) -> DataFrame:
    """Reload the partitions written since the checkpoint and return the serving table."""
    lake = create_sandbox(spark, data_dir, *SOURCE_TABLES, *TARGET_TABLES)
    parameters = parse_run_parameters(from_snapshot, full_load)
    try_replication(lake.silver, lake.serving, lake.checkpoints, **parameters)
    return lake.serving.read()


def replicate_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload every source partition and return the serving table."""
    return replicate_incremental(spark, data_dir, full_load="TRUE")


def replicate_from_snapshot(
    spark: SparkSession, data_dir: str, replay_from: datetime = REPLAY_FROM
) -> DataFrame:
    """Replay commits from `replay_from` on to repair recent days, and return the serving table."""
    prior_commits_df = read_export(spark, data_dir, "table_commits").where(
        (F.col("table_name") == "silver_games")
        & (F.col("committed_at") < F.lit(replay_from))
    )
    start_commit = changes.get_latest_commit(prior_commits_df).first()
    return replicate_incremental(
        spark, data_dir, str(start_commit.snapshot_id) if start_commit else ""
    )


def replicate_two_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate to the serving table and a new mirror, each from its own checkpoint."""
    source = ExportedTable(spark, data_dir, "silver_games")
    lake = create_sandbox(spark, data_dir, *TARGET_TABLES)
    mirror = ParquetTable(spark, f"{lake.root}/mirror", name="mirror")
    mirror.create(source.read().schema)

    def replicate_and_summarize(label: str, target: ParquetTable) -> DataFrame:
        rows_written = try_replication(source, target, lake.checkpoints)
        return (
            target.read()
            .groupBy("dt")
            .agg(F.count("*").alias("row_count"), F.sum("ccu").alias("ccu_sum"))
            .join(
                create_literal_df(spark, rows_written.items(), _ROWS_WRITTEN_SCHEMA),
                "dt",
                "left",
            )
            .select(
                F.lit(label).alias("target"),
                "dt",
                "row_count",
                "rows_written",
                "ccu_sum",
            )
        )

    return (
        replicate_and_summarize("main", lake.serving)
        .union(replicate_and_summarize("mirror", mirror))
        .fillna(0)
    )


def replicate_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the bronze table with the same job; the second run is a no-op."""
    lake = create_sandbox(spark, data_dir)
    lake.bronze.overwrite(
        repartition_for_write(read_export(spark, data_dir, "bronze_pages"))
    )
    replica = ParquetTable(spark, f"{lake.root}/bronze_copy")
    replica.create(lake.bronze.schema)

    replicate(lake.bronze, replica, lake.checkpoints)
    replicate(lake.bronze, replica, lake.checkpoints)
    return replica.read()


def serving_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the serving table by checksum and report the action taken for each partition."""
    serving = create_sandbox(spark, data_dir, "serving_games").serving
    repairs = repair(ExportedTable(spark, data_dir, "silver_games"), serving)
    schema = columns(dt=TEXT, action=TEXT, rows_before=LONG, rows_after=LONG)
    return create_literal_df(spark, repairs, schema)


def advance_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a checkpoint for each table with pending partitions and summarize the log."""
    checkpoint_log = create_sandbox(spark, data_dir, "replication_state").checkpoints
    plan_df = backlog.replication_plan(
        read_history(spark, data_dir), checkpoint_log.read()
    )
    new_checkpoints_df = materialize(backlog.build_checkpoint_rows(plan_df, RUN_TIME))
    checkpoint_log.append(new_checkpoints_df)

    log_counts_df = (
        checkpoint_log.read().groupBy("table_name").agg(F.count("*").alias("log_rows"))
    )
    return (
        changes.current_checkpoints(checkpoint_log.read())
        .join(log_counts_df, "table_name")
        .join(
            new_checkpoints_df.select("table_name", F.lit(True).alias("advanced")),
            "table_name",
            "left",
        )
        .select(
            "table_name",
            "last_snapshot_id",
            "last_replicated_at",
            "log_rows",
            "advanced",
        )
        .fillna(False)
    )


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the API responses in an empty lake and return the serving table."""
    lake = create_sandbox(spark, data_dir)
    lake.serving.create(GAMES_DATASET.staged)
    run_daily_load(
        read_export(spark, data_dir, "api_responses"), lake, run_id=RUN_ID, at=RUN_TIME
    )
    return lake.serving.read()


def daily_run_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a pipeline with a backlog at every stage and return the serving table."""
    lake = create_sandbox(
        spark, data_dir, "landing_files", "bronze_pages", *SOURCE_TABLES, *TARGET_TABLES
    )
    catch_up(lake, run_id=RUN_ID, at=RUN_TIME)
    return lake.serving.read()
