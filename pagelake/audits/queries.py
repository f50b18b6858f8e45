"""Named audit queries. Each takes a Spark session and an export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagelake.audits import commits, fetching, landing, pages, tables
from pagelake.operators import backlog, changes
from pagelake.schemas import GAMES_DATASET
from pagelake.session import new_scratch_path
from pagelake.sources.export import (
    ExportedTable,
    read_export,
    read_history,
    read_landing_listing,
)
from pagelake.sources.parquet import ParquetTable


def fetch_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rate limit and retry policy violations per fetch run."""
    return fetching.audit_rate_limits(read_export(spark, data_dir, "api_responses"))


def request_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests sent too early in each run, using the poller's timing log."""
    return fetching.audit_rate_limits(
        read_export(spark, data_dir, "fetch_requests"), sent_at="sent_at"
    )


def landing_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landing file names and return the expected name for each page."""
    validated = landing.validate_file_names(read_landing_listing(spark, data_dir))
    return validated.select(
        "object_name", "source", "dt", "verdict", "page", "proper_name"
    )


def landing_gaps_and_stale_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate and stale pages in each landing partition."""
    return landing.audit_page_sequences(read_landing_listing(spark, data_dir))


def ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed pages that are missing or outdated in bronze, per source and day."""
    files = read_export(spark, data_dir, "landing_files")
    return landing.ingest_backlog(files, read_export(spark, data_dir, "bronze_pages"))


def rescan_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, changed and deleted files by comparing a landing folder rescan with bronze."""
    files = read_export(spark, data_dir, "landing_rescan")
    return landing.ingest_backlog(files, read_export(spark, data_dir, "bronze_pages"))


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze pages that yield no records and list each with its reason."""
    quarantine = ParquetTable(spark, new_scratch_path(spark, "page-quarantine"))
    pages.quarantine_pages(read_export(spark, data_dir, "bronze_pages"), quarantine)
    return quarantine.read().drop("payload")


def record_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types found in each day's raw records."""
    return pages.detect_schema_drift(read_export(spark, data_dir, "bronze_pages"))


def duplicate_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate game records within each day and report whether they conflict."""
    return pages.find_duplicate_records(
        read_export(spark, data_dir, "bronze_pages", spread=True)
    )


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily page and record counts from bronze to silver."""
    return pages.reconcile_staging(
        read_export(spark, data_dir, "bronze_pages", spread=True)
    )


def staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows that staging the bronze partitions would add, remove or change."""
    bronze = ExportedTable(spark, data_dir, "bronze_pages", spread=True)
    return tables.staging_preview(
        bronze, ExportedTable(spark, data_dir, "silver_games")
    )


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day in the bronze, silver and serving tables."""
    layer_tables = {
        "bronze": "bronze_pages",
        "silver": "silver_games",
        "serving": "serving_games",
    }
    return tables.count_rows_by_day(
        {
            layer: read_export(spark, data_dir, table)
            for layer, table in layer_tables.items()
        }
    )


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each silver record column by day to help detect bad loads."""
    silver = read_export(spark, data_dir, "silver_games", spread=True)
    return tables.profile_columns(silver, GAMES_DATASET.record_columns)


def serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, extra, changed and duplicate rows per day in the serving table."""
    silver = read_export(spark, data_dir, "silver_games")
    return tables.serving_drift(
        silver, read_export(spark, data_dir, "serving_games"), GAMES_DATASET.keys
    )


def current_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current checkpoint for each replicated table."""
    return changes.current_checkpoints(_read_checkpoint_log(spark, data_dir))


def checkpoint_setbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report checkpoint resets and regressions for each table."""
    table_commits = read_export(spark, data_dir, "table_commits")
    return commits.detect_checkpoint_regressions(
        table_commits, _read_checkpoint_log(spark, data_dir)
    )


def latest_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's latest commit, which the next replication run will checkpoint."""
    return commits.latest_commits(read_export(spark, data_dir, "table_commits"))


def changed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List partitions with files added since each table's checkpoint, by commit time and by ID."""
    history = read_history(spark, data_dir)
    return backlog.changed_partitions(history, _read_checkpoint_log(spark, data_dir))


def replication_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each table's next replication is a full load, incremental load or no-op."""
    return backlog.replication_plan(
        read_history(spark, data_dir), _read_checkpoint_log(spark, data_dir)
    )


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each serving table's replication lag in commits, files, bytes and time."""
    return backlog.replication_lag(
        read_history(spark, data_dir), _read_checkpoint_log(spark, data_dir)
    )


def partition_write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's write count, its current size and whether it was removed."""
    return commits.partition_write_history(read_history(spark, data_dir))


def commit_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace commit ancestry to find rolled-back commits and checkpoints that reference them."""
    table_commits = read_export(spark, data_dir, "table_commits")
    return commits.trace_commit_ancestry(
        table_commits, _read_checkpoint_log(spark, data_dir)
    )


def _read_checkpoint_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "replication_state")
