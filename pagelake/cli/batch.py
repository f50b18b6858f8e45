"""CLI commands for the daily batch load."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from pagelake.analytics.marts import Marts
from pagelake.audits.pages import quarantine_pages
from pagelake.cli.options import (
    CommandResult,
    add_buckets_option,
    add_days_option,
    add_lake_command,
    add_lineage_options,
    open_lake,
    toml_file,
)
from pagelake.operators.changes import ORDER_BY_ID, ORDER_BY_TIME
from pagelake.operators.pagination import (
    DEFAULT_RATE_LIMIT,
    RateLimit,
    find_incomplete_fetches,
)
from pagelake.plans.bronze import ingest
from pagelake.plans.daily import LoadReport, catch_up, run_daily_load
from pagelake.plans.fetch import fetch
from pagelake.plans.land import LandingReport, land
from pagelake.plans.migrate import migrate
from pagelake.plans.repair import repair
from pagelake.plans.replicate import replicate, parse_run_parameters
from pagelake.plans.silver import stage
from pagelake.schemas import GAMES_DATASET, DatasetSpec
from pagelake.sources.feed import read_feeds
from pagelake.sources.parquet import ParquetTable

_COMMIT_ORDERS = {"time": ORDER_BY_TIME, "id": ORDER_BY_ID}


def add_commands(subparsers: Any) -> None:
    """Register a subcommand for each pipeline stage, plus the multi-stage commands."""
    parser = add_lake_command(subparsers, "fetch", _fetch, "responses")
    parser.add_argument(
        "--feeds", required=True, help="CSV with the columns `source` and `url`"
    )
    parser.add_argument("--day", required=True)
    parser.add_argument(
        "--run-id", required=True, help="give it again to resume a fetch"
    )
    parser.add_argument(
        "--pause", type=int, default=DEFAULT_RATE_LIMIT.between_pages, help="in seconds"
    )

    add_days_option(add_lake_command(subparsers, "land", _land, "responses", "landing"))

    parser = add_lake_command(subparsers, "ingest", _ingest, "landing", "bronze")
    add_days_option(parser)
    add_lineage_options(parser)

    parser = add_lake_command(subparsers, "stage", _stage, "bronze", "silver")
    add_days_option(parser)
    parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed page"
    )
    parser.add_argument(
        "--dataset", type=toml_file, help="TOML that describes other records"
    )

    add_days_option(add_lake_command(subparsers, "quarantine", _quarantine, "bronze"))

    parser = add_lake_command(
        subparsers, "replicate", _replicate, "source", "target", "checkpoints"
    )
    parser.add_argument(
        "--from-snapshot", help="start after this commit; blank means not given"
    )
    parser.add_argument("--full-load", nargs="?", const="true", metavar="true|false")
    parser.add_argument(
        "--order", choices=_COMMIT_ORDERS, default="time", help="of commits"
    )

    add_lake_command(subparsers, "repair", _repair, "source", "target")
    parser = add_lake_command(
        subparsers, "refresh-marts", _refresh_marts, "silver", "checkpoints"
    )
    add_buckets_option(parser)

    load_locations = ("landing", "bronze", "silver", "target", "checkpoints")
    parser = add_lake_command(subparsers, "migrate", _migrate, *load_locations[1:])
    parser.add_argument(
        "--add", required=True, metavar="FIELDS", help="such as 'genre STRING'"
    )
    parser.add_argument(
        "--dataset", type=toml_file, help="TOML that describes other records"
    )

    for parser in (
        add_lake_command(subparsers, "daily", _daily, "responses", *load_locations),
        add_lake_command(subparsers, "catch-up", _catch_up, *load_locations),
    ):
        add_days_option(parser)
        add_lineage_options(parser)


def _fetch(spark: SparkSession, options: Namespace) -> CommandResult:
    """Fetch paginated HTTP feeds and log every response."""
    feeds = read_feeds(spark, options.feeds)
    responses = open_lake(spark, options).responses
    rate_limit = RateLimit(between_pages=options.pause)
    outcomes = fetch(
        feeds, responses, options.day, run_id=options.run_id, pace=rate_limit
    )
    return CommandResult(
        {"runs": outcomes}, any(outcome != "complete" for outcome in outcomes)
    )


def _land(spark: SparkSession, options: Namespace) -> CommandResult:
    """Write pages from the response log to the landing folder as raw files."""
    lake = open_lake(spark, options)
    report = land(lake.responses.read(options.days), lake.landing, lake.runs)
    return CommandResult(
        _summarize_landing(report), not find_incomplete_fetches(report.runs).isEmpty()
    )


def _ingest(spark: SparkSession, options: Namespace) -> CommandResult:
    """Load landed files into the bronze table, overwriting the affected partitions."""
    lake = open_lake(spark, options)
    report = ingest(
        lake.landing, lake.bronze, options.days, run_id=options.run_id, at=options.at
    )
    return CommandResult(
        asdict(report), bool(report.refused) or 0 in report.rows.values()
    )


def _stage(spark: SparkSession, options: Namespace) -> CommandResult:
    """Parse bronze pages into one typed row per key and day, overwriting those days in silver."""
    lake = open_lake(spark, options)
    dataset = _dataset(options)
    row_counts = stage(
        lake.bronze, lake.silver, options.days, dataset=dataset, strict=options.strict
    )
    return CommandResult({"rows": row_counts}, 0 in row_counts.values())


def _migrate(spark: SparkSession, options: Namespace) -> CommandResult:
    """Add record fields to silver and the target, and backfill the days available in bronze."""
    lake = open_lake(spark, options)
    fields = StructType.fromDDL(options.add)
    tables = lake.bronze, lake.silver, lake.serving, lake.checkpoints
    return CommandResult(asdict(migrate(*tables, fields, _dataset(options))))


def _quarantine(spark: SparkSession, options: Namespace) -> CommandResult:
    """Quarantine the bronze pages that staging skips, recording a reason for each."""
    lake = open_lake(spark, options)
    quarantine = ParquetTable(spark, f"{lake.root}/page_quarantine")
    page_count = quarantine_pages(lake.bronze.read(options.days), quarantine).rows
    return CommandResult(
        {"pages": page_count, "table": quarantine.path}, page_count > 0
    )


def _replicate(spark: SparkSession, options: Namespace) -> CommandResult:
    """Reload the partitions that changed since the target's checkpoint."""
    lake = open_lake(spark, options)
    order = _COMMIT_ORDERS[options.order]
    parameters = parse_run_parameters(options.from_snapshot, options.full_load)
    report = replicate(
        lake.silver, lake.serving, lake.checkpoints, order=order, **parameters
    )
    return CommandResult(asdict(report))


def _repair(spark: SparkSession, options: Namespace) -> CommandResult:
    """Sync the target with the source by content, dropping partitions missing from the source."""
    lake = open_lake(spark, options)
    return CommandResult(
        [partition._asdict() for partition in repair(lake.silver, lake.serving)]
    )


def _refresh_marts(spark: SparkSession, options: Namespace) -> CommandResult:
    """Refresh the fact, sketch, current-state and version history tables from silver."""
    lake = open_lake(spark, options)
    marts = Marts(spark, f"{lake.root}/marts", options.buckets)
    return CommandResult(asdict(marts.refresh(lake.silver, lake.checkpoints)))


def _daily(spark: SparkSession, options: Namespace) -> CommandResult:
    """Land, ingest, stage and replicate, holding back incomplete fetches."""
    lake = open_lake(spark, options)
    responses = lake.responses.read(options.days)
    return _build_load_result(
        run_daily_load(responses, lake, run_id=options.run_id, at=options.at)
    )


def _catch_up(spark: SparkSession, options: Namespace) -> CommandResult:
    """Ingest, stage and replicate landed files to resume an interrupted load."""
    lake = open_lake(spark, options)
    return _build_load_result(
        catch_up(lake, options.days, run_id=options.run_id, at=options.at)
    )


def _dataset(options: Namespace) -> DatasetSpec:
    if not options.dataset:
        return GAMES_DATASET
    return DatasetSpec(
        **options.dataset | {"record": StructType.fromDDL(options.dataset["record"])}
    )


def _summarize_landing(report: LandingReport) -> dict[str, Any]:
    return {"files": report.files, "runs": report.outcomes}


def _build_load_result(report: LoadReport) -> CommandResult:
    summary = {
        "landing": report.landing and _summarize_landing(report.landing),
        "held_back": report.held_back,
        "bronze": asdict(report.bronze),
        "silver": {"rows": report.silver},
        "serving": asdict(report.serving),
    }
    has_empty_partition = 0 in report.silver.values()
    return CommandResult(
        summary, bool(report.held_back or report.bronze.refused or has_empty_partition)
    )
