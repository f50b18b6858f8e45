"""Shared CLI options and helpers that resolve them to tables and folders."""

from __future__ import annotations

import argparse
import inspect
import tomllib
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from pagelake.sources.catalog import CatalogTable
from pagelake.sources.checkpoint_log import CheckpointLog
from pagelake.sources.database import DatabaseTable
from pagelake.sources.lake import Lake
from pagelake.sources.landing import LandingFolder
from pagelake.sources.merging import DEFAULT_BUCKETS
from pagelake.sources.parquet import ParquetTable, TrackedParquetTable
from pagelake.sources.table import TrackedTable, WritableTable

_TRACKED_TABLE_HELP = "a Parquet folder or catalog:NAME"
_LOCATION_HELP = {
    "responses": "the Parquet folder of the response log",
    "landing": "the landing folder",
    "bronze": f"the bronze table: {_TRACKED_TABLE_HELP}",
    "silver": f"the silver table: {_TRACKED_TABLE_HELP}",
    "source": f"the table to copy, if not silver: {_TRACKED_TABLE_HELP}",
    "target": "the serving table: a Parquet folder, catalog:NAME or database:NAME",
    "checkpoints": "the folder of the checkpoint log",
}


class CommandResult(NamedTuple):
    """A command's report and whether it needs operator attention."""

    report: Any = None
    needs_attention: bool = False


Job = Callable[[SparkSession, argparse.Namespace], CommandResult]


def add_command(
    subparsers: Any, name: str, job: Job, **parser_kwargs: Any
) -> argparse.ArgumentParser:
    """Register a subcommand, using the job's docstring as its help text."""
    summary = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=summary, description=summary, **parser_kwargs
    )
    parser.set_defaults(job=job)
    add_key_value_option(parser, "--conf", "a Spark setting")
    return parser


def add_lake_command(
    subparsers: Any, name: str, job: Job, *locations: str
) -> argparse.ArgumentParser:
    """Register a subcommand with `--lake` and an override option for each given location."""
    parser = add_command(subparsers, name, job)
    parser.set_defaults(**dict.fromkeys(_LOCATION_HELP), partition_column="dt")
    parser.add_argument(
        "--lake", required=True, help="the root of all places not given below"
    )
    for location in locations:
        parser.add_argument(
            f"--{location}", metavar="LOCATION", help=_LOCATION_HELP[location]
        )
    if "target" in locations:
        parser.add_argument(
            "--database",
            type=toml_file,
            metavar="FILE",
            help="TOML with the `url`, and any `properties`, of the database that holds the target",
        )
    if "source" in locations:
        parser.add_argument(
            "--partition-column", help="of source and target; default: dt"
        )
    return parser


def add_days_option(parser: argparse.ArgumentParser) -> None:
    """Add a repeatable `--day` option that accepts one or more days."""
    parser.add_argument(
        "--day",
        dest="days",
        nargs="+",
        action="extend",
        metavar="DAY",
        help="default: all days",
    )


def add_lineage_options(parser: argparse.ArgumentParser) -> None:
    """Add options for the run ID and ingestion time recorded in each row."""
    parser.add_argument("--run-id", required=True, help="recorded in every row")
    parser.add_argument(
        "--at", type=_parse_timestamp, help="the ingestion time to record; default: now"
    )


def add_buckets_option(parser: argparse.ArgumentParser) -> None:
    """Add a `--buckets` option that sets the bucket count for a table keyed by game."""
    help_text = f"parts to keep the games in, fixed at the first run; default: {DEFAULT_BUCKETS}"
    parser.add_argument("--buckets", type=int, help=help_text)


def add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    """Add a repeatable `KEY=VALUE` option."""
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def toml_file(path: str) -> dict[str, Any]:
    """Read and parse a local TOML config file."""
    try:
        return tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def open_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    """Open the lake at `--lake`, applying any location overrides from the options."""
    partition_column = options.partition_column
    overrides = {}
    if options.responses:
        overrides["responses"] = ParquetTable(spark, options.responses)
    if options.landing:
        overrides["landing"] = LandingFolder(spark, options.landing)
    if options.bronze:
        overrides["bronze"] = _open_tracked_table(
            spark, options.bronze, partition_column
        )
    if options.silver or options.source:
        overrides["silver"] = _open_tracked_table(
            spark, options.silver or options.source, partition_column
        )
    if options.target:
        overrides["serving"] = _open_target_table(
            spark, options.target, partition_column, options.database
        )
    if options.checkpoints:
        overrides["checkpoints"] = CheckpointLog(spark, options.checkpoints)
    return replace(Lake.under(spark, options.lake), **overrides)


def _open_tracked_table(
    spark: SparkSession, location: str, partition_column: str
) -> TrackedTable:
    scheme, _, name = location.partition(":")
    if scheme == "database":
        raise ValueError(
            f"{location} has no commit history, so it can only be a target"
        )
    if scheme == "catalog":
        return CatalogTable(spark, name, partition_column)
    return TrackedParquetTable(spark, location, partition_column)


def _open_target_table(
    spark: SparkSession,
    location: str,
    partition_column: str,
    db_config: dict[str, Any] | None,
) -> WritableTable:
    scheme, _, name = location.partition(":")
    if scheme == "database":
        if db_config is None:
            raise ValueError(f"{location} needs --database")
        return DatabaseTable(
            spark, table=name, partition_column=partition_column, **db_config
        )
    if scheme == "catalog":
        return CatalogTable(spark, name, partition_column)
    return ParquetTable(spark, location, partition_column)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
