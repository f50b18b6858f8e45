"""Load paginated JSON snapshots into day-partitioned tables and keep serving tables in sync.

Each job prints its report as a single line of JSON and logs to stderr. Exit codes: 0 on success,
1 on failure, 2 on a usage error, and 3 if the job finished but skipped some data.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pagelake import __version__
from pagelake.cli import batch, reports, streams
from pagelake.plans.replicate import RowCountMismatchError, NoCommitsError
from pagelake.session import build_session

log = logging.getLogger(__name__)

FAILED, NEEDS_ATTENTION = 1, 3

_USER_FACING_ERRORS = (
    NoCommitsError,
    RowCountMismatchError,
    FileNotFoundError,
    ValueError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and return the exit code."""
    options = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pagelake").setLevel(logging.INFO)
    spark_conf = options.settings | dict(options.conf)
    with build_session(f"pagelake-{options.command}", spark_conf) as spark:
        return run_command(spark, options)


def parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments, exiting on a usage error."""
    parser = argparse.ArgumentParser(prog="pagelake", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    parser.set_defaults(settings={})
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (batch, streams, reports):
        module.add_commands(subparsers)
    return parser.parse_args(argv)


def run_command(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a parsed command, print its report and return the exit code."""
    try:
        result = options.job(spark, options)
    except _USER_FACING_ERRORS as error:
        log.error("%s", error)
        return FAILED
    if result.report is not None:
        print(json.dumps(result.report))
    return NEEDS_ATTENTION if result.needs_attention else 0
