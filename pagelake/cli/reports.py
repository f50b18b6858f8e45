"""The `query` command, which runs audits, analytics, models and dry runs on a lake or export."""

from __future__ import annotations

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter
from typing import Any

from pyspark.sql import SparkSession

from pagelake.cli.options import CommandResult, add_command, add_key_value_option
from pagelake.registry import get_named_queries
from pagelake.session import materialize_to_folder


def add_commands(subparsers: Any) -> None:
    """Register the `query` subcommand, listing each query and its summary in the help text."""
    queries = get_named_queries()
    summaries = {
        name: inspect.getdoc(query).splitlines()[0] for name, query in queries.items()
    }
    query_help = "\n".join(
        f"  {name}\n      {summary}" for name, summary in summaries.items()
    )
    parser = add_command(
        subparsers,
        "query",
        _run_query,
        epilog=f"queries:\n{query_help}",
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those listed below"
    )
    parser.add_argument(
        "--data", required=True, help="the root of a lake, or an export's folder"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; default: show some rows"
    )
    add_key_value_option(
        parser, "--set", "a further text argument of the query, such as folder=PATH"
    )


def _run_query(spark: SparkSession, options: Namespace) -> CommandResult:
    """Run a named query without modifying its input tables."""
    result = get_named_queries()[options.name](spark, options.data, **dict(options.set))
    if options.output is None:
        result.show()
        return CommandResult()
    row_count = materialize_to_folder(result, options.output).count()
    return CommandResult({"rows": row_count, "output": options.output})
