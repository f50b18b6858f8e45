"""Run one corpus query and write its result as Parquet: `python -m pagelake.llm QUERY ...`."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter

from pagelake.llm import queries
from pagelake.session import build_session


def main() -> None:
    """Parse the command line and run the selected query in its own Spark session."""
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__
    }
    query_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(query)}"
        for name, query in queries_by_name.items()
    )
    parser = ArgumentParser(
        prog="python -m pagelake.llm",
        epilog=f"queries:\n{query_help}",
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=queries_by_name,
        metavar="QUERY",
        help="one of those listed below",
    )
    parser.add_argument("--data", required=True, help="the corpus's folder")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args()
    with build_session(f"pagelake-{options.query}") as spark:
        queries_by_name[options.query](spark, options.data).write.parquet(
            options.output
        )


if __name__ == "__main__":
    main()
