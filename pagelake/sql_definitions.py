"""Reference implementations of the queries in plain DuckDB SQL.

Each package stores its statements in a `sql` directory, and tests validate the Spark jobs against
them. A statement references export tables by name. It can include another statement as a subquery
with `{{name}}`, or with `{{name table=other}}` to substitute the result of `other` for `table` in
the included statement.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: (\w+)=(\w+))?\}\}")


@cache
def defined_in_sql() -> dict[str, Path]:
    """Return a mapping of statement names to SQL file paths."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load the named SQL statement, expanding its includes recursively."""

    def expand_include(match: re.Match) -> str:
        included_name, table, override_name = match.groups()
        override_cte = (
            f"WITH {table} AS (\n{load_sql_definition(override_name)})\n"
            if table
            else ""
        )
        return f"({override_cte}SELECT * FROM (\n{load_sql_definition(included_name)}))"

    return _INCLUDE_PATTERN.sub(
        expand_include, defined_in_sql()[name].read_text(encoding="utf-8")
    )
