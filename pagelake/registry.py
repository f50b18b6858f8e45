"""Registry of the named queries that run against an export."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagelake.analytics import queries as analytics
from pagelake.audits import queries as audits
from pagelake.ml import queries as ml
from pagelake.plans import drills
from pagelake.plans import queries as plans
from pagelake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public query functions by name; each takes a session and an export directory."""
    return {
        name: function
        for module in (plans, drills, streaming, audits, analytics, ml)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
