"""Column expressions for logical dates and timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def calendar_date(day: Column) -> Column:
    """Parse a logical date string, returning null unless it is a valid `yyyy-MM-dd` date."""
    # The cast alone would also accept `2026-3-7`, `2026-03-7T` and the year 0000. This check runs
    # on every row of most reports, and is several times faster than a regular expression.
    has_valid_format = (
        (F.octet_length(day) == 10)
        & (F.substring(day, 5, 1) == "-")
        & (F.substring(day, 8, 1) == "-")
        & F.substring(day, 10, 1).between("0", "9")
        & (day >= "0001")
    )
    return F.when(has_valid_format, day.try_cast("date"))


def run_timestamp(as_of: datetime | None = None) -> Column:
    """Return the query or micro-batch timestamp, or `as_of` if given for a reproducible run."""
    return F.current_timestamp() if as_of is None else F.lit(as_of)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from `start` to `end`, assuming `end >= start`."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(1_000_000)
    )
