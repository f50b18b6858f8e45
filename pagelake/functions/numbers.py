"""Parse numeric catalogue fields that are stored as strings or contain sentinel values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = "[0-9]{1,18}"
_BAND_SEPARATOR = r" \.\. "


def whole_number(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a long; return null for anything else."""
    return F.when(text.rlike(rf"^{_NUMBER_PATTERN}\z"), text.try_cast("long"))


def percentage(text: Column) -> Column:
    """Parse a `whole_number` of at most 100; return null for anything else."""
    number = whole_number(text)
    return F.when(number <= 100, number).cast("int")


def valid_count(count: Column) -> Column:
    """Return the count, or null if the feed sent a negative sentinel value."""
    return F.when(count >= 0, count)


def owner_band(owners: Column) -> Column:
    """The text of an owner band such as `20,000 .. 50,000`, or null if it is not one."""
    return F.when(owners.rlike(rf"^[0-9,]+{_BAND_SEPARATOR}[0-9,]+\z"), owners)


def owner_band_bounds(owners: Column) -> tuple[Column, Column]:
    """Parse the lower and upper bounds of an owner band; both are null if either is invalid."""
    without_commas = F.replace(owners, F.lit(","))
    band = F.when(
        without_commas.rlike(
            rf"^{_NUMBER_PATTERN}{_BAND_SEPARATOR}{_NUMBER_PATTERN}\z"
        ),
        without_commas,
    )
    lower = F.substring_index(band, " ", 1)
    upper = F.substring_index(band, " ", -1)
    return lower.try_cast("long"), upper.try_cast("long")
