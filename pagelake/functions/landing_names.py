"""Build and parse landing paths: `SOURCE/raw/request=REQUEST/dt=DAY/page=NNNN.json`."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The landing layout: the request that lists the whole catalogue, the page path template, and
# the pattern that extracts the page number from a file name.
FULL_LISTING_REQUEST = "all"
_PAGE_NAME_TEMPLATE = "%s/raw/request=%s/dt=%s/page=%04d.json"
_PAGE_NUMBER_PATTERN = r"page=([0-9]+)\.json"


def format_page_name(
    source: Column, day: Column, page: Column, request: str = FULL_LISTING_REQUEST
) -> Column:
    """Build a page's landing path, zero-padding the page number to at least four digits."""
    return F.format_string(_PAGE_NAME_TEMPLATE, source, F.lit(request), day, page)


def source_of(name: Column, request: str = FULL_LISTING_REQUEST) -> Column:
    """Return the source from a path, or null if the path does not match the landing layout."""
    return _extract_path_component(name, request, 1)


def day_of(name: Column, request: str = FULL_LISTING_REQUEST) -> Column:
    """Return the `dt` partition value, or null if the path does not match the landing layout."""
    return _extract_path_component(name, request, 2)


def is_hidden(name: Column) -> Column:
    """Return whether the file is a marker or temporary file, such as `_SUCCESS`."""
    return F.left(_extract_file_name(name), F.lit(1)).isin("_", ".")


def page_number(name: Column) -> Column:
    """Return the page number from a file name, or null if it is missing or overflows 32 bits."""
    return F.regexp_extract(_extract_file_name(name), _PAGE_NUMBER_PATTERN, 1).try_cast(
        "int"
    )


def required_page_number(name: Column) -> Column:
    """Like `page_number`, but fail the query if the file name has no valid page number."""
    error_message = F.format_string("No page number in the file name %s", name)
    return F.coalesce(page_number(name), F.raise_error(error_message))


def _extract_file_name(name: Column) -> Column:
    return F.substring_index(name, "/", -1)


def _extract_path_component(name: Column, request: str, group: int) -> Column:
    path_pattern = rf"^([^/]+)/raw/request={re.escape(request)}/dt=([^/]+)/[^/]+\z"
    return F.when(name.rlike(path_pattern), F.regexp_extract(name, path_pattern, group))
