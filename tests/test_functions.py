"""Tests for the company, date, file name, number and digest column expressions."""

import re
from datetime import date
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from pagelake.functions import landing_names
from pagelake.functions.companies import company_match_key, split_companies
from pagelake.functions.days import calendar_date, utc_date
from pagelake.functions.digests import row_digest
from pagelake.functions.numbers import owner_band_bounds, percentage, whole_number
from pagelake.schemas import TEXT, columns
from tests.support import evaluate, make_df


@pytest.mark.parametrize(
    ("names", "companies"),
    [
        (None, []),
        (" \u3000", []),
        ("north,,south,", ["north", "south"]),
        ("north, north", ["north", "north"]),
        (
            "north, east, llc, west, co., ltd.",
            ["north", "east, llc", "west, co., ltd."],
        ),
        ("west co.,ltd.", ["west co., ltd."]),
        ("north,   inc, south", ["north, inc", "south"]),
        ("north, l.l.c., south, corp", ["north, l.l.c.", "south, corp"]),
        ("north, co.", ["north, co."]),
        ("north, co", ["north", "co"]),
        ("north, incline games", ["north", "incline games"]),
        ("north, inc. (asia)", ["north", "inc. (asia)"]),
        ("North, LLC", ["North", "LLC"]),
        ("north, llc, inc.", ["north, llc, inc."]),
        ("north, inc., llc", ["north", "inc., llc"]),
        ("north, corp., ltd.", ["north", "corp., ltd."]),
        ("north, llc, llc", ["north, llc, llc"]),
        ("north,, llc", ["north", ", llc"]),
        ("north , llc", ["north , llc"]),
        ("north,\u00a0llc\n", ["north, llc"]),
        ("\x1cnorth,\u2003south\x85", ["north", "south"]),
        ("north\uff0csouth\u200b", ["north\uff0csouth\u200b"]),
        ("north\x00south\x00", ["north, south,"]),
    ],
)
def test_split_companies_keeps_legal_suffixes_attached(spark, names, companies):
    assert evaluate(spark, split_companies, [names]) == [companies]


def test_split_companies_handles_very_long_list(spark):
    companies = [f"studio {number}, llc" for number in range(20_000)]
    assert evaluate(spark, split_companies, [" , ".join(companies)]) == [companies]


def test_split_companies_accepts_custom_suffixes(spark):
    actual = evaluate(
        spark, lambda col: split_companies(col, ["gmbh"]), ["a, gmbh, b, llc"]
    )
    assert actual == [["a, gmbh", "b", "llc"]]


def test_match_key_normalizes_case_and_whitespace_and_strips_trailing_suffixes(spark):
    keys = {
        "North  Star, Co., Ltd.": "north star",
        "north star L.L.C.": "north star",
        "co op, inc": "co op",
        "Inc., llc": "inc.",
        "nörth zinc": "nörth zinc",
    }
    assert evaluate(spark, company_match_key, list(keys)) == list(keys.values())


def test_calendar_date_accepts_only_valid_yyyy_mm_dd_dates(spark):
    def expected_date(text):
        try:
            return date.fromisoformat(
                re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)[0]
            )
        except (TypeError, ValueError):
            return None

    valid_date = "2024-02-29"
    edits = ["", *"019-+ T\n٣", "  ", "1T"]
    texts = [
        None,
        "",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "    -12-01",
    ]
    for start, width, edit in product(range(11), range(3), edits):
        texts.append(valid_date[:start] + edit + valid_date[start + width :])
    assert evaluate(spark, calendar_date, texts) == [
        expected_date(text) for text in texts
    ]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        "2026-03-01T00:00:00Z",
        "2026-02-28T23:59:59.999Z",
        "1969-12-31T23:59:59.5Z",
    ]
    dates = evaluate(spark, lambda col: utc_date(col.cast("timestamp")), timestamps)
    assert dates == [date.fromisoformat(timestamp[:10]) for timestamp in timestamps]


@given(st.lists(st.integers(0, 2**31 - 1), min_size=30))
def test_page_name_components_round_trip(spark, pages):
    def round_trip(number):
        name = landing_names.format_page_name(
            F.lit("feed"), F.lit("page=1.json"), number.cast("int")
        )
        parsers = (
            landing_names.source_of,
            landing_names.day_of,
            landing_names.page_number,
        )
        return F.struct(*[parse(name) for parse in parsers])

    expected = [("feed", "page=1.json", page) for page in pages]
    assert evaluate(spark, round_trip, list(map(str, pages))) == expected


def test_page_number_is_parsed_from_file_name_only(spark):
    pages = {
        "a/page=0042.json": 42,
        "a/old-page=7.json.bak": 7,
        "a/page=1.json-page=2.json": 1,
        "a/page=2147483648.json": None,
        "a/PAGE=1.json": None,
        "a/page=٣.json": None,
        "page=1.json/notes": None,
    }
    assert evaluate(spark, landing_names.page_number, list(pages)) == list(
        pages.values()
    )


def test_required_page_number_error_includes_file_name(spark):
    with pytest.raises(SparkRuntimeException, match=r"No page number .* notes\.txt"):
        evaluate(spark, landing_names.required_page_number, ["notes.txt"])


def test_number_parsers_return_null_for_non_digit_or_out_of_range_input(spark):
    texts = [
        "007",
        "100",
        "101",
        "9" * 18,
        "9" * 19,
        "-1",
        " 1",
        "1\n",
        "1.0",
        "٣",
        "",
        None,
    ]
    assert evaluate(spark, whole_number, texts) == [
        7,
        100,
        101,
        int("9" * 18),
        *[None] * 8,
    ]
    assert evaluate(spark, percentage, texts) == [7, 100, *[None] * 10]


def test_owner_band_bounds_are_both_null_for_invalid_band(spark):
    bands = ["0 .. 20,000", f"1 .. {'9' * 19}", "1..2", "1 .. "]
    bounds = evaluate(spark, lambda col: F.array(*owner_band_bounds(col)), bands)
    assert bounds == [[0, 20_000], *[[None, None]] * 3]


def test_row_digest_distinguishes_values_swapped_between_columns(spark):
    pairs = [("x", None), (None, "x"), ("x", ""), ("", "x"), (None, None), ("", "")]
    df = make_df(spark, columns(a=TEXT, b=TEXT), [{"a": a, "b": b} for a, b in pairs])
    assert df.select(*row_digest(["a", "b"])).distinct().count() == len(pairs)
