"""Tests that page parsing is as strict as Python's JSON parser.

The pages are synthetic, and most are deliberately corrupted.
"""

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from pagelake.audits.pages import find_unusable_pages
from pagelake.functions import json_pages
from pagelake.operators.records import parse_pages
from pagelake.plans.daily import run_daily_load
from pagelake.schemas import GAMES_DATASET, INT, LONG, TEXT, columns
from tests.builders import bronze_pages, responses, make_run_responses
from tests.exports import END_MARKERS, INVALID_JSON, NON_PAGE_JSON
from tests.support import to_multiset, evaluate

RECORD_SCHEMA = columns(id=LONG, n=INT)
DEEPLY_NESTED_JSON = '[{"k]":' * 3000 + "1.50" + "}]" * 3000
# Valid fields that exceed the default limits of Spark's JSON parser.
OVERSIZED_FIELDS = [
    f'"ccu":{"1" * 1001},"other":0.{"1" * 5000}',
    f'"ccu":{DEEPLY_NESTED_JSON},"name":{DEEPLY_NESTED_JSON},"owners":[1],"other":{DEEPLY_NESTED_JSON}',
    f'"{"n" * 60_000}":1,"name":{{"{"😀" * 30_000}":"{"v" * 60_000}"}}',
]


class JsonObjectPairs(list):
    """Key-value pairs of a JSON object, preserving order and duplicate keys."""


def try_parse_json(text):
    """Return the parsed JSON value, or the `ValueError` class if the text is invalid."""
    try:
        return json.loads(text, object_pairs_hook=JsonObjectPairs, parse_constant=int)
    except ValueError:
        return ValueError


def expected_records(text):
    page = try_parse_json(text)
    if type(page) is not JsonObjectPairs or any(
        type(r) not in (JsonObjectPairs, type(None)) for _, r in page
    ):
        return None

    def get_int(record, name, bits):
        value = dict(record or ()).get(name)
        return value if type(value) is int and -(2**bits) <= value < 2**bits else None

    return [
        (key, (get_int(record, "id", 63), get_int(record, "n", 31)))
        for key, record in page
    ]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(5)
    valid_pages = [
        '{"1":{"id":1,"n":2,"s":"x"},"2":null,"1":{"id":-3,"more":[1,{"n":4}]}}',
        '{"a":{"n":"7","id":9223372036854775807,"n":2147483648},"b":{"n":[5],"id":1.0}}',
        ' {"\\u00e9":{"id":{"id":1},"n":true,"s":"\\"}"},"":{"n":-2147483648,"id":1e2}}\r\n',
        '{"1":{"n":{"a":1,"a":2},"id":4},"2":{"n":4,"n":"4","id":9223372036854775808}}',
    ]
    fragments = [
        *'{}[]",:\\ 0-.e\n\x00',
        "null",
        '""',
        "{}",
        "}}",
        "],[",
        "},{",
        '"n":',
        "'",
        "",
    ]

    def mutate(text):
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(fragments)
                + text[start + rng.choice([0, 1, 1, 4]) :]
            )
        return text

    fuzzed_pages = [mutate(rng.choice(valid_pages)) for _ in range(4000)]
    return [
        *valid_pages,
        *filter(None, END_MARKERS),
        "",
        *INVALID_JSON,
        *NON_PAGE_JSON,
        *fuzzed_pages,
    ]


def test_is_json_matches_python_parser(spark, texts):
    is_valid = dict(zip(texts, evaluate(spark, json_pages.is_json, texts), strict=True))
    assert [
        text
        for text in texts
        if is_valid[text] != (try_parse_json(text) is not ValueError)
    ] == []
    assert 200 < sum(is_valid.values()) < len(is_valid) - 200


def test_parsed_records_match_python_parser(spark, texts):
    def parse_entries(payload):
        page = json_pages.parse_page_records(payload, RECORD_SCHEMA)
        typed = F.transform_values(
            page, lambda _, raw: json_pages.cast_record(raw, RECORD_SCHEMA)
        )
        return F.map_entries(typed)

    pairs = zip(texts, evaluate(spark, parse_entries, texts), strict=True)
    assert [
        (text, records) for text, records in pairs if records != expected_records(text)
    ] == []


def test_invalid_field_value_does_not_affect_other_fields(spark):
    schema = columns(id=LONG, n=INT, x=DoubleType())
    values = ['{"a":{"b":1,"b":2},"id":9}', '[{"id":9}]', '"\\ud800"', "true"]
    pages = [
        f'{{"1":{{"n":4,"n":{value},"x":{value},"id":1}},"2":{{}}}}' for value in values
    ]

    def parse_first_record(payload):
        return json_pages.cast_record(
            json_pages.parse_page_records(payload, schema)["1"], schema
        )

    assert evaluate(spark, parse_first_record, pages) == [(1, None, None)] * len(values)


def test_string_fields_keep_non_string_values_as_json_text(spark):
    schema = columns(s=TEXT)
    numbers = ["12", "19.90", "1e400", "-0", "12345678901234567890.5", "9" * 5000]
    values = [
        '" A\\n"',
        '"1,2]"',
        "true",
        '{"k": [1.10, "x"]}',
        "null",
        DEEPLY_NESTED_JSON,
        *numbers,
    ]

    def parse_string_field(payload):
        return json_pages.cast_record(
            json_pages.parse_page_records(payload, schema)["1"], schema
        )["s"]

    actual = evaluate(
        spark, parse_string_field, [f'{{"1":{{"s":{value}}}}}' for value in values]
    )
    assert actual == [
        " A\n",
        "1,2]",
        "true",
        '{"k":[1.10,"x"]}',
        None,
        DEEPLY_NESTED_JSON,
        *numbers,
    ]


def test_other_field_types_are_parsed_or_null_on_type_mismatch(spark):
    schema = StructType.fromDDL("x DOUBLE, b BOOLEAN, d DATE, a ARRAY<INT>")
    pages = [
        '{"1":{"x":1e2,"b":true,"d":"2026-03-01","a":[1,2]}}',
        '{"1":{"x":"1","b":{},"a":7}}',
    ]

    def parse_first_record(payload):
        return json_pages.cast_record(
            json_pages.parse_page_records(payload, schema)["1"], schema
        )

    expected = [(100.0, True, date(2026, 3, 1), [1, 2]), (None,) * 4]
    assert evaluate(spark, parse_first_record, pages) == expected


@pytest.mark.parametrize("field", OVERSIZED_FIELDS, ids=range(len(OVERSIZED_FIELDS)))
def test_page_with_oversized_field_is_landed_and_staged(spark, lake, field):
    payload = f'{{"1":{{{field},"appid":1}},"2":{{"appid":2,"ccu":5}}}}'
    run_daily_load(
        responses(spark, make_run_responses(payload, "{}")), lake, run_id="r"
    )
    assert to_multiset(lake.serving.read(), "appid", "ccu") == {(1, None): 1, (2, 5): 1}


def test_every_page_is_either_staged_or_quarantined(spark, texts):
    valid = [f'{{"1":{{{field}}}}}' for field in OVERSIZED_FIELDS]
    malformed = [*[text[:-1] for text in valid], f'{{"{"n" * 60_000}\\q":{{}}}}']
    payloads = [*valid, *malformed, *texts]
    bronze_df = bronze_pages(
        spark, *[{"payload": text, "page": n} for n, text in enumerate(payloads)]
    )
    staged = {
        number
        for (number,) in to_multiset(
            parse_pages(bronze_df, GAMES_DATASET.record, ["page"]), "page"
        )
    }
    reasons = dict(list(to_multiset(find_unusable_pages(bronze_df), "page", "reason")))
    assert sorted([*staged, *reasons]) == list(range(len(payloads)))
    expected = [None] * len(valid) + ["invalid_json"] * len(malformed)
    assert list(map(reasons.get, range(len(expected)))) == expected


def test_is_empty_json_matches_python_falsy_values(spark):
    texts = [
        *filter(None, END_MARKERS),
        "0.1",
        '" "',
        "[0]",
        '{"":null}',
        "true",
        '"0"',
    ]
    expected = [not json.loads(text) for text in texts]
    assert evaluate(spark, json_pages.is_empty_json, texts) == expected


def test_page_fault_returns_reason_for_unusable_page(spark):
    reasons = {
        "": "invalid_json",
        "{} {}": "invalid_json",
        " [{}]": "not_object",
        "null": "not_object",
        "{\n}": "empty_object",
        '{"1":{},"2":3}': "bad_entry",
    }
    assert evaluate(spark, json_pages.page_fault, list(reasons)) == list(
        reasons.values()
    )
