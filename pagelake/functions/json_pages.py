"""Strict parsing of JSON pages.

On its own, `from_json` stops after the first value and ignores some syntax errors, so it accepts
invalid JSON. These functions wrap the payload in an envelope with the payload's hash as a
sentinel. The parser finds the sentinel in the expected position only if the payload is exactly
one value, so a single pass both validates and parses it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    MapType,
    NumericType,
    StructType,
)

from pagelake.functions.json_limits import (
    UNLIMITED_PARSER_OPTIONS,
    STRING,
    evaluate_once,
    stringify_deep_fields,
    truncate_field_names,
)
from pagelake.schemas import TEXT, columns

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_PARSER_OPTIONS,
}
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"

# The parser would round numbers that are read as text, so they are quoted first. A random marker
# that no payload can predict distinguishes them from actual strings.
_NUMBER_MARKER = f"#{secrets.token_hex(8)}"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|{STRING})*+)({_NUMBER_PATTERN})(?={_WHITESPACE_PATTERN}[,\]}}])'
)

# Once escaped backslashes and quotes become Unicode escapes, every quote delimits a string. Adding
# a space after each quote then prefixes every string with a space and has no other effect.
_STRING_TAG = " "
_TAG_REPLACEMENTS = {"\\\\": r"\u005c", '\\"': r"\u0022", '"': f'"{_STRING_TAG}'}

# JSON values treated as empty: {}, [], null, false, "" and zero.
_EMPTY_VALUE_PATTERN = rf'\{{{_WHITESPACE_PATTERN}\}}|\[{_WHITESPACE_PATTERN}\]|null|false|""|-?0(\.0+)?([eE][+-]?[0-9]+)?'


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value, ignoring surrounding whitespace."""

    def can_parse(body: Column) -> Column:
        # Only a single value is valid as both an object member and an array element. The parser
        # skips both copies.
        sentinel = F.xxhash64(text).cast("string")
        envelope = _concat_literals(
            '{"member":', body, ',"element":[', body, '],"seal":"', sentinel, '"}'
        )
        return F.from_json(envelope, columns(seal=TEXT), _STRICT_JSON_OPTIONS)[
            "seal"
        ].eqNullSafe(sentinel)

    return text.isNotNull() & (can_parse(text) | can_parse(truncate_field_names(text)))


def is_empty_json(text: Column) -> Column:
    """Return whether the text is an empty JSON value: {}, [], null, false, "" or zero."""
    return text.rlike(
        rf"^{_WHITESPACE_PATTERN}({_EMPTY_VALUE_PATTERN}){_WHITESPACE_PATTERN}\z"
    )


def parse_page_records(payload: Column, schema: StructType) -> Column:
    """Parse a page into a map from key to raw record, preserving order and duplicate keys.

    Returns null unless the payload is one JSON object whose values are all objects or null. All
    fields are read as strings, which accept any value, so a type mismatch does not invalidate the
    page. Use `cast_record` to apply the schema's types.
    """
    quoted_payload = F.regexp_replace(
        payload, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )
    raw_schema = columns(**dict.fromkeys(schema.names, TEXT))
    return evaluate_once(
        quoted_payload if raw_schema else payload,
        lambda text: _parse_page(text, raw_schema),
    )


def cast_record(raw_record: Column, schema: StructType) -> Column:
    """Cast a record from `parse_page_records` to `schema`; a null record yields all-null fields.

    A numeric field is null unless its last occurrence is an unquoted number that fits the type. A
    string field returns non-string values as JSON text, with numbers exactly as they were written.
    """

    def cast_field(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, NumericType):
            literal = F.substr(value, F.lit(len(_NUMBER_MARKER) + 1))
            return F.when(value.startswith(_NUMBER_MARKER), literal.try_cast(data_type))
        unmarked = F.regexp_replace(
            value, f'^{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1"
        )
        text = F.when(value.contains(_NUMBER_MARKER), unmarked).otherwise(value)
        if isinstance(data_type, AtomicType):
            return text.try_cast(data_type)
        return F.from_json(text, data_type, _STRICT_JSON_OPTIONS)

    return F.struct(
        *[
            cast_field(raw_record[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
    )


def page_fault(payload: Column) -> Column:
    """Return the failure reason for a payload that is known to yield no records."""
    return (
        F.when(~is_json(payload), "invalid_json")
        .when(~payload.rlike(rf"^{_WHITESPACE_PATTERN}\{{"), "not_object")
        .when(is_empty_json(payload), "empty_object")
        .otherwise("bad_entry")
    )


def parse_tagged_records(payload: Column) -> Column:
    """Parse a page's records into maps of all their fields, for `field_name` and `json_type`.

    Reading values as text drops the quotes that distinguish `"7"` from `7`, so every string,
    including field names, is first prefixed with a tag.
    """
    for search, replacement in _TAG_REPLACEMENTS.items():
        payload = F.replace(payload, F.lit(search), F.lit(replacement))
    return F.map_values(
        evaluate_once(payload, lambda text: _parse_page(text, MapType(TEXT, TEXT)))
    )


def field_name(tagged_name: Column) -> Column:
    """Strip the tag from a field name returned by `parse_tagged_records`."""
    return F.substr(tagged_name, F.lit(len(_STRING_TAG) + 1))


def json_type(tagged_value: Column) -> Column:
    """Infer the JSON type of a `parse_tagged_records` value; numbers are `integer` or `decimal`."""
    return (
        F.when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith(_STRING_TAG), "string")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.isin("true", "false"), "boolean")
        .when(F.btrim(tagged_value, F.lit("-0123456789")) == "", "integer")
        .otherwise("decimal")
    )


def _parse_page(payload: Column, value_type: DataType) -> Column:
    """Parse a page; if valid JSON is rejected, rewrite it to fit the parser's limits and retry."""
    sanitized = truncate_field_names(stringify_deep_fields(payload))
    fallback = F.when(
        is_json(payload),
        evaluate_once(sanitized, lambda text: _parse_with_envelope(text, value_type)),
    )
    return F.coalesce(_parse_with_envelope(payload, value_type), fallback)


def _parse_with_envelope(payload: Column, value_type: DataType) -> Column:
    sentinel = F.xxhash64(payload).cast("string")
    envelope = _concat_literals(
        '{"pages":[{"', sentinel, '":null},', payload, ',{"', sentinel, '":null}]}'
    )
    schema = columns(pages=ArrayType(MapType(TEXT, value_type)), damage=TEXT)
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"}

    def unwrap_page(parsed: Column) -> Column:
        first, page, last = (F.get(parsed["pages"], index) for index in range(3))
        has_sentinels = F.map_contains_key(first, sentinel) & F.map_contains_key(
            last, sentinel
        )
        return F.when(has_sentinels & parsed["damage"].isNull(), page)

    return evaluate_once(F.from_json(envelope, schema, options), unwrap_page)


def _concat_literals(*parts: Column | str) -> Column:
    return F.concat(*map(F.lit, parts))
