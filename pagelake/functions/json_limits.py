"""Workarounds for valid JSON that exceeds the limits of Spark's parser.

The limits on number length, string length and nesting are configurable. Two others are not: the
parser rejects field names over 50,000 characters, and cannot return a value nested 1,000 levels
deep as text. The rare input it rejects is rewritten to avoid both limits and retried once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)
)
STRING = r'"(?:[^"\\]++|\\.)*+"'

# A code point may count twice towards the parser's limit.
_MAX_NAME_CODE_POINTS = 25_000
_MAX_NESTING_DEPTH = 900
_FIELD_DEPTH = 2

_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_WITHIN_NAME_LIMIT_PATTERN = (
    rf'[^"]++|{STRING}(?!\s*+:)|"{_JSON_CHAR_PATTERN}{{0,{_MAX_NAME_CODE_POINTS}}}+"'
)
_LONG_NAME_PATTERN = rf'\G((?:{_WITHIN_NAME_LIMIT_PATTERN})*+"{_JSON_CHAR_PATTERN}{{{_MAX_NAME_CODE_POINTS}}}+){_JSON_CHAR_PATTERN}++"'


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def truncate_field_names(text: Column) -> Column:
    """Truncate field names to 25,000 characters without changing whether the JSON is valid."""
    may_exceed_limit = F.octet_length(text) > _MAX_NAME_CODE_POINTS
    return F.when(
        may_exceed_limit, F.regexp_replace(text, _LONG_NAME_PATTERN, '$1"')
    ).otherwise(text)


def stringify_deep_fields(page: Column) -> Column:
    """Encode field values that exceed the nesting limit as strings. The page must be valid JSON."""

    def scan_token(state: Column, token: Column) -> Column:
        index, depth = state["index"], state["depth"]
        depth_delta = (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        ends_deep_value = state["is_deep"] & (depth + depth_delta == _FIELD_DEPTH)
        span = F.struct(state["first"].alias("first"), index.alias("last"))
        return F.struct(
            (index + 1).alias("index"),
            (depth + depth_delta).alias("depth"),
            F.when(depth > _FIELD_DEPTH, state["first"])
            .otherwise(index)
            .alias("first"),
            ((depth > _MAX_NESTING_DEPTH) | state["is_deep"] & ~ends_deep_value).alias(
                "is_deep"
            ),
            F.when(ends_deep_value, F.array_append(state["spans"], span))
            .otherwise(state["spans"])
            .alias("spans"),
        )

    def rewrite_page(tokens: Column) -> Column:
        def stringify_span(span: Column) -> Column:
            span_tokens = F.slice(
                tokens, span["first"], span["last"] - span["first"] + 1
            )
            return F.btrim(
                F.to_json(F.array(F.array_join(span_tokens, ""))), F.lit("[]")
            )

        def replace_spans(spans: Column) -> Column:
            def render_token(token: Column, offset: Column) -> Column:
                index = offset + 1
                span = F.get(
                    F.filter(spans, lambda s: index.between(s["first"], s["last"])), 0
                )
                return F.when(span.isNull(), token).when(
                    span["first"] == index, stringify_span(span)
                )

            return F.array_join(F.transform(tokens, render_token), "")

        initial_state = F.from_json(
            F.lit(
                '{"index": 1, "depth": 0, "first": 1, "is_deep": false, "spans": []}'
            ),
            "index INT, depth INT, first INT, is_deep BOOLEAN, "
            "spans ARRAY<STRUCT<first: INT, last: INT>>",
        )
        return F.aggregate(
            tokens,
            initial_state,
            scan_token,
            lambda state: replace_spans(state["spans"]),
        )

    return evaluate_once(
        F.regexp_extract_all(page, F.lit(rf'{STRING}|[^"\[\]{{}}]++|.'), 0),
        rewrite_page,
    )
