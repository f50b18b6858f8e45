"""Parse and normalize company names in comma-separated lists."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from names: Unicode whitespace and the separator controls U+001C to U+001F.
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]*+"

# Lowercase legal suffixes that belong to the name before the comma, in order of precedence.
LEGAL_SUFFIXES = (
    rf"co\.{_WHITESPACE_PATTERN},{_WHITESPACE_PATTERN}ltd\.?",
    r"llc\.?",
    r"inc\.?",
    r"ltd\.?",
    r"l\.l\.c\.?",
    r"co\.",
    r"corp\.?",
)

# The same suffixes as single words without their dots.
_SUFFIX_WORDS = ("llc", "inc", "ltd", "co", "corp")

# Masks commas inside a name while the list is split on the remaining commas.
_COMMA_PLACEHOLDER = "\x00"


def split_companies(names: Column, suffixes: Sequence[str] = LEGAL_SUFFIXES) -> Column:
    """Split a list into trimmed company names, preserving order and duplicates.

    Null or blank input returns an empty array. A comma is part of a name if only a suffix follows
    it before the next separator. Suffixes are matched in order of precedence, so `a, llc, inc.` is
    one name, while `a, inc., llc` splits into `a` and `inc., llc`.
    """

    def mask_suffix_commas(text: Column, suffix: str) -> Column:
        return F.regexp_replace(
            text,
            rf",{_WHITESPACE_PATTERN}(?=(?:{suffix}){_WHITESPACE_PATTERN}(?![^,]))",
            _COMMA_PLACEHOLDER,
        )

    def unmask_and_trim(part: Column) -> Column:
        return F.btrim(
            F.replace(part, F.lit(_COMMA_PLACEHOLDER), F.lit(", ")),
            F.lit(_WHITESPACE_CHARS),
        )

    # Precedence only matters for consecutive suffixes; other lists need at most one pass.
    any_suffix = "|".join(suffixes)
    consecutive_suffixes = (
        rf",{_WHITESPACE_PATTERN}(?:{any_suffix}){_WHITESPACE_PATTERN}" * 2
    )
    masked = (
        F.when(~names.contains(","), names)
        .when(
            names.rlike(consecutive_suffixes),
            reduce(mask_suffix_commas, suffixes, names),
        )
        .otherwise(mask_suffix_commas(names, any_suffix))
    )
    return F.array_remove(
        F.transform(F.split(F.coalesce(masked, F.lit("")), ","), unmask_and_trim), ""
    )


def distinct_companies(*columns: str) -> Column:
    """Return the distinct companies across the given comma-separated list columns."""
    return F.array_distinct(
        F.concat(*[split_companies(F.col(column)) for column in columns])
    )


def company_match_key(name: Column) -> Column:
    """Build a match key by normalizing case and whitespace and removing trailing legal suffixes."""
    normalized = F.trim(F.regexp_replace(F.lower(name), r"[,\p{IsWhite_Space}]+", " "))
    suffix_pattern = "|".join(r"\.*".join(word) for word in _SUFFIX_WORDS)
    return F.regexp_replace(
        normalized, rf"(?: \.*(?:{suffix_pattern})\.*(?![^ ]))++\z", ""
    )
