"""Find strings at edit distance 1 without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_one_edit_pairs(rows: DataFrame, column: str) -> DataFrame:
    """Return all row pairs, as structs `a` and `b`, whose distinct strings differ by one code point.

    Two strings are one edit apart if and only if they share the prefix and suffix around a gap of
    one character in one string and at most one in the other. Gap signatures are the join key, so the
    join produces matches rather than candidates. It shuffles hashes instead of strings; the strings
    are joined back and compared at the end to rule out false positives from hash collisions. The
    cost is linear in string length.
    """
    text = F.col(column)

    def build_lookup(side: str) -> DataFrame:
        return rows.select(
            F.xxhash64(text).alias(f"id_{side}"), F.struct("*").alias(side)
        )

    signatures = _compute_edit_signatures(
        rows.select(F.xxhash64(text).alias("id"), text.alias("text"))
    )
    id_pairs = (
        signatures.where(F.col("width") == 1)
        .select("gap", F.col("id").alias("other"))
        .join(signatures.hint("merge"), "gap")
        .where(F.col("id") != F.col("other"))
        .groupBy(
            F.least("id", "other").alias("id_a"),
            F.greatest("id", "other").alias("id_b"),
        )
        .agg(F.min("start").alias("start"))
    )
    text_a = F.col("a")[column]
    text_b = F.col("b")[column]
    suffix_length = F.greatest(F.length(text_a), F.length(text_b)) - F.col("start") - 1
    is_ordered = text_a < text_b
    return (
        id_pairs.join(build_lookup("a"), "id_a")
        .join(build_lookup("b"), "id_b")
        .where(F.abs(F.length(text_a) - F.length(text_b)) <= 1)
        .where(F.left(text_a, "start") == F.left(text_b, "start"))
        .where(F.right(text_a, suffix_length) == F.right(text_b, suffix_length))
        .select(
            F.when(is_ordered, F.col("a")).otherwise(F.col("b")).alias("a"),
            F.when(is_ordered, F.col("b")).otherwise(F.col("a")).alias("b"),
        )
    )


def _compute_edit_signatures(texts: DataFrame) -> DataFrame:
    """Compute `gap`, a hash of the surrounding prefix and suffix, per `start` and `width` (0 or 1).

    The signature XORs per-character hashes, each including the character's offset from the start
    (prefix) or end (suffix) of the string, so a cumulative XOR yields all signatures in one pass.
    """
    start = F.col("start")
    character = F.col("character")
    # An empty sentinel terminates the string so that there is also a gap at its end.
    characters = F.regexp_extract_all("text", F.lit(r"(?s).|\z"), 0)

    def hash_character(offset: Column) -> Column:
        return F.when(character != "", F.xxhash64(offset, character)).otherwise(0)

    window = Window.partitionBy("id").orderBy(start)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_char_hash = F.col("before")
    suffix_char_hash = F.col("after")
    cumulative_xor = F.bit_xor(prefix_char_hash.bitwiseXOR(suffix_char_hash)).over(
        cumulative_window
    )
    deletion_hash = (
        F.bit_xor(suffix_char_hash)
        .over(full_window)
        .bitwiseXOR(cumulative_xor)
        .bitwiseXOR(prefix_char_hash)
    )
    gap_hashes = F.array(
        F.col("without").bitwiseXOR(suffix_char_hash),
        F.when(character != "", F.col("without")),
    )
    return (
        texts.repartition("id")
        .select("id", F.length("text").alias("length"), characters.alias("characters"))
        .select(
            "id", "length", F.posexplode_outer("characters").alias("start", "character")
        )
        .withColumns(
            {
                "before": hash_character(start),
                "after": hash_character(start - F.col("length")),
            }
        )
        .withColumn("without", deletion_hash)
        .select("id", "start", F.posexplode(gap_hashes).alias("width", "gap"))
        .dropna()
    )
