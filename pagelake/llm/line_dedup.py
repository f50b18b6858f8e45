"""Deduplicate lines that appear in many documents, such as licence notices and navigation.

Duplicates are found without shuffling text. Line hashes are range-partitioned and sorted by
document and position, and one streaming pass separates each hash's first document from the rest.
The result is a compressed bitmap of lines to keep per document. Everything runs in the JVM.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelake.llm.frames import (
    hint_shuffle_hash,
    select_id_and_text,
    get_shuffle_partitions,
    store,
    with_row_struct,
)

_WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
_HASH_COLUMNS = ["hash_high", "hash_low"]
_BITMAP_WORD_BITS = 64


def build_keep_bitmaps(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return `doc_id` and a `keep` bitmap for each document that has lines to drop.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lower-cased. A key of at
    least `min_length` code points that appears in `min_documents` or more documents is kept only in
    the document with the largest id, which retains all of its occurrences.

    `keep` maps a word index `w` to 64 bits, where bit `b` is set if line `64 * w + b` is kept. Words
    with all bits set are omitted. Rows with the same id count as one document and share a bitmap.
    Rows with a null id are not counted and keep all their lines.
    """
    occurrences = store(_hash_lines(documents, min_length))

    # A hot key may appear in most documents, so rank within salted buckets first to avoid skew.
    # Rows ranked beyond `min_documents` are known duplicates; only the rest need a global ranking.
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(get_shuffle_partitions(documents)))
    salted_ranks = _rank_documents(
        occurrences.withColumn("stripe", salt), [*_HASH_COLUMNS, "stripe"]
    )
    is_top_ranked = F.col("rank") <= min_documents
    global_duplicates = (
        _rank_documents(salted_ranks.where(is_top_ranked).drop("stripe"), _HASH_COLUMNS)
        .withColumn("holders", F.max("rank").over(Window.partitionBy(*_HASH_COLUMNS)))
        .where((F.col("rank") > 1) & (F.col("holders") >= min_documents))
    )
    location_cols = ["doc_id", "position"]
    dropped_lines = (
        salted_ranks.where(~is_top_ranked)
        .select(*location_cols)
        .union(global_duplicates.select(*location_cols))
    )

    word_index, bit_mask = _get_bitmap_position(F.col("position"))
    return store(
        dropped_lines.repartition("doc_id")
        .groupBy("doc_id", word_index.alias("word"))
        .agg(F.bitwise_not(F.bit_or(bit_mask)).alias("bits"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))
        .select("doc_id", F.map_from_entries("words").alias("keep"))
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter lines, returning `doc_id`, `n_lines`, `n_dropped` and `kept_text` per input `row`.

    Lines are split on line feeds. A null or empty text counts as one empty line.
    """

    def should_keep_line(_: Column, position: Column) -> Column:
        word_index, bit_mask = _get_bitmap_position(position)
        return F.coalesce(
            F.try_element_at("keep", word_index).bitwiseAND(bit_mask) != 0, F.lit(True)
        )

    return (
        with_row_struct(documents)
        .join(hint_shuffle_hash(bitmaps), "doc_id", "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("kept", F.filter("lines", should_keep_line))
        .select(
            "doc_id",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
            F.array_join("kept", "\n").alias("kept_text"),
            "row",
        )
    )


def drop_repeated_lines(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return `documents` with duplicate lines removed from `text`.

    A row is dropped if deduplication leaves it blank. Rows with no lines removed are returned
    unchanged, even if their text is null or empty.
    """
    deduplicated = apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_length, min_documents)
    )
    original_row = F.col("row")
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    output_rows = F.when(F.col("n_dropped") == 0, F.array(original_row)).when(
        F.col("kept_text").rlike(r"\S"), F.array(updated_row)
    )
    # Use a generator, because a filter would make Spark evaluate `kept_text` a second time.
    return deduplicated.select(F.inline(output_rows))


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return the 128-bit key hash, `doc_id` and `position` of each line that meets `min_length`."""
    line = F.col("line")
    # `lower` is much faster than `translate`, and equivalent for ASCII-only lines.
    key = F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
    hashes = [
        F.xxhash64(F.lit(seed), "key").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    ]
    return (
        select_id_and_text(documents)
        .where(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .withColumn("line", F.btrim(line, F.lit(_WHITESPACE_CHARS)))
        .where(F.length(line) >= min_length)
        .withColumn("key", key)
        .select(*hashes, "doc_id", "position")
    )


def _rank_documents(occurrences: DataFrame, keys: list[str]) -> DataFrame:
    """Add a dense `rank` column, partitioned by `keys` and ordered by descending `doc_id`."""
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("doc_id"))
    return (
        occurrences.repartitionByRange(*keys)
        .sortWithinPartitions(*keys, F.desc("doc_id"), "position")
        .withColumn("rank", F.dense_rank().over(rank_window))
    )


def _get_bitmap_position(position: Column) -> tuple[Column, Column]:
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), position % _BITMAP_WORD_BITS
    )
    return F.floor(position / _BITMAP_WORD_BITS).cast("int"), bit_mask
