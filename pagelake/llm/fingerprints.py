"""Fingerprint texts with closed syncmers, using column expressions that run in the JVM.

A k-mer is a sequence of `k` consecutive tokens. It is a closed syncmer if its s-mer (`s`
consecutive tokens) with the smallest hash is the first or the last one (Edgar, "Syncmers are more
sensitive than minimizers for selecting conserved k-mers in biological sequences", PeerJ 2021).
These k-mers are the text's anchors. Selection depends only on the k-mer, so a passage has the same
anchors regardless of context. About 2 in `k - s + 1` k-mers are anchors, and every passage of
`2 * k - s - 1` tokens contains at least one.

A token is a word, or a single character in scripts that are written without spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.llm.frames import evaluate_once, select_id_and_text

K, S = 7, 2

# Thai, Lao, Myanmar, Khmer, kana and the common Han ideographs.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"


def anchors(text: Column, k: int = K, s: int = S) -> Column:
    """Return the text's closed syncmers in order, each with a 0-based token `position` and `hash`.

    A text too short to contain a syncmer gets a single anchor covering all its tokens. This also
    applies to null, empty and blank texts, which all get the same anchor.
    """
    if not 0 < s < k:
        raise ValueError("The inner length s must be at least 1 and less than k.")

    def hash_ngram(token_hashes: Column, start: Column, length: int) -> Column:
        return F.hash(*[token_hashes[start + offset] for offset in range(length)])

    def get_ngram_starts(token_hashes: Column, length: int) -> Column:
        last_start = F.size(token_hashes) - length
        return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
            F.array()
        )

    def make_anchor(position: Column, hash_value: Column) -> Column:
        return F.struct(position.alias("position"), hash_value.alias("hash"))

    def extract_anchors(token_hashes: Column) -> Column:
        def find_syncmer_starts(smer_hashes: Column) -> Column:
            def is_closed_syncmer(start: Column) -> Column:
                # Index each element, because `slice` would copy the whole array at every position.
                window = [smer_hashes[start + offset] for offset in range(k - s + 1)]
                return F.least(*window) == F.least(window[0], window[-1])

            return F.filter(get_ngram_starts(token_hashes, k), is_closed_syncmer)

        def build_anchors(starts: Column) -> Column:
            syncmers = F.transform(
                starts,
                lambda start: make_anchor(start, hash_ngram(token_hashes, start, k)),
            )
            fallback = F.array(make_anchor(F.lit(0), F.hash(token_hashes)))
            return F.when(F.size(starts) > 0, syncmers).otherwise(fallback)

        smer_hashes = F.transform(
            get_ngram_starts(token_hashes, s),
            lambda start: hash_ngram(token_hashes, start, s),
        )
        return evaluate_once(
            evaluate_once(smer_hashes, find_syncmer_starts), build_anchors
        )

    # Splitting is several times faster in Spark than extracting all matches of a token pattern.
    spaced_text = F.regexp_replace(
        F.coalesce(text, F.lit("")), f"[{_UNSPACED_SCRIPT_RANGES}]", " $0 "
    )
    tokens = F.array_remove(F.split(spaced_text, r"\s+"), "")
    return evaluate_once(
        F.transform(tokens, lambda token: F.hash(token)), extract_anchors
    )


def serialize_anchors(anchor_array: Column) -> Column:
    """Serialize anchors as a string of space-separated hexadecimal `position:hash` pairs."""

    def format_anchor(anchor: Column) -> Column:
        unsigned_hash = anchor["hash"].cast("long").bitwiseAND(0xFFFFFFFF)
        return F.concat(F.hex(anchor["position"]), F.lit(":"), F.hex(unsigned_hash))

    return F.array_join(F.transform(anchor_array, format_anchor), " ")


def likeness(left_anchors: Column, right_anchors: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchors: 1 for equal texts, 0 for no overlap."""
    left_hashes = left_anchors["hash"]
    right_hashes = right_anchors["hash"]
    return F.size(F.array_intersect(left_hashes, right_hashes)) / F.size(
        F.array_union(left_hashes, right_hashes)
    )


def match_anchor_positions(left_anchors: Column, right_anchors: Column) -> Column:
    """Return the first position of each shared anchor in both texts.

    Matches are structs of `ours` (left position) and `theirs` (right position), sorted by `ours`.
    A copied passage appears as consecutive matches with a constant offset between the positions.
    """

    def encode_positions(anchor_array: Column, sign: int) -> Column:
        # The sign makes an anchor's first positions in the two texts adjacent after sorting.
        def encode_position(anchor: Column) -> Column:
            signed_position = (anchor["position"] + 1) * sign
            return F.struct(anchor["hash"].alias("hash"), signed_position.alias("at"))

        return F.transform(anchor_array, encode_position)

    def find_matches(sorted_anchors: Column) -> Column:
        def match_with_next(left: Column, index: Column) -> Column:
            right = F.get(sorted_anchors, index + 1)
            is_match = (
                (left["hash"] == right["hash"]) & (left["at"] < 0) & (right["at"] > 0)
            )
            positions = (-left["at"] - 1).alias("ours"), (right["at"] - 1).alias(
                "theirs"
            )
            return F.when(is_match, F.struct(*positions))

        return F.sort_array(
            F.array_compact(F.transform(sorted_anchors, match_with_next))
        )

    return evaluate_once(
        F.sort_array(
            F.concat(
                encode_positions(left_anchors, -1), encode_positions(right_anchors, 1)
            )
        ),
        find_matches,
    )


def fingerprint_documents(documents: DataFrame, k: int = K, s: int = S) -> DataFrame:
    """Return `doc_id` and `anchors` for each row independently, so ids may be null or duplicated."""
    return select_id_and_text(documents).select(
        "doc_id", anchors(F.col("text"), k, s).alias("anchors")
    )


def compare_versions(
    df: DataFrame, version_columns: list[str], k: int = K, s: int = S
) -> DataFrame:
    """Compare each row's `text` with the texts in `version_columns`.

    Returns `doc_id`, `text`, `fingerprint` and `anchors`. Each version column becomes a struct of
    its own `text`, `fingerprint` and `anchors`, plus its Jaccard similarity to the row's text as
    `likeness`. Rows are processed independently, so ids may be null or duplicated.
    """
    texts = [F.col(name) for name in ["text", *version_columns]]
    anchors_df = df.select(
        "doc_id",
        *[text.alias(f"text_{index}") for index, text in enumerate(texts)],
        *[
            anchors(text, k, s).alias(f"anchors_{index}")
            for index, text in enumerate(texts)
        ],
    )
    base_anchors = F.col("anchors_0")

    def build_comparison(index: int) -> Column:
        version_anchors = F.col(f"anchors_{index}")
        return F.struct(
            F.col(f"text_{index}").alias("text"),
            serialize_anchors(version_anchors).alias("fingerprint"),
            likeness(base_anchors, version_anchors).alias("likeness"),
            version_anchors.alias("anchors"),
        )

    return anchors_df.select(
        "doc_id",
        F.col("text_0").alias("text"),
        serialize_anchors(base_anchors).alias("fingerprint"),
        base_anchors.alias("anchors"),
        *[
            build_comparison(index).alias(name)
            for index, name in enumerate(version_columns, 1)
        ],
    )
