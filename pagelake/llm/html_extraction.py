"""Extract the main text of web pages as a maximum-scoring subsequence.

Words score positive and tags negative, and one linear scan finds the token span with the highest
sum (Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation", WWW 2009). Token scores are learned from labelled pages: a word scores the
probability that its kind is content, and a tag scores the logarithm of that probability.

A token's features are its kind (based on its tag, or the enclosing tag for a word) and its zone.
Pages that mark their content with an `article` or `main` element are labelled automatically, and
their zones are `inside` and `outside` that landmark. They are also processed with the landmark
ignored, using the zones `densest`, for the container with the most words, and `elsewhere`. This
trains the weights for pages that have no landmark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.llm.frames import Batches
from pagelake.llm.markup import BOILERPLATE, Token, tokenize_html, collapse_boilerplate
from pagelake.llm.words import iter_text_slices

# Maps a token's (zone, kind) to the probability that it is content.
Weights = Mapping[tuple[str, str], float]

# Maps each tag to its kind; unlisted tags default to `inline`.
_TAG_KINDS = {
    tag: kind
    for kind, tags in {
        "paragraph": "blockquote br p pre",
        "title": "h1",
        "heading": "h2 h3 h4 h5 h6",
        "link": "a",
        "list": "dd dl dt li ol ul",
        "table": "caption table tbody td tfoot th thead tr",
        "figure": "figcaption figure hr img",
        "layout": "article aside body center div footer form header html main nav section",
        "furniture": BOILERPLATE,
    }.items()
    for tag in tags.split()
}
# Prior content probabilities, and their smoothing weight as a token pseudocount.
_ZONE_PRIORS = {"inside": 0.99, "outside": 0.01}
_KIND_PRIORS = {
    "tag:furniture": 0.2,
    "tag:layout": 0.05,
    "tag:link": 0.5,
    "tag:list": 0.6,
    "tag:table": 0.6,
    "word:layout": 0.6,
    "word:link": 0.1,
}
_DEFAULT_PRIOR = 0.9
_OUTSIDE_LANDMARK_DISCOUNT = 0.2
_PRIOR_TOKENS = 20
# Pages without a landmark may be structured unlike any labelled page, so floor their probabilities.
_MIN_PROBABILITY_WITHOUT_LANDMARK = 0.05
_MIN_LANDMARK_SHARE = 0.1


def fit_weights(pages: DataFrame, label_column: str | None = None) -> Weights:
    """Fit token weights on the `html` of all labelled pages. There are at most a few dozen weights.

    Labels come from the main text in `label_column`, with blank lines between blocks, falling back
    to the page's landmark. Pages with neither, and null pages, are ignored.
    """

    def count_tokens(batches: Batches) -> Batches:
        totals: Counter[tuple[str, str, bool]] = Counter()
        for batch in iter_text_slices(batches, column="html"):
            for html, main_text in zip(*batch.to_pydict().values()):
                for key, size in _label_tokens(list(tokenize_html(html)), main_text):
                    totals[key] += size
        if totals:
            columns = zip(*[(*key, size) for key, size in totals.items()])
            yield pa.record_batch(
                dict(zip(("zone", "kind", "label", "size"), map(list, columns)))
            )

    label = F.col(label_column) if label_column else F.lit(None)
    token_counts = (
        pages.select(_html_column(), label.cast("string").alias("main_text"))
        .mapInArrow(count_tokens, "zone STRING, kind STRING, label BOOLEAN, size LONG")
        .groupBy("zone", "kind")
        .agg(F.sum(F.col("size") * F.col("label").cast("long")), F.sum("size"))
    )
    return {
        (zone, kind): (content_count + _PRIOR_TOKENS * _get_prior(zone, kind))
        / (total_count + _PRIOR_TOKENS)
        for zone, kind, content_count, total_count in token_counts.collect()
    }


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Return `page_id`, `url` and the extracted main `text` for every row, regardless of its id.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by a blank line. Boilerplate such as menus, ads, forms and comments is removed
    even inside the article. A null page, or one without content, yields an empty string.
    """

    def extract_page_text(html: str) -> str:
        tokens = collapse_boilerplate(tokenize_html(html))
        kinds, sizes = _get_token_kinds_and_sizes(tokens)
        landmark = _find_landmark(tokens, sizes)
        zones = _assign_zones(tokens, sizes, landmark)
        min_probability = 0 if landmark else _MIN_PROBABILITY_WITHOUT_LANDMARK
        scores = []
        for token, kind, size, zone in zip(tokens, kinds, sizes, zones):
            probability = max(
                weights.get((zone, kind)) or _get_prior(zone, kind), min_probability
            )
            scores.append(log(probability) if token.tag else probability * size)
        best_start, best_end = find_max_subarray(scores)
        content_blocks = (
            text
            for text, (start, end) in _extract_text_blocks(tokens)
            if end > best_start and start < best_end
        )
        return "\n\n".join(content_blocks)

    def extract_partition(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches, column="html"):
            texts = pa.array(
                map(extract_page_text, batch["html"].to_pylist()), pa.string()
            )
            yield batch.drop_columns("html").append_column("text", texts)

    html_df = pages.select("page_id", F.col("url").cast("string"), _html_column())
    return html_df.mapInArrow(
        extract_partition, html_df.drop("html").schema.add("text", "string")
    )


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return `(start, end)` of the first maximum-sum slice, which is empty if no score is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_span, best_sum = (start, end), running_sum
    return best_span


def _html_column() -> Column:
    return F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")


def _get_prior(zone: str, kind: str) -> float:
    is_peripheral_word = (
        zone == "elsewhere" and kind.startswith("word") and kind != "word:title"
    )
    discount = _OUTSIDE_LANDMARK_DISCOUNT if is_peripheral_word else 1
    return _ZONE_PRIORS.get(zone) or discount * _KIND_PRIORS.get(kind, _DEFAULT_PRIOR)


def _get_token_kinds_and_sizes(tokens: list[Token]) -> tuple[list[str], list[int]]:
    """Return each token's kind and size (its word count, or 1 for a tag)."""

    def get_kind(token: Token) -> str:
        if token.tag:
            return f"tag:{_TAG_KINDS.get(token.tag, 'inline')}"
        enclosing_tag = "a" if token.context.in_link else token.context.block
        return f"word:{_TAG_KINDS.get(enclosing_tag, 'layout')}"

    return list(map(get_kind, tokens)), [
        1 if tag else len(text.split()) for tag, text, _, _ in tokens
    ]


def _find_largest_element(
    tokens: list[Token], sizes: list[int], element: str, min_share: float = 0
) -> range:
    """Return the token range of the `element` with the most words, ignoring links and boilerplate.

    The range is empty unless the element contains more than `min_share` of those words.
    """
    word_counts: Counter[int] = Counter()
    for (tag, _, _, context), size in zip(tokens, sizes):
        if not (tag or context.in_link or context.furniture):
            word_counts[getattr(context, element)] += size
    # Text outside any container belongs to the root container, but there is no root landmark.
    element_ids = word_counts if element == "container" else filter(None, word_counts)
    largest_id = max(element_ids, key=word_counts.get, default=None)
    if word_counts[largest_id] <= min_share * word_counts.total():
        return range(0)
    indices = [
        index
        for index, token in enumerate(tokens)
        if getattr(token.context, element) == largest_id
    ]
    return range(indices[0], indices[-1] + 1)


def _find_landmark(tokens: list[Token], sizes: list[int]) -> range:
    """Return the token range of the page's `article`, falling back to `main`, then an empty range."""
    candidates = (
        _find_largest_element(tokens, sizes, name, _MIN_LANDMARK_SHARE)
        for name in ("article", "main")
    )
    return next(filter(None, candidates), range(0))


def _assign_zones(tokens: list[Token], sizes: list[int], landmark: range) -> list[str]:
    inner_zone, outer_zone = (
        ("inside", "outside") if landmark else ("densest", "elsewhere")
    )
    span = landmark or _find_largest_element(tokens, sizes, "container")
    return [inner_zone if index in span else outer_zone for index in range(len(tokens))]


def _label_tokens(
    tokens: list[Token], main_text: str | None
) -> Iterator[tuple[tuple[str, str, bool], int]]:
    """Yield `((zone, kind, is_content), size)` training examples from a labelled page's tokens."""
    kinds, sizes = _get_token_kinds_and_sizes(tokens)
    landmark = _find_landmark(tokens, sizes)
    blocks = _extract_text_blocks(tokens)
    not_boilerplate = [not token.context.furniture for token in tokens]
    if main_text is None:
        spans = [
            span
            for _, span in blocks
            if span[0] in landmark and not_boilerplate[span[0]]
        ]
    else:
        labelled_blocks = {" ".join(block.split()) for block in main_text.split("\n\n")}
        spans = [span for text, span in blocks if text in labelled_blocks]
    if not spans:
        return
    content_range = range(spans[0][0], spans[-1][1])
    density_zones, landmark_zones = (
        _assign_zones(tokens, sizes, span) for span in (range(0), landmark)
    )
    for index, (kind, size) in enumerate(zip(kinds, sizes)):
        is_content = index in content_range and not_boilerplate[index]
        # Skip the tags that wrap the content, as they are not representative of the tags within it.
        if is_content or not (tokens[index].tag and index in landmark):
            yield (density_zones[index], kind, is_content), size
            if landmark and not_boilerplate[index]:
                yield (landmark_zones[index], kind, is_content), size


def _extract_text_blocks(tokens: list[Token]) -> list[tuple[str, tuple[int, int]]]:
    """Return the text and token range of each non-empty block."""
    breaks = [index for index, token in enumerate(tokens) if token.breaks]
    blocks = []
    for previous_break, end in zip([-1, *breaks], [*breaks, len(tokens)]):
        if text := " ".join(
            "".join([token.text for token in tokens[previous_break + 1 : end]]).split()
        ):
            blocks.append((text, (previous_break + 1, end)))
    return blocks
