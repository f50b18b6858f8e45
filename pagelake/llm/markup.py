"""Tokenize possibly malformed HTML into a flat sequence of tags and text with their context."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import groupby
from typing import NamedTuple

BOILERPLATE = "furniture"

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer header main nav section td".split()
)
# Elements without an end tag, and elements that their next sibling can close implicitly.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
# Elements whose content is not markup and is never rendered as text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.I)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
# Elements, and keywords in a class, id or role, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply search share sidebar signup social sponsor sponsored subscribe widget".split()
)
# Keywords after one of these in a class name describe a property of the element, not its role.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.S | re.X,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NUMERIC_REFERENCE_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class TokenContext(NamedTuple):
    """Context derived from a token's enclosing elements.

    The last three fields are element ids: the innermost block `container`, and the outermost
    `article` and `main` elements. Each is 0 if there is no such ancestor.
    """

    block: str = "body"
    in_link: bool = False
    furniture: str | None = None
    container: int = 0
    article: int = 0
    main: int = 0


class Token(NamedTuple):
    """A start or end `tag`, or decoded `text`. `breaks` is true at a block boundary."""

    tag: str | None
    text: str
    breaks: bool
    context: TokenContext


def tokenize_html(html: str) -> Iterator[Token]:
    """Yield tokens in document order, skipping scripts, styles and comments. Runs in linear time."""
    stack = [("", TokenContext())]
    open_tags: Counter[str] = Counter()

    def close_element(tag: str) -> TokenContext:
        while True:
            closed_tag, context = stack.pop()
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return context

    position = 0
    while position < len(html):
        match = _MARKUP_PATTERN.search(html, position)
        start, end = match.span() if match else (len(html), len(html))
        parent = stack[-1][1]
        if start > position:
            yield Token(None, _decode_entities(html[position:start]), False, parent)
        position = end
        if not match or not match[2]:
            continue

        tag = match[2].lower()
        if match[1]:
            context = close_element(tag) if open_tags[tag] else parent
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = (
                end
                if match[3].endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(html, end).end()
            )
            continue
        else:
            if tag in _BLOCK_TAGS and open_tags["p"]:
                close_element("p")
            if tag in _SIBLING_CLOSED_TAGS and stack[-1][1].block == tag:
                close_element(tag)
            context = _build_child_context(stack[-1][1], tag, match[3], end)
            if tag not in _VOID_TAGS and not match[3].endswith("/"):
                stack.append((tag, context))
                open_tags[tag] += 1
        yield Token(tag, " " if tag == "br" else "", tag in _BLOCK_TAGS, context)


def collapse_boilerplate(tokens: Iterable[Token]) -> list[Token]:
    """Replace each run of boilerplate tokens (menus, ads, forms, etc.) with one `BOILERPLATE` tag."""
    collapsed = []
    for is_boilerplate, run in groupby(
        tokens, lambda token: bool(token.context.furniture)
    ):
        if is_boilerplate:
            first, *rest = run
            breaks = first.breaks or any(token.breaks for token in rest)
            collapsed.append(Token(BOILERPLATE, "", breaks, first.context))
        else:
            collapsed += run
    return collapsed


def _decode_entities(text: str) -> str:
    # Truncate references to eight digits (already beyond Unicode) to avoid Python's int digit limit.
    return (
        unescape(_NUMERIC_REFERENCE_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def _build_child_context(
    parent: TokenContext, tag: str, attribute_text: str, element_id: int
) -> TokenContext:
    """Build the context for the contents of a newly opened element."""
    attributes = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    role = attributes.get("role", tag)
    is_article = role == "article" or attributes.get("itemprop") == "articleBody"
    boilerplate = parent.furniture
    # A layout or a form may wrap the whole page, and an article's own header contains its title.
    if (
        role == "main"
        or (is_article and boilerplate == "form")
        or (tag == "h1" and boilerplate == "header" and (parent.article or parent.main))
    ):
        boilerplate = None
    elif not boilerplate and tag not in ("html", "body", "h1"):
        boilerplate = (
            tag if tag in _BOILERPLATE_TAGS else _find_boilerplate_hint(attributes)
        )
    return TokenContext(
        tag if tag in _BLOCK_TAGS else parent.block,
        parent.in_link or tag == "a",
        boilerplate,
        element_id if tag in _CONTAINER_TAGS else parent.container,
        parent.article or element_id * is_article,
        parent.main or element_id * (role == "main"),
    )


def _find_boilerplate_hint(attributes: dict[str, str]) -> str | None:
    """Return the keyword in an element's attributes that marks it as boilerplate, if any."""
    if not attributes:
        return None
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return "hidden"
    for label in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        for part in map(str.lower, _NAME_PART_PATTERN.findall(label)):
            if part in _MODIFIER_WORDS:
                break
            if part in _BOILERPLATE_WORDS:
                return part
    return None
