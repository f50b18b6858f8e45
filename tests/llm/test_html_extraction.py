"""Tests for main text extraction from synthetic pages, with and without HTML landmarks."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagelake.llm.html_extraction import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
)
from pagelake.llm.markup import tokenize_html
from pagelake.llm.queries import page_texts
from pagelake.llm.tables import read_table
from tests.llm.corpora import TextGenerator, read_rows, with_conflicting_columns
from tests.support import to_multiset

FIRST = TextGenerator(1).text(60)
SECOND = TextGenerator(2).text(40)
LINKS = "<div><ul>" + "<li><a href='/'>Some page</a></li>" * 5 + "</ul></div>"
BODY = f"<h1>A title</h1><p>{FIRST}</p><div class='ad-slot'>Buy now</div><p>{SECOND}<p>The end"
LAYOUTS = [
    f"<header><h1>Site</h1></header>{LINKS}<article>{BODY}</article><div>{FIRST} {FIRST}</div>",
    f"<main>{BODY}<section id=comments><article><p>{FIRST * 3}</article></section></main>",
    f"{LINKS}<div><div>Sign in here</div></div><div>{BODY}</div><div><div>All rights kept</div>",
    f"<div class='page has-sidebar'>{BODY}<div class=sideBar-widget>{FIRST}</div></div>{LINKS}",
    f"<form><div class=sidebar-layout><div role=main>{BODY}</div><p>{SECOND}</div></form>",
    f"<p class=cookieNotice>We use cookies<div>{BODY}<form><p>Your mail<input></form></div>",
    f"{LINKS}<div class=page-with-sidebar>{BODY}</div>",
    "<article>"
    + BODY.replace("<h1>A title</h1>", "<header><h1>A title</h1>By me</header>"),
]


def make_pages_df(spark, pages):
    rows = [
        row if isinstance(row, tuple) else (n, "url", row)
        for n, row in enumerate(pages)
    ]
    return spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING")


def extract_texts(pages_df, weights):
    return [
        row.text
        for row in extract_main_text(pages_df, weights).orderBy("page_id").collect()
    ]


def expected_article_text(page: dict) -> str:
    blocks = re.split(
        r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
    )
    block_texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n\n".join(filter(None, block_texts))


def test_extracts_article_from_every_corpus_page(spark, typical_corpus):
    articles = {
        page["page_id"]: expected_article_text(page)
        for page in read_rows(typical_corpus, "pages")
    }
    assert to_multiset(page_texts(spark, typical_corpus), "page_id", "text") == Counter(
        articles.items()
    )


def test_weights_generalize_to_held_out_pages_without_landmarks(spark, typical_corpus):
    pages_df = read_table(spark, typical_corpus, "pages")
    weights = fit_weights(pages_df.where("page_id % 2 = 0"))
    no_landmarks_df = pages_df.withColumn(
        "html", F.regexp_replace("html", "article>", "div>")
    )
    expected = sorted(
        (p["page_id"], expected_article_text(p))
        for p in read_rows(typical_corpus, "pages")
    )
    assert (
        extract_texts(no_landmarks_df, weights)[1::2]
        == [text for _, text in expected][1::2]
    )


@pytest.mark.parametrize("copies", [0, 1, 200])
def test_extracts_same_article_across_layouts(spark, copies):
    weights = fit_weights(make_pages_df(spark, LAYOUTS * copies))
    expected = f"A title\n\n{FIRST}\n\n{SECOND}\n\nThe end"
    assert extract_texts(make_pages_df(spark, LAYOUTS), weights) == [expected] * len(
        LAYOUTS
    )


@pytest.mark.parametrize("learns", [False, True])
def test_drops_comments_and_keeps_sections_without_markup_hints(
    spark, typical_corpus, learns
):
    weights = fit_weights(read_table(spark, typical_corpus, "pages")) if learns else {}
    section = f"<p>{FIRST}<p>{FIRST} <a href=/>a link</a><p>{FIRST}<p>{SECOND}"
    comment = f"<div><div><a href=/u>someone</a></div><div><p>{TextGenerator(3).text(45)}</div></div>"
    boilerplate = f"<div><p>This site stores data on your device.</div>{LINKS}"
    pages = [
        f"{boilerplate}<div>{section}<p>Short.</div><div>{comment * 12}</div>{boilerplate}",
        f"<table><tr><td>{LINKS}<td>{section}<p>Short.<td>{comment * 3}</table>",
        f"{boilerplate}<div><section>{section}<p>Short.</section><section>{section}</section></div>",
    ]
    section_text = f"{FIRST}\n\n{FIRST} a link\n\n{FIRST}\n\n{SECOND}"
    article = f"{section_text}\n\nShort."
    assert extract_texts(make_pages_df(spark, pages), weights) == [
        article,
        article,
        f"{article}\n\n{section_text}",
    ]


def test_training_labels_change_extracted_content(spark):
    pages_df = make_pages_df(
        spark, [f"<p>{FIRST}</p><table><tr><td>{SECOND}</td></tr></table>"] * 50
    )
    labelled_df = pages_df.withColumn("main", F.lit(FIRST))
    assert set(extract_texts(pages_df, {})) == {f"{FIRST}\n\n{SECOND}"}
    assert set(extract_texts(pages_df, fit_weights(labelled_df, "main"))) == {FIRST}


def test_strips_markup_decodes_entities_and_normalizes_whitespace(spark):
    page = (
        "<ARTICLE><P title='a>b'> un<b>bro</b>ken\n\t&lt;p&gt; &amp;amp;&nbsp;&#x1F600; 1 < 2<br>on"
        "<script>'</p>'</script><!-- <p>no</p> --> <a href=/x>a link</a><span hidden>no</span>"
        "<ul><li>one<li>two</ul><style>p{}</style></article>"
    )
    expected = "unbroken <p> &amp; 😀 1 < 2 on a link\n\none\n\ntwo"
    assert extract_texts(make_pages_df(spark, [page]), {}) == [expected]


def test_handles_nulls_duplicates_long_pages_and_conflicting_columns(spark):
    long_page = "<article>" + "<div><p>two words" * 30_000
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<nav>x"), (None, "u", "a b")]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [*rows, rows[3], (4, "u", long_page)])
    )
    assert extract_texts(pages_df, fit_weights(pages_df)) == [
        *["a b"] * 2,
        *[""] * 3,
        "\n\n".join(["two words"] * 30_000),
    ]
    assert extract_texts(make_pages_df(spark, []), {}) == []


@pytest.mark.parametrize(
    "part", ["<", "<a ", '<a b="', "<!--", "</p>", "<script>", "&#1", "1"]
)
def test_tokenizes_malformed_html_in_one_pass(part):
    assert len(list(tokenize_html("&#" + part * 100_000))) <= 100_001


@settings(max_examples=200)
@given(st.lists(st.integers(-5, 5), max_size=15))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    sums = [sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)]
    assert sum(scores[start:end]) == max(sums)
