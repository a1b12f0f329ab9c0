"""Test main-text extraction on synthetic pages and the minimum cut against a brute-force search."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtrail.llm import jobs
from fundtrail.llm.html_blocks import extract_text_blocks
from fundtrail.llm.html_extraction import (
    DEFAULT_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
)
from fundtrail.llm.min_cut import find_source_side
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.building import with_clashing_columns

LONG = "This sentence is long enough to read like the running text of an article, and it ends properly."
OTHER = "This sentence also reads like running text, but someone else wrote it and it is no part of the story."
ARTICLE_HTML = f"<h1>The title</h1><p>{LONG}</p><p>{LONG}</p>"
ARTICLE_BLOCKS = f"The title|{LONG}|{LONG}"
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)

# Synthetic pages, some deliberately malformed, each paired with its expected content blocks.
PAGES = {
    "marked up": (
        f"""<html><head><title>Tab</title><style>p {{}}</style><script>var end = "</p>";</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav>{MENU_HTML}</nav>
        <div class="cookie-notice"><p>{LONG}</p></div>
        <main><article><header><h1>Title</h1><a href="/">Share</a></header>
        <p>Caf&eacute; &amp;   <b>b</b>ar&#33;<br>Next<!-- note --></p><div class="adSlot">{LONG}</div><p>Ok.
        <span class="sponsored">Buy!</span>
        <form><p>{LONG}</p></form><p hidden>{LONG}</p><ul><li>Item</ul>{MENU_HTML}
        <section id="comments"><article><p>{LONG}</p></article></section></article></main>
        <aside><p>{LONG}</p></aside><footer>{LONG}</footer>""",
        "Title|Café & bar! Next|Ok.|Item",
    ),
    "plain divisions": (
        f"<div>{MENU_HTML}</div><div><h2>A title of some words</h2><p>{LONG}<p>Yes<p>{LONG}</div>"
        "<div><div>© Site</div></div>",
        f"A title of some words|{LONG}|Yes|{LONG}",
    ),
    "wrapped in a form": (
        f"<form><nav>{MENU_HTML}</nav><article><p>Short.</p></article></form>",
        "Short.",
    ),
    "wrapped in a misnamed element": (
        f'<div class="layout sidebar-right"><article>{ARTICLE_HTML}</article><div class="sidebar">{OTHER}</div></div>',
        ARTICLE_BLOCKS,
    ),
    "named for its settings": (
        f'<nav>{MENU_HTML}</nav><div class="post comments-open">{ARTICLE_HTML}</div>',
        ARTICLE_BLOCKS,
    ),
    "outweighed by its comments": (
        f'<article>{ARTICLE_HTML}</article><div id="comments">'
        + f"<article><h3>Reader</h3><p>{OTHER}</article>" * 9,
        ARTICLE_BLOCKS,
    ),
    "headings named like furniture": (
        f"""<article>{ARTICLE_HTML}<h2 id="related-work">Related work</h2><h2 class="section-header">Prices</h2>
        <table><tr class="header"><th>Year<tr><td>1999</table><h3 class="comments-title">Replies</h3></article>""",
        f"{ARTICLE_BLOCKS}|Related work|Prices|Year|1999",
    ),
    "title in the header of a post": (
        f"""<div class="main-header"><h1>Site</h1></div><div class="post"><div class="post-header"><h1>The title</h1>
        <div>Monday</div></div><div class="post-body"><p>{LONG}<p>{LONG}</div></div>""",
        ARTICLE_BLOCKS,
    ),
    "only teasers marked as articles": (
        f'<div class="post">{ARTICLE_HTML}</div>'
        + '<article><h3><a href="/next">Next</a></h3><p>Read on.</article>' * 3,
        ARTICLE_BLOCKS,
    ),
    "an article whose title is a link": (
        f'<article><h2><a href="/self">The title</a></h2><p>{LONG}<p>{LONG}</article><div>{OTHER}</div>',
        ARTICLE_BLOCKS,
    ),
    "unnamed notices and comments": (
        f"<div><p>{OTHER}</div><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>"
        + f"<div><b>Reader</b><p>{OTHER}</div>" * 3,
        ARTICLE_BLOCKS,
    ),
    "laid out in a table": (
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><h4>About</h4><p>{OTHER}</table>",
        ARTICLE_BLOCKS,
    ),
    "unnamed sections": (
        f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div>"
        + f"<div><p>{LONG}</div>" * 3
        + f"</div></div>{OTHER}",
        f"{ARTICLE_BLOCKS}|{LONG}|{LONG}|{LONG}",
    ),
    "a lead longer than the rest": (
        f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}<p>{LONG}</div><div><p>{LONG}<p>{LONG}</div></div><div>{OTHER}</div>",
        f"{ARTICLE_BLOCKS}|{LONG}|{LONG}|{LONG}",
    ),
    "cut off": (
        f"</div></b><![bad[<p>x]]><article><p>{LONG}<p>The en",
        f"{LONG}|The en",
    ),
    "all furniture": (f"<nav>{MENU_HTML}</nav><footer>{LONG}</footer>", ""),
    "no markup": (LONG, LONG),
    "empty": ("", ""),
    "null": (None, ""),
    "very long": (
        "<article>" + "<p>Word.</p><aside>No.</aside>" * 20_000,
        "|".join(["Word."] * 20_000),
    ),
    "very deep": ("<article>" + "<div><span>" * 20_000 + "Deep.", "Deep."),
}


def make_pages_df(spark, rows):
    return with_clashing_columns(
        make_df(
            spark,
            "name string, html string, text string",
            [(*row, "old") for row in rows],
        )
    )


@pytest.fixture(scope="module")
def fitted(spark, sample_dir):
    return fit_block_classifier(
        jobs.read_corpus_table(spark, sample_dir, "pages").filter("page_id % 2 = 0")
    )


def extract_article_text(page):
    article_html = re.search(r"(?s)<article>(.*)</article>", page)[1]
    return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article_html)).split())


def test_job_extracts_article_text(spark, sample_dir):
    rows = jobs.read_corpus_table(spark, sample_dir, "pages").collect()
    expected = [
        (row.page_id, row.url, text, len(text))
        for row in rows
        for text in [extract_article_text(row.html)]
    ]
    assert_rows_equal(
        jobs.page_texts(spark, sample_dir).select("page_id", "url", "text", "n_chars"),
        expected,
    )


def test_extracts_synthetic_pages_and_preserves_duplicates(spark, fitted):
    pages_df = make_pages_df(
        spark, [(name, page) for name, (page, _) in PAGES.items()] * 2
    )
    for weights in (DEFAULT_WEIGHTS, fitted):
        result_df = extract_main_text(pages_df, weights, separator="|").select(
            "name", "text", "row"
        )
        assert_rows_equal(
            result_df, [(name, text, "extra") for name, (_, text) in PAGES.items()] * 2
        )


def test_extracts_held_out_pages_without_semantic_markup(spark, sample_dir, fitted):
    held_out = (
        jobs.read_corpus_table(spark, sample_dir, "pages")
        .filter("page_id % 2 = 1")
        .collect()
    )
    rows = [
        (
            extract_article_text(r.html),
            re.sub(r"(</?)(article|nav|footer|div)[^>]*", r"\1div", r.html),
        )
        for r in held_out
    ]
    result_rows = extract_main_text(make_pages_df(spark, rows), fitted).collect()
    word_sets = [(set(row.name.split()), set(row.text.split())) for row in result_rows]
    assert (
        np.mean(
            [
                len(expected & actual) / len(expected | actual)
                for expected, actual in word_sets
            ]
        )
        > 0.95
    )


def test_handles_empty_input(spark):
    assert tuple(fit_block_classifier(make_pages_df(spark, []))) == DEFAULT_WEIGHTS
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_blocks_end_at_block_tags_only():
    page = "<td>a<i>b</i><script>x</script>c<td>d<hr>e<a href=x>f<div>g</div></a><svg><g>x</g></svg>h"
    assert [(block.text, block.link_share) for block in extract_text_blocks(page)] == [
        ("abc", 0),
        ("d", 0),
        ("ef", 0.5),
        ("g", 1),
        ("h", 0),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_minimizes_cost_then_source_side_size(gains, edges):
    def cost(source_side):
        cut_weight = sum(
            weight for u, v, weight in edges if source_side[u] != source_side[v]
        )
        return cut_weight - sum(
            gain for gain, is_selected in zip(gains, source_side) if is_selected
        ), sum(source_side)

    assert tuple(find_source_side(gains, edges)) == min(
        product([False, True], repeat=7), key=cost
    )
