"""Tests for main text extraction: inference against brute-force enumeration, and accuracy on held-out pages."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from dockwatch.llm import html, queries
from dockwatch.llm.html.features import Forest
from dockwatch.llm.html.layouts import composed_page
from dockwatch.llm.html.model import sum_product
from dockwatch.llm.html.tree import NODE_TYPES, parse_page
from dockwatch.llm.tables import PAGES
from tests.llm.support import generate_text, read_rows, with_conflicting_columns
from tests.support.rows import assert_rows, make_df, collect_tuples

TITLE, FIRST, SECOND, ASIDE, REMARK = (
    f"{generate_text(size, size)}." for size in (5, 70, 45, 20, 90)
)
ARTICLE_HTML = (
    f"<h1>{TITLE}</h1><p>{FIRST}</p><h2>More</h2><p>{SECOND}</p><p>Short.</p>"
)
MAIN_TEXT = "\n\n".join([TITLE, FIRST, "More", SECOND, "Short."])
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>All the news</a><li><a href=/c>About us</a></ul>"

# Hand-written synthetic pages, independent of the layouts used to train the model.
PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{ASIDE}</p><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id=comments><article><p>{REMARK}</p></article><article><p>{REMARK}!</p></article></section></main>
        <aside><p>{ASIDE}</p></aside><form><p>{ASIDE}</p><button>Go</button></form><footer><p>{ASIDE}</p></footer>""",
    "named": f"""<body class=has-sidebar><div id=topMenu>{NAV_LINKS_HTML}</div><div class=cookie-notice>{ASIDE}</div>
        <div class="wrap with-sidebar"><div class=post-body>{ARTICLE_HTML}</div><div id=sidebar><p>{ASIDE}</p></div></div>
        <div class=comment-list><div class=comment-body><p>{REMARK}</p></div></div>
        <div class=site-footer>{ASIDE}</div>""",
    "furniture inside": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p><div class=ad>{ASIDE}</div>
        <h2>More</h2><aside>{ASIDE}</aside><p>{SECOND}<p>Short.<div class=share>{NAV_LINKS_HTML}</div>
        <section class=comments><p>{REMARK}</p><p>{REMARK}!</p></section><footer>{ASIDE}</footer></article>""",
    "bare": f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>See also</h3>{NAV_LINKS_HTML}</div></div><div>(c) Site</div>",
    "unmarked comments": f"""<div class=a1>{NAV_LINKS_HTML}</div><div class=a2><p>{ASIDE}</p></div><div class=a3>{ARTICLE_HTML}</div>
        <div class=a4><h3>3 replies</h3>{f"<div><b>kim</b><p>{REMARK}</p></div>" * 3}</div><div>{ASIDE}</div>""",
    "sections": f"""<nav>{NAV_LINKS_HTML}</nav><article><section><h1>{TITLE}</h1><p>{FIRST}</p></section>
        <section><h2>More</h2><p>{SECOND}</p></section><section><p><a href=/x>Short.</a></p></section></article>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{NAV_LINKS_HTML}<tr><td>(c) Site <a href=/>Terms</a></table>",
    "flat": f"<nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}<footer>{ASIDE}</footer>",
    "in a form": f"<form><div class=menu>{NAV_LINKS_HTML}</div><div id=content>{ARTICLE_HTML}</div><div id=footer>{ASIDE}</div></form>",
    "alone": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark, sample):
    return html.fit_content_model(
        html.label_by_markup(spark.read.parquet(f"{sample}/pages.parquet"))
    )


def test_sum_product_marginals_match_brute_force():
    forest = Forest([parse_page("<div><p>a</p>b</div><nav>c</nav>"), parse_page("d")])
    rng = np.random.default_rng(2)
    n_nodes = len(forest.types)
    unary_scores = rng.normal(size=n_nodes)
    pairwise_scores = rng.normal(size=(len(NODE_TYPES), 2, 2))
    labels = np.array(list(product((0, 1), repeat=n_nodes)))
    edge_scores = pairwise_scores[forest.types, labels[:, forest.parents], labels] * (
        forest.parents != np.arange(n_nodes)
    )
    weights = np.exp(labels @ unary_scores + edge_scores.sum(axis=1))
    assert sum_product(forest, unary_scores, pairwise_scores)[0] == pytest.approx(
        weights @ labels / weights.sum()
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c<br>d &amp; &#233;&lt;&nbsp;e </p>", ["a bc d & é< e"]),
        (
            "<title>t</title><script>var p = '</p>x'</script><style>p {}</style><!-- <p>c -->a",
            ["a"],
        ),
        ("<p><b>a<br><p>b</b><div>c</div>d</p></i>", ["a", "b", "c", "d"]),
        (
            "a<span hidden>x</span>b<div style='display: none'><p>x</div>c<svg><title>x</title></svg>",
            ["abc"],
        ),
        ("<p>a<noscript><p>x</p></noscript>b<![if x]>c", ["abc"]),
        ("a &#" + "9" * 5000 + "; <", ["a \N{REPLACEMENT CHARACTER} <"]),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [text for text in parse_page(markup).texts if text] == blocks


@pytest.mark.parametrize("site", PAGE_LAYOUTS)
def test_extracts_main_text_from_hand_written_pages(model, site):
    assert html.extract_main_texts([PAGE_LAYOUTS[site]], model) == [MAIN_TEXT]


def test_accuracy_on_held_out_layouts(model):
    pages, texts = zip(*map(composed_page, range(10_000, 10_300)))
    pairs = [
        (set(actual.split("\n\n")), set(expected.split("\n\n")))
        for actual, expected in zip(html.extract_main_texts(pages, model), texts)
    ]
    assert sum(len(actual & expected) for actual, expected in pairs) > 0.97 * sum(
        len(actual | expected) for actual, expected in pairs
    )


def test_handles_edge_case_rows(spark, model):
    nested_html = "<div>" * 3000 + ARTICLE_HTML
    long_html = "<article>" + f"<p>{FIRST}" * 5000
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        (4, FIRST, FIRST),
        (4, FIRST, FIRST),
    ]
    cases += [
        (6, "<p>Hi there</p>", "Hi there"),
        (7, "<body><p>a &amp; b<p>c", "a & b\n\nc"),
    ]
    cases += [
        (None, nested_html, MAIN_TEXT),
        (5, long_html, "\n\n".join([FIRST] * 5000)),
    ]
    pages_df = make_df(
        spark, PAGES, [(page_id, None, markup) for page_id, markup, _ in cases]
    )
    pages_df = pages_df.withColumnRenamed("url", "text")
    extracted_df = html.extract_main_text(with_conflicting_columns(pages_df), model)
    assert_rows(
        collect_tuples(extracted_df, "page_id", "text"),
        [(page_id, text) for page_id, _, text in cases],
    )


def test_extracts_article_text_from_sample(spark, sample):
    def extract_article_text(markup):
        inner_html = (markup or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in re.split("<p>|</h1>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    rows = [
        (*keys, extract_article_text(markup))
        for *keys, markup in read_rows(sample, "pages", *PAGES.columns)
    ]
    assert_rows(
        queries.page_texts(spark, sample), [(*row, len(row[-1])) for row in rows]
    )
