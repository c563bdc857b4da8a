"""Tests for HTML parsing, exact inference and held-out accuracy. All pages are synthetic."""

import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bordereau.llm import queries
from bordereau.llm.dom import parse_page
from bordereau.llm.extraction import fit_extractor
from bordereau.llm.page_examples import generate_example_pages
from bordereau.llm.tree_model import Forest, ObservedForest, TreeModel
from tests.books import to_frame
from tests.llm.corpora import with_clashing_columns

TITLE = "Bridge reopens"
FIRST_PARAGRAPH = "The old bridge reopened on Monday after two years of repairs to its piers, deck and lamps."
SECOND_PARAGRAPH = "Engineers said the work had cost less than planned, and buses will cross again from June."
READER_COMMENT = 3 * (
    "I have lived here for forty years and never believed that they would finish it at all. "
)
NAV_LINKS_HTML = '<a href="/">Home</a> <a href="/n">News</a> <a href="/s">Sport</a>'
ARTICLE_HTML = (
    f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>Good.</p><p>{SECOND_PARAGRAPH}</p>"
)

PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <footer>Filed under roads.</footer></article><section id="comments"><article><p>{READER_COMMENT}
        </p></article></section></main><aside><p>{READER_COMMENT}</p></aside>
        <footer>&copy; Daily</footer>""",
    "named": f"""<div class="cookieBanner"><p>We use cookies to improve this site.</p></div>
        <div class="page has-sidebar"><div class="post-body">{ARTICLE_HTML}<div class="ad-slot">Buy now.
        </div></div><div id="sidebar"><p>{READER_COMMENT}</p></div></div>
        <ol class="comment-list"><li><p>{READER_COMMENT}</p></ol>""",
    "nameless": f"""<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3><ul><li>{NAV_LINKS_HTML}</ul>
        </div></div><div><div><b>ann</b><p>{READER_COMMENT}</p></div></div><div>&copy; Daily</div>""",
    "table": f"""<table><tr><td colspan=2>{NAV_LINKS_HTML}<tr><td><a href=x>Archive</a><br>{NAV_LINKS_HTML}<td>
        <h2>{TITLE}</h2>{FIRST_PARAGRAPH}<br><br>Good.<br><br>{SECOND_PARAGRAPH}<tr><td>&copy; Daily</table>""",
    "inside a form": f"""<form><div class="menu">{NAV_LINKS_HTML}<input></div><div id="content">{ARTICLE_HTML}</div>
        <div class="footer">All rights reserved.</div></form>""",
    "interrupted": f"""<article><header><h1>{TITLE}</h1></header><div><p>{FIRST_PARAGRAPH}</p></div>
        <aside>Read also: ferry fares rise.</aside><div><p>Good.</p><p>{SECOND_PARAGRAPH}</p></div>
        <form><p>Get our newsletter every week.</p><input></form></article>""",
}


@pytest.fixture(scope="module")
def extractor():
    return fit_extractor()


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c<p>d&amp;&#233;&nbsp;\n e", ["a bc", "d&é e"]),
        (
            "<title>t</title><script>x='</p><p>y'</script><style>p{}</style><!-- c -->z",
            ["z"],
        ),
        ("</div>a<div>b<br>c</span></div>d", ["a", "b", "c", "d"]),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><select><option>d</select>",
            ["b"],
        ),
        ("<ul><li>a<ul><li>b</ul><li>c</ul><![odd]>1 < 2", ["a", "b", "c", "1 < 2"]),
    ],
)
def test_parses_visible_text_blocks_from_malformed_html(markup, blocks):
    assert [node.text for node in parse_page(markup) if node.text] == blocks


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parent = np.array([-1, 0, 1, 1, 0, 4, 5, -1, 7])
    depth = np.array([0, 1, 2, 2, 1, 2, 3, 0, 1])
    features = rng.normal(size=(9, 3))
    kinds = rng.integers(2, size=9)
    observed = ObservedForest(Forest(parent, depth), features, kinds)
    model = TreeModel(rng.normal(size=3), rng.normal(size=(2, 2, 2)))
    states = np.array(list(product([0, 1], repeat=9)))
    edge_scores = model.potentials[observed.kind, states[:, parent], states] * (
        parent >= 0
    )
    state_weights = np.exp(
        states @ observed.features @ model.weights + edge_scores.sum(axis=1)
    )
    assert model.marginals(observed) == pytest.approx(
        state_weights @ states / state_weights.sum()
    )


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_article_from_each_layout(extractor, layout):
    (text,) = extractor.main_texts(pa.array([PAGE_LAYOUTS[layout]])).to_pylist()
    assert text.split("\n") == [TITLE, FIRST_PARAGRAPH, "Good.", SECOND_PARAGRAPH]


def test_extraction_accuracy_on_held_out_pages(extractor):
    pages = generate_example_pages(300, seed=1)
    texts = extractor.main_texts(pa.array([page.html for page in pages])).to_pylist()
    actual, expected = (
        Counter(
            (i, line) for i, text in enumerate(page_texts) for line in text.split("\n")
        )
        for page_texts in (texts, [page.text for page in pages])
    )
    assert (actual & expected).total() / max(actual.total(), expected.total()) > 0.96


def test_extractor_learns_main_content_from_labelled_pages(spark):
    page = "<article><p>teaser</p></article><aside><p>the real text</p></aside>"
    rows = [(page, "the real text")] * 20 + [(None, "x"), (page, None)]
    model = fit_extractor(
        to_frame(spark, rows, {"html": "string", "text": "string"}), examples=0
    )
    assert model.main_texts(pa.array([page])).to_pylist() == ["the real text"]


def test_extraction_handles_edge_case_pages(spark, extractor):
    deep = "<div>" * 5000 + ARTICLE_HTML
    long = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}"
    markups = [
        None,
        "",
        "<nav><a href=/>Home</a>",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        deep,
        long,
    ]
    pages = to_frame(spark, [(markup,) for markup in markups], {"html": "string"})
    pages = with_clashing_columns(pages, "text")
    text_col = extractor.main_text(F.col("html"))
    assert [text for (text,) in pages.select(text_col).collect()] == [
        *("", "", "", FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        "\n".join([TITLE, FIRST_PARAGRAPH, "Good.", SECOND_PARAGRAPH]),
        "\n".join([FIRST_PARAGRAPH] * 20_000),
    ]
    assert pages.limit(0).select(text_col).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_book):
    def get_article_text(page):
        parts = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = pq.read_table(f"{sample_book}/pages.parquet").to_pylist()
    actual = dict(
        queries.extract_main_text(spark, sample_book)
        .select("page_id", "text")
        .collect()
    )
    assert actual == {page["page_id"]: get_article_text(page["html"]) for page in pages}
