"""Tests for main text extraction on layouts absent from the decision tree's training data."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.html_blocks import page_blocks
from playmart.llm.html_examples import generate_labelled_pages
from playmart.llm.main_text import (
    default_block_tree,
    extract_main_text,
    train_block_tree,
)
from playmart.llm.queries import page_texts
from playmart.llm.trees import Split, fit_tree
from tests.llm.support import column, make_df, prose, run_sql
from tests.support.compare import to_tuples

TITLE = prose(1, 5)
FIRST = prose(2, 70)
SHORT = "Yes."
LAST = prose(3, 45)
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
MENU = "".join(f'<li><a href="/{n}">{prose(n, 2)}</a>' for n in range(10, 16))
OTHER, LONG_OTHER = prose(4, 25), prose(5, 300)
HTML_FRAGMENTS = [
    *"<>/='\" x&;",
    "<p>",
    "</p>",
    "<a href>",
    "<td>",
    "<!--",
    "<li",
    "<article>",
    "<h1>",
]

LAYOUTS = {
    "semantic": f"""<header><h1>{prose(6, 2)}</h1><nav><ul>{MENU}</ul></nav></header>
        <main><article>{BODY}<footer>{OTHER}</footer></article>
        <section id="comments"><article><p>{LONG_OTHER}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>""",
    "classes": f"""<div id="cookieBar">{OTHER}</div><ul class="top-menu">{MENU}</ul>
        <div class="page has-sidebar"><div class="entry-content">{BODY}
        <div class="share-box">{OTHER}</div></div><div class="sidebar"><p>{OTHER}</div></div>""",
    "no hints": f"""<div class="k1"><ul>{MENU}</ul></div><div class="k2">{BODY}</div>
        <div class="k3"><div><a href="/u">Kim</a><p>{OTHER}</p></div></div>
        <div class="k4">{prose(7, 9)} <a href="/terms">Terms</a></div>""",
    "table": f"""<TABLE><TR><TD><UL>{MENU}</UL><TD>{BODY}<TD>{prose(8, 8)}
        <TR><TD COLSPAN=3>{prose(9, 10)}</TABLE>""",
    "line breaks": f"""<div><ul>{MENU}</ul></div>
        <div><h1>{TITLE}</h1>{FIRST}<br><br>{SHORT}<br/>{LAST}</div><div>{prose(9, 6)}</div>""",
    "all in a form": f"""<form id="f"><nav>{MENU}</nav><div>{BODY}</div>
        <footer>{OTHER}</footer></form>""",
    "interrupted": f"""<article><header><h1>{TITLE}</h1><p class="byline">By Kim</p></header>
        <section><p>{FIRST}<div class="ad-slot">{OTHER}</div><p>{SHORT}</section>
        <form><label>{OTHER}</label><input></form><section><p>{LAST}</section></article>""",
    "misleading names": f"""<div class="css-7ad9f"><article class="tag-social">{BODY}</article>
        <div class="userComments"><p>{LONG_OTHER}</p></div></div>""",
    "nothing else": BODY,
    "cut off": f"<nav><ul>{MENU}</ul></nav><article>{BODY[:-4]}<a href='",
}


@pytest.fixture(scope="module")
def extract(spark):
    default_tree = default_block_tree(spark)

    def extract_texts(pages, tree=default_tree):
        pages_df = make_df(
            spark, "pages", [(n, None, page) for n, page in enumerate(pages)]
        )
        return column(extract_main_text(pages_df, tree), "text", "page_id")

    return extract_texts


def test_extracts_article_from_every_layout(extract):
    expected = "\n".join([TITLE, FIRST, SHORT, LAST])
    assert dict(zip(LAYOUTS, extract(LAYOUTS.values()))) == dict.fromkeys(
        LAYOUTS, expected
    )


def test_error_rate_is_low_on_held_out_pages(extract):
    pages = generate_labelled_pages(200, seed=1)
    correct_chars = 0
    incorrect_chars = 0
    for actual, expected in zip(
        extract(pages["html"].to_pylist()), pages["text"].to_pylist()
    ):
        actual = set(actual.split("\n"))
        expected = set(expected.split("\n"))
        correct_chars += sum(map(len, actual & expected))
        incorrect_chars += sum(map(len, actual ^ expected))
    assert incorrect_chars < 0.02 * correct_chars


def test_extracts_article_element_text_from_crawled_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in to_tuples(
        run_sql("FROM pages ORDER BY page_id", medium_dir)
    ):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(to_tuples(page_texts(spark, medium_dir))) == expected


def test_strips_markup_decodes_entities_and_normalizes_whitespace(extract):
    cases = {
        "<p> a\n\t b&nbsp;&amp;amp; &lt;i&gt; &#233;&#x1F600; </p>": "a b &amp; <i> é😀",
        "<p>un<b>bro</b><a href='x>y'>ken</a><!-- <p>no --> 1 < 2</p>": "unbroken 1 < 2",
        "<title>no</title><script>x = '</p>'</script><style>p{}</style>yes": "yes",
        "<p hidden>no</p><p style='display: none'>no<p>yes<button>no</button>": "yes",
        "<svg><title/><text>no</text></svg></div></p>yes<script>no": "yes",
        "<a name=top><b><div>one <a href=x>whole</a></b> block</div>": "one whole block",
        "": "",
        None: "",
    }
    assert dict(zip(cases, extract(cases, tree=True))) == cases


def test_parses_long_and_deeply_nested_pages_without_truncation(extract):
    lines = [prose(n, 20) for n in range(20_000)]
    long_page = "<article><p>" + "<p>".join(lines)
    deep_page = "<div><b>" * 20_000 + "</i>" * 20_000 + f"<p>{FIRST}"
    assert extract([long_page, deep_page]) == ["\n".join(lines), FIRST]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_parses_into_valid_blocks(fragments):
    (blocks,) = page_blocks(pa.array(["".join(fragments)])).to_pylist()
    assert all(block["text"] and 0 <= block["link_density"] <= 1 for block in blocks)


def test_tree_learns_from_adjacent_block_features(spark, extract):
    """The content blocks differ from the others only in being followed by a link."""
    page = "<p>a b</p><p>c d</p><p><a href='/'>e f</a></p><p>g h</p><p>i j</p>"
    labelled_df = spark.createDataFrame(
        pa.table({"html": [page] * 5, "text": ["c d"] * 5})
    )
    tree = train_block_tree(labelled_df)
    assert tree == Split("next_link_density", 0.5, False, True)
    assert extract([page], tree) == ["c d"]
    assert train_block_tree(labelled_df.limit(0)) is True


def test_prunes_splits_with_insufficient_error_reduction():
    values, weights = np.arange(100.0), np.ones(100)
    labels = (values >= 50) ^ (values == 7)
    assert fit_tree({"x": values}, labels, weights, 5, 2) == Split(
        "x", 49.5, False, True
    )
    assert fit_tree({"x": values * 0}, labels, weights, 5, 2) is True
