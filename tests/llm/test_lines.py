"""Tests for boilerplate removal based on each line's distinct site count."""

import re

import pytest

from playmart.llm.lines import drop_boilerplate, remove_boilerplate
from tests.llm.support import column, make_df
from tests.support.compare import to_multiset, get_physical_plan, to_tuples


def make_site_documents(spark, texts_and_sites):
    rows = [(n, text, None, site) for n, (text, site) in enumerate(texts_and_sites)]
    return make_df(spark, "documents", rows)


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    docs = make_site_documents(
        spark,
        [
            ("Share\nown\n\nours\n Share\r\n", "a"),
            ("ours\nours\n\ntwo", "a"),
            ("two\n\nShare", "b"),
            ("Share", "c"),
            ("Share\ntwo\n", None),
            (None, "d"),
            ("", "d"),
        ],
    )
    cleaned_df = remove_boilerplate(docs, min_sites=3)
    assert to_tuples(
        cleaned_df.orderBy("doc_id").select("text", "n_lines", "n_removed")
    ) == [
        ("own\n\nours\n", 6, 2),
        ("ours\nours\n\ntwo", 4, 0),
        ("two\n", 3, 1),
        ("", 1, 1),
        ("two\n", 3, 1),
        (None, 0, 0),
        ("", 0, 0),
    ]
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(cleaned_df)
    )


@pytest.mark.parametrize("sketch_bits", [4, 8])
def test_lines_near_the_threshold_are_counted_exactly(spark, sketch_bits):
    """Line n appears on n sites. Sketches this small have a large estimation error."""
    texts = [
        ("\n".join(map(str, range(site, 301))), f"site {site}")
        for site in range(1, 301)
    ]
    cleaned_df = remove_boilerplate(
        make_site_documents(spark, texts), min_sites=100, sketch_bits=sketch_bits
    )
    assert column(cleaned_df, "text") == [
        "\n".join(map(str, range(n, 100))) for n in range(1, 301)
    ]


def test_keep_first_retains_first_copy_and_drops_emptied_documents(spark):
    docs = make_site_documents(
        spark, [("a\n\nb", "x"), ("a\n\nb", "y"), ("b\nc", "z"), (" ", "z")]
    )
    cleaned_df = drop_boilerplate(docs, min_sites=2, keep_first=True)
    assert cleaned_df.columns == docs.columns
    assert dict(to_tuples(cleaned_df.select("doc_id", "text"))) == {
        0: "a\n\nb",
        2: "c",
        3: " ",
    }


def test_rows_with_duplicate_or_null_ids_are_cleaned_independently(spark, monkeypatch):
    monkeypatch.setattr("playmart.operators.joins.BROADCAST_ROW_LIMIT", 0)
    rows = [
        (1, "ad\nx", None, "a"),
        (1, "y\nad", None, "b"),
        (None, "z\nz\nad", None, "c"),
    ]
    cleaned_df = remove_boilerplate(make_df(spark, "documents", rows * 2), min_sites=3)
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        [(1, "x"), (1, "y"), (None, "z\nz")] * 2
    )


def test_cleans_document_with_many_lines_without_truncation(spark):
    docs = make_site_documents(spark, [("ad\nown\n" * 100_000, "a"), ("ad", "b")])
    assert column(remove_boilerplate(docs, min_sites=2), "text") == [
        "own\n" * 100_000,
        "",
    ]
