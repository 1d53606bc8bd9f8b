"""Tests that corpus queries with a SQL equivalent return the same rows as DuckDB."""

import pytest

from playmart.llm import queries, sql
from tests.llm.support import replace_words, prose, run_sql, write_corpus

SQL_BY_QUERY = {
    queries.benchmark_leaks: sql.BENCHMARK_LEAKS_SQL,
    queries.texts_without_boilerplate: sql.TEXTS_WITHOUT_BOILERPLATE_SQL,
    queries.near_copies: sql.NEAR_COPIES_SQL,
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    texts = [None, "", "\n", "Two words", "two\tWORDS!", "Été"] * 6
    texts += [f"{replace_words(prose(1), n, n % 4)}\n footer\r\n" for n in range(20)]
    rows = [
        (-n, text, None, f"site {n % 7}" if n % 9 else None)
        for n, text in enumerate(texts)
    ]
    items = [(1, prose(1, 30)), (2, "two words"), (3, None), (None, "ÉTÉ")] * 2
    return write_corpus(tmp_path_factory.mktemp("odd"), documents=rows, benchmark=items)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert (
        actual.sort_by("doc_id").to_pylist() == expected.sort_by("doc_id").to_pylist()
    )
