"""Tests for benchmark contamination detection, using brute-force containment as the reference."""

import re
from random import Random

import pytest

from playmart.llm.decontamination import INDEX_BYTES, find_contamination
from tests.llm.support import column, make_documents_df, replace_words, make_df, prose
from tests.support.compare import get_physical_plan


def containment(item: str, text: str) -> float:
    item_ngrams, doc_ngrams = (
        re.findall(r"[^\W_]+", value.lower()) for value in (item, text)
    )
    ngram_size = min(len(item_ngrams), 5)
    item_ngrams, doc_ngrams = (
        set(zip(*(tokens[i:] for i in range(ngram_size))))
        for tokens in (item_ngrams, doc_ngrams)
    )
    return len(item_ngrams & doc_ngrams) / len(item_ngrams)


@pytest.mark.parametrize(
    ("threshold", "index_bytes"), [(0.5, INDEX_BYTES), (0.8, 12_000)]
)
def test_matches_brute_force_containment(spark, threshold, index_bytes):
    rng = Random(1)
    items = [
        prose(f"item {n}", size)
        for n, size in enumerate([3, 5, 6, 9, 14, 30, 60, 300] * 4)
    ]
    texts = []
    for n, item in enumerate(items * 6):
        tokens = replace_words(item, n, rng.randint(0, item.count(" ") // 7)).split()
        split_index = rng.randint(0, len(tokens))
        segments = [
            prose(n, 300),
            *tokens[:split_index],
            prose(-n, n % 2 * 200),
            *tokens[split_index:],
            prose(n, n % 3),
        ]
        texts.append(" ".join(segments))
    expected = [
        [
            {"item_id": n, "containment": pytest.approx(score)}
            for n, item in enumerate(items)
            if (score := containment(item, text)) >= threshold
        ]
        for text in texts
    ]
    docs = make_documents_df(spark, texts)
    benchmark = make_df(spark, "benchmark", enumerate(items))
    result_df = find_contamination(docs, benchmark, threshold, index_bytes=index_bytes)
    assert 50 < sum(map(bool, expected)) < len(texts)
    assert column(result_df, "matches") == expected


def test_detects_reformatted_item_at_end_of_long_text_without_shuffle(spark):
    item = prose("item", 14)
    long_text = prose("long", 400_000)
    docs = make_documents_df(
        spark, [long_text, f"{long_text} “{item.upper().replace(' ', ', ')}”"]
    )
    result_df = find_contamination(docs, make_df(spark, "benchmark", [(1, item)]))
    assert column(result_df, "contaminated") == [False, True]
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_case_items_and_empty_benchmark(spark):
    item = prose("item", 20)
    docs = make_documents_df(spark, [item, None, "", "?!"])
    items = [
        (2, item),
        (2, item),
        (1, item),
        (None, item),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    result_df = find_contamination(docs, make_df(spark, "benchmark", items))
    matches_df = result_df.select("doc_id", "matches.item_id")
    assert column(matches_df, "item_id") == [[None, 1, 2], [], [], []]
    uncontaminated_df = find_contamination(docs, make_df(spark, "benchmark", []))
    assert column(uncontaminated_df, "contaminated") == [False] * 4
