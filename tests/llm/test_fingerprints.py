"""Tests for Order MinHash: parity with a pure Python reference, and similarity estimates."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from playmart.llm.fingerprints import (
    fingerprint_similarity,
    order_minhash,
    with_fingerprints,
)
from tests.llm.support import column, make_documents_df, replace_words, prose, words
from tests.support.compare import get_physical_plan, to_tuples
from tests.support.rows import table


def spark_hash(*values: bytes) -> int:
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def as_bytes(number: int, size: int = 8) -> bytes:
    return number.to_bytes(size, "little", signed=True)


def reference_order_minhash(
    text: str, coordinates: int, kmer_words: int, tuple_size: int
) -> str:
    tokens = text.encode().split()
    occurrences = Counter()
    indexed_kmers = []
    for position in range(len(tokens)):
        kmer_hash = spark_hash(*tokens[position : position + kmer_words]) >> 32 << 32
        occurrence_hash = (
            spark_hash(as_bytes(kmer_hash), as_bytes(occurrences[kmer_hash], 4))
            >> 32
            << 32
        )
        indexed_kmers.append(
            (position, occurrence_hash if occurrences[kmer_hash] else kmer_hash)
        )
        occurrences[kmer_hash] += 1
    hex_chunks = []
    for coordinate in range(coordinates):
        origin = (2 * coordinate + 1) * 2**63 // coordinates - 2**63
        ranked_kmers = sorted(
            indexed_kmers, key=lambda kmer: (kmer[1] + kmer[0] - origin) % 2**64
        )
        selected_kmers = sorted((ranked_kmers * tuple_size)[:tuple_size])
        hashes = (as_bytes(value % 2**64 >> 32) for _, value in selected_kmers)
        hex_chunks.append(f"{spark_hash(as_bytes(origin), *hashes) % 2**16:04x}")
    return "".join(hex_chunks)


@pytest.mark.parametrize("settings", [(64, 2, 2), (10, 1, 3), (7, 4, 1)])
def test_fingerprints_match_reference_implementation(spark, settings):
    texts = [
        "one",
        "été b",
        "a a a a a a a b a a",
        prose(1, 500),
        prose(2, 30, "ab") * 40,
    ]
    options = dict(zip(["coordinates", "kmer_words", "tuple_size"], settings))
    result_df = with_fingerprints(
        make_documents_df(spark, texts).repartition(2), **options
    )
    assert column(result_df, "fingerprint") == [
        reference_order_minhash(text, *settings) for text in texts
    ]
    assert not re.search("Python|Arrow", get_physical_plan(result_df))


def estimate_similarities(spark, pairs) -> list[float]:
    pairs_df = table(spark, "a string, b string", pairs)
    return [
        score
        for (score,) in to_tuples(
            pairs_df.select(fingerprint_similarity(*map(order_minhash, "ab")))
        )
    ]


def test_similarity_decreases_with_edit_count(spark):
    edit_counts = [0, 5, 25, 80, 400]
    pairs = [
        (prose(n, 400), replace_words(prose(n, 400), n, count))
        for count in edit_counts
        for n in range(10)
    ]
    means = np.reshape(
        estimate_similarities(spark, pairs), (len(edit_counts), -1)
    ).mean(axis=1)
    assert (np.diff(means) < -0.05).all()
    assert (means[0], means[-1]) == (1, pytest.approx(0, abs=0.01))


def test_reordering_and_repetition_reduce_similarity_despite_shared_kmers(spark):
    segments = [prose(n, 100) for n in range(20)]
    text = " ".join(segments)
    reordered_score, repeated_score = estimate_similarities(
        spark, [(text, " ".join(segments[::-1])), (text, f"{text} " * 3)]
    )
    assert reordered_score < 0.2
    assert repeated_score < 0.3


def test_handles_blank_texts_and_scripts_without_spaces(spark):
    cjk_text = "".join(words(1, 200, "山川田人口日月火水木"))
    pairs = [
        (None, ""),
        (" \n", ""),
        ("", "word"),
        ("a  b\n", "a b"),
        (cjk_text, "金" + cjk_text),
    ]
    assert estimate_similarities(spark, pairs) == [
        1,
        1,
        0,
        1,
        pytest.approx(1, abs=0.1),
    ]


def test_fingerprints_long_repetitive_text_without_truncation(spark):
    (score,) = estimate_similarities(spark, [("la " * 200_000, "la " * 100_000)])
    assert score == pytest.approx(0.25, abs=0.15)
