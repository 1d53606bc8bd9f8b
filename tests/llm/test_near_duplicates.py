"""Tests for similarity sketches and for near-duplicate clustering against brute force."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from playmart.llm.near_duplicates import (
    choose_band_layout,
    drop_near_duplicates,
    near_duplicate_classes,
)
from playmart.llm.ragged import Ragged, generate_hash_seeds
from playmart.llm.sketching import EMPTY_BIN, band_keys, compute_similarity_sketches
from playmart.llm.tiles import TILE_SHINGLES, meet
from tests.llm.support import make_documents_df, replace_words, make_df, prose, words
from tests.support.compare import to_multiset, to_tuples


def cluster_by_brute_force(texts, threshold: Fraction) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(tokens[i : i + 5])
                for i in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
    labels = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and n_shared >= threshold * (len(left) + len(right) - n_shared):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def make_overlapping_sketches(
    n_shared: int, n_exclusive: int, bins: int, n_pairs: int = 2000
):
    elements = generate_hash_seeds(n_pairs * (n_shared + 2 * n_exclusive)).reshape(
        n_pairs, -1
    )
    sides = elements[:, : n_shared + n_exclusive], elements[:, n_exclusive:]
    sets = (
        Ragged.with_lengths(side.ravel(), [n_shared + n_exclusive] * n_pairs)
        for side in sides
    )
    return [compute_similarity_sketches(side, bins) for side in sets]


def test_sketches_are_densified_and_batch_independent():
    sets = Ragged.with_lengths(generate_hash_seeds(6500), [0, *[1] * 500, 1000, 5000])
    sketches = compute_similarity_sketches(sets, 64)
    assert (sketches[0] == EMPTY_BIN).all()
    assert (sketches[1:] != EMPTY_BIN).all()
    for index in (1, 501, 502):
        assert (
            compute_similarity_sketches(sets.take(np.array([index])), 64)
            == sketches[index]
        ).all()


@pytest.mark.parametrize("own", [1, 10, 200])
def test_jaccard_estimate_is_unbiased_and_within_minhash_variance(own):
    left, right = make_overlapping_sketches(2 * own, own, bins=128)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() <= 0.25 / 128


@pytest.mark.parametrize("own", [1, 10, 100])
def test_pairs_at_threshold_share_an_lsh_band(own):
    bands, rows_per_band = choose_band_layout(0.8)
    left, right = (
        band_keys(s, bands)
        for s in make_overlapping_sketches(8 * own, own, bands * rows_per_band)
    )
    assert (1 - 0.8**rows_per_band) ** bands <= 1e-6
    assert (left == right).any(axis=1).all()


@pytest.mark.parametrize(
    ("threshold", "tile_shingles"), [("0.85", TILE_SHINGLES), ("0.8", 3000)]
)
def test_clusters_match_brute_force(spark, monkeypatch, threshold, tile_shingles):
    if tile_shingles < TILE_SHINGLES:
        monkeypatch.setattr("playmart.operators.joins.BROADCAST_ROW_LIMIT", 0)
    base = prose("base", 200)
    chain_words = words("chain", 900)
    template = prose("template", 100)
    texts = [
        *(replace_words(base, n, n % 8) for n in range(200)),
        *(replace_words(replace_words(base, n // 2, 9), -n, 1) for n in range(40)),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 700, 14)),
        *(f"{template} {prose(n, 5 + n % 25)}" for n in range(100)),
        *(prose(f"alone {n}") for n in range(30)),
        *[None, "", " \n", None, "One two", "one\tTWO ", "one two three", "Été", "été"],
    ]
    Random(1).shuffle(texts)
    docs = make_documents_df(spark, texts).repartition(4)
    clusters_df = near_duplicate_classes(
        docs, float(threshold), tile_shingles=tile_shingles
    )
    assert sorted(to_tuples(clusters_df)) == cluster_by_brute_force(
        texts, Fraction(threshold)
    )


def test_templated_pages_are_not_replicated_to_every_tile(spark, monkeypatch):
    """The pages span about 50 tiles and all share buckets, but only the last two match."""
    probe_counts = []

    def meet_spy(*args):
        probe_counts.append(args[1].count())
        return meet(*args)

    monkeypatch.setattr("playmart.llm.near_duplicates.meet", meet_spy)
    texts = [f"{prose('template', 200)} {prose(n, 30)}" for n in range(3000)]
    docs = make_documents_df(spark, [*texts, f"{texts[-1]} end"])
    clusters_df = near_duplicate_classes(docs, tile_shingles=20_000)
    assert to_tuples(
        clusters_df.where("NOT kept").select("doc_id", "component_id")
    ) == [(3000, 2999)]
    assert 2900 < sum(probe_counts) < 3200


def test_threshold_is_inclusive_and_full_texts_are_compared(spark):
    first = words(1, 104)
    second = words(2, 104)
    prefix = prose(3, 100_000)
    texts = [" ".join(part) for part in (first, first[:89], second, second[:88])]
    texts += [f"{prefix} {prose(seed, 30_000)}" for seed in (4, 5)] + [
        f"{prefix} {prose(4, 29_000)}"
    ]
    clusters_df = near_duplicate_classes(make_documents_df(spark, texts), 0.85)
    assert [row[2] for row in sorted(to_tuples(clusters_df))] == [0, 0, 2, 3, 4, 5, 4]


def test_repeated_near_duplicate_rows_each_get_one_output_row(spark):
    rows = [(1, prose(1)), (2, replace_words(prose(1), 1, 1))] * 3
    clusters_df = near_duplicate_classes(make_df(spark, "documents", rows))
    assert to_multiset(clusters_df) == {(1, 96, 1, True): 3, (2, 96, 1, False): 3}


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    a, b, c, d = (prose(seed) for seed in range(4))
    expected = [(1, a), (2, b), (None, c), (3, d), (4, None), (5, None)]
    docs = make_df(
        spark, "documents", [*expected, (1, a), (2, a), (None, c), (None, d)]
    )
    conflicting_df = docs.selectExpr("doc_id", "text", "'x' AS key", "'y' AS kept_rows")
    assert to_multiset(drop_near_duplicates(conflicting_df)) == to_multiset(
        (*row, "x", "y") for row in expected
    )
