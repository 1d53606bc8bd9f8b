"""Test generic operators against brute-force results, using low limits to cover every code path."""

from collections import Counter, defaultdict
from itertools import groupby, permutations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from playmart.operators.cooccurrence import top_cooccurring_items
from playmart.operators.groups import Groups
from playmart.operators.joins import band_join
from playmart.operators.keys import with_dense_ids
from playmart.operators.merge import (
    upsert_rows,
    find_new_rows,
    upsert,
    deduplicate_by_fingerprint,
)
from playmart.operators.ranking import top_k
from playmart.operators.sequences import merge_spans, find_runs, with_neighbours
from playmart.operators.top_products import top_k_inner_products
from tests.support.compare import to_multiset, to_tuples
from tests.support.rows import table


@pytest.mark.parametrize("tolerance", [1, 2, 5])
def test_band_join_returns_each_match_once_across_bucket_boundaries(spark, tolerance):
    values = [*range(-90, 90), None]
    left_df = table(spark, "key string, x bigint", product(["a", None], values))
    right_df = table(spark, "name string, y bigint", product(["a", None], values[::3]))
    expected = []
    for key, x in to_tuples(left_df):
        matches = [
            y for y in values[:-1:3] if key and x is not None and abs(x - y) < tolerance
        ]
        expected += [(key, x, key, y) for y in matches] or [(key, x, None, None)]
    joined_df = band_join(
        left_df, right_df, {"key": "name"}, ("x", "y"), tolerance, "left"
    )
    assert to_multiset(joined_df) == to_multiset(expected)


def test_top_k_sorts_null_totals_first_and_null_labels_last(spark):
    df = table(
        spark,
        "label string, total bigint",
        [("b", 5), (None, 5), ("a", 5), ("z", None)],
    )
    assert to_tuples(top_k(df, "total", "label", 3)) == [
        ("z", None),
        ("a", 5),
        ("b", 5),
    ]


def test_dense_ids_follow_sort_order_and_spread_ties_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(8000, numPartitions=16).selectExpr(
        "if(id % 4 = 0, id, 4000) AS value"
    )
    numbered_df = with_dense_ids(df, "number", ["value"])
    actual = sorted(
        to_tuples(numbered_df.selectExpr("number", "value", "spark_partition_id()"))
    )
    assert [number for number, _, _ in actual] == list(range(1, 8001))
    assert [(value,) for _, value, _ in actual] == sorted(to_tuples(df))
    assert max(Counter(partition_id for _, _, partition_id in actual).values()) < 2000


@pytest.fixture
def timeline():
    """Return sorted (group, timestamp, value) rows for two large groups and several small ones."""
    rng = Random(2)
    sizes = {"a": 1, "b": 200, "c": 2, "d": 5, "e": 6, "f": 61}
    return [
        (g, ts, rng.choice("xxy")) for g, size in sizes.items() for ts in range(size)
    ]


def make_groups(spark, timeline, limit):
    shuffled = Random(3).sample(timeline, len(timeline))
    return Groups.of(
        table(spark, "g string, ts bigint, value string", shuffled), ["g"], limit
    )


@pytest.mark.parametrize("limit", [2, 5, 1000])
def test_with_neighbours_is_consistent_across_group_sizes(spark, timeline, limit):
    offsets = {"before": -1, "after": 1, "third": 3}
    row_keys = {row[:2] for row in timeline}
    actual = with_neighbours(
        make_groups(spark, timeline, limit), ["ts"], ["ts"], offsets
    ).rows()
    expected = [
        (
            g,
            ts,
            *(
                ts + offset if (g, ts + offset) in row_keys else None
                for offset in offsets.values()
            ),
        )
        for g, ts, _ in timeline
    ]
    assert to_multiset(
        actual.selectExpr("g", "ts", *(f"{n}.ts AS {n}" for n in offsets))
    ) == to_multiset(expected)


@pytest.mark.parametrize("limit", [5, 1000])
def test_find_runs_is_consistent_across_group_sizes(spark, timeline, limit):
    expected = []
    for _, rows in groupby(timeline, lambda row: row[0]):
        starts = [next(run) for _, run in groupby(rows, lambda row: row[2])]
        ends = [ts for _, ts, _ in starts[1:]] + [None]
        expected += [
            (*start, n, end)
            for n, (start, end) in enumerate(zip(starts, ends), start=1)
        ]
    actual = find_runs(make_groups(spark, timeline, limit), "ts", "value").rows()
    assert to_multiset(
        actual.selectExpr("g", "ts", "value", "run_no", "next.ts AS end")
    ) == to_multiset(expected)


def test_merge_spans_treats_max_gap_as_inclusive(spark):
    spans = [("u", 0, 100, 1), ("u", 10, 20, 1), ("u", 110, 110, 1), ("u", 121, 130, 1)]
    df = table(
        spark, "user string, start_ts bigint, end_ts bigint, plays bigint", spans
    )
    merged_df = merge_spans(df, "user", 10, ["plays"])
    assert to_multiset(merged_df) == to_multiset([("u", 0, 110, 3), ("u", 121, 130, 1)])


@pytest.mark.parametrize("limit", [1, 6, 1000])
def test_cooccurrence_is_exact_for_any_basket_size(spark, monkeypatch, limit):
    monkeypatch.setattr("playmart.operators.cooccurrence._BLOCK_CLASSES", 7)
    monkeypatch.setattr("playmart.operators.cooccurrence._LISTS_PER_TASK", 2)
    rng = Random(4)
    items = [f"item {n:02}" for n in range(60)]
    baskets = [rng.choices(items, k=size) for size in [200, 40, 30, 8, *[4] * 25, 1]]
    pair_counts = defaultdict(Counter)
    for basket in baskets:
        for item, other in permutations(set(basket), 2):
            pair_counts[item][other] += 1
    expected = [
        (item, other, counts[other], rank)
        for item, counts in pair_counts.items()
        for rank, other in enumerate(
            sorted(counts, key=lambda x: (-counts[x], x))[:3], start=1
        )
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    groups = Groups.of(
        table(spark, "basket bigint, item string", rows), ["basket"], limit
    )
    assert to_multiset(top_cooccurring_items(groups, 3)) == to_multiset(expected)


def test_cooccurrence_avoids_pair_explosion_when_small_baskets_split_a_large_one(spark):
    """Pairing all items, or all item groups formed by the small baskets, would yield billions of rows."""
    df = spark.range(150_000).selectExpr(
        "explode(array(-1, id div 3)) AS basket", "id AS item"
    )
    actual = top_cooccurring_items(Groups.of(df, ["basket"], limit=2), 3).toArrow()
    expected = []
    for item in range(150_000):
        first, second = (item - item % 3 + i for i in range(3) if i != item % 3)
        expected += [
            (item, first, 2, 1),
            (item, second, 2, 2),
            (item, 3 * (item < 3), 1, 3),
        ]
    assert to_multiset(actual) == to_multiset(expected)


def test_cooccurrence_matches_full_matrix_for_large_overlapping_baskets(spark):
    membership = np.random.default_rng(7).random((40, 4000)) < 0.3
    counts = membership.T.astype(np.float32) @ membership
    np.fill_diagonal(counts, -1)
    top_items = np.argsort(-counts, axis=1, kind="stable")[:, :5].tolist()
    expected = [
        (i, j, counts[i, j], n)
        for i, row in enumerate(top_items)
        for n, j in enumerate(row, 1)
    ]
    df = table(spark, "basket bigint, item bigint", np.argwhere(membership).tolist())
    assert to_multiset(
        top_cooccurring_items(Groups.of(df, ["basket"], 512), 5)
    ) == to_multiset(expected)


def test_upsert_reports_change_type_per_key(spark):
    ddl = "key string, value bigint"
    stored_df = table(
        spark, ddl, [("same", None), ("kept", 1), ("newer", 1), ("older", 5)]
    )
    incoming_df = table(
        spark, ddl, [("same", None), ("added", None), ("newer", 2), ("older", 4)]
    )
    assert sorted(
        to_tuples(upsert(stored_df, incoming_df, "key", "incoming > stored"))
    ) == [
        ("added", None, "inserted"),
        ("kept", 1, "unchanged"),
        ("newer", 2, "updated"),
        ("older", 5, "unchanged"),
        ("same", None, "unchanged"),
    ]


def test_merge_is_null_safe_and_distinguishes_null_from_empty_string(spark):
    ddl = "key string, value bigint"
    stored_df = table(spark, ddl, [(None, 1), ("a", None)])
    incoming_df = table(spark, ddl, [(None, 1), ("", 1), ("", 1), ("a", None)])
    assert to_tuples(find_new_rows(incoming_df, stored_df)) == [("", 1)]
    updates_df = table(spark, ddl, [(None, 2)])
    assert to_multiset(upsert_rows(stored_df, updates_df, ["key"])) == to_multiset(
        [(None, 2), ("a", None)]
    )


def test_fingerprints_distinguish_values_shifted_between_columns(spark):
    value_pairs = list(product([None, "", "x", "xx"], repeat=2))
    df = table(
        spark,
        "kept bigint, a string, b string",
        [(1, *pair) for pair in value_pairs * 2],
    )
    assert deduplicate_by_fingerprint(df, ["kept"]).count() == len(value_pairs)


def vectors(spark, matrix):
    return spark.createDataFrame(
        list(enumerate(matrix.tolist())), "id int, vector array<float>"
    )


@pytest.mark.parametrize("block_rows", [1, 1000])
def test_top_k_inner_products_match_full_matrix_product(spark, block_rows):
    rng = np.random.default_rng(5)
    left = rng.normal(size=(20, 4))
    right = rng.normal(size=(50, 4)) * rng.lognormal(size=(50, 1))
    exclusion_mask = rng.random((20, 50)) < 0.3
    exclusion_mask[0], exclusion_mask[1, 2:] = True, True
    scores = np.where(exclusion_mask, -np.inf, left @ right.T)
    expected = [
        (row, rank, column)
        for row in range(len(left))
        for rank, column in enumerate(np.argsort(-scores[row])[:5].tolist(), start=1)
        if not exclusion_mask[row, column]
    ]
    excluded_df = table(
        spark, "row_no int, column_no int", np.argwhere(exclusion_mask).tolist()
    )
    vector_dfs = vectors(spark, left), vectors(spark, right)
    actual = top_k_inner_products(
        *vector_dfs, excluded_df, 5, first_slice=3, block_rows=block_rows
    )
    assert to_multiset(actual.drop("score")) == to_multiset(expected)
