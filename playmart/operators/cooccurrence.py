"""Exact top-k item co-occurrence for baskets of any size.

Enumerating the pairs in a basket of n items produces n * n rows, which is infeasible for a very
large basket. Small and large baskets therefore use different strategies, both of them exact.

* In a small basket each item has a bounded number of partners, so pair enumeration is linear.
* Large baskets are bucketed into tiers by size. Within a tier, items that belong to exactly the
  same baskets in that tier and above form an equivalence *class*. The co-occurrence count of two
  items in those baskets depends only on their classes, and only the first few items of a class in
  sort order can win a tie. Smaller baskets do not split a class, so a basket far larger than all
  others is a single class regardless of its size. Class pairs are not materialized as rows either:
  each task builds a co-occurrence matrix for two blocks of classes and emits only the top few
  matches per class.

An item's candidate partners are those from its small baskets plus the top partners of each of its
classes. Full co-occurrence counts are then computed for these candidates.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct

from playmart.operators.blocks import BLOCKS, in_block_pairs
from playmart.operators.groups import Groups
from playmart.operators.joins import lookup_join
from playmart.operators.keys import with_dense_ids
from playmart.operators.ranking import ranking_order, top_k_per_group
from playmart.session import get_shuffle_partitions, spill

# Recommended ``Groups`` limit; bounds the number of pairs per row in a small basket.
SMALL_BASKET_ROWS = 512

# Ratio of basket sizes between consecutive tiers.
_TIER_GROWTH = 4
_BLOCK_CLASSES = 1024
_LISTS_PER_TASK = 64


def top_cooccurring_items(baskets: Groups, k: int) -> DataFrame:
    """Return each ``item``'s top ``k`` ``partner`` items by ``shared`` basket count.

    Duplicate items in a basket count once. ``rank`` starts at 1; ties go to the smaller partner.
    """
    pair_counts = _count_small_basket_pairs(baskets.small, baskets.key)
    if baskets.large is not None:
        memberships = _collect_large_basket_memberships(baskets.large, baskets.key)
        pair_counts = _add_large_basket_counts(
            pair_counts.unionByName(_generate_class_candidates(memberships, k)),
            memberships,
        )
    return top_k_per_group(pair_counts, ["item"], ranking_order("shared", "partner"), k)


def _count_small_basket_pairs(df: DataFrame, basket_key: list[str]) -> DataFrame:
    """Count item pairs in one direction and then mirror them, which halves the shuffle."""
    return (
        df.groupBy(basket_key)
        .agg(expr("sort_array(collect_set(item)) AS items"))
        .selectExpr("items", "posexplode(items) AS (position, item)")
        .selectExpr("item", "explode(slice(items, 1, position)) AS partner")
        .groupBy("item", "partner")
        .count()
        .selectExpr(
            "stack(2, item, partner, partner, item) AS (item, partner)",
            "count AS shared",
        )
    )


def _collect_large_basket_memberships(
    df: DataFrame, basket_key: list[str]
) -> DataFrame:
    """Collect each ``item``'s large ``baskets`` as (tier, number) structs, lowest tier first."""
    tier = expr(f"int(log({_TIER_GROWTH}, count(DISTINCT item))) AS tier")
    label = struct("tier", monotonically_increasing_id().alias("number"))
    basket_labels = spill(df.groupBy(basket_key).agg(tier).withColumn("label", label))
    by_item = df.join(basket_labels, basket_key).groupBy("item")
    return spill(by_item.agg(expr("sort_array(collect_set(label)) AS baskets")))


def _generate_class_candidates(memberships: DataFrame, k: int) -> DataFrame:
    """Generate candidate pairs from the top co-occurring partners of each item's classes."""
    class_keys = "transform(array_distinct(baskets.tier), t -> filter(baskets, b -> b.tier >= t))"
    item_classes = memberships.selectExpr("item", f"explode({class_keys}) AS baskets")
    # Keep k + 1 at each step, because an item can be a top partner of its own class.
    top_items = spill(top_k_per_group(item_classes, ["baskets"], [col("item")], k + 1))
    # Within a tier, class IDs are ordered by each class's first item, so they can break ties.
    first_items = top_items.where("rank = 1").selectExpr(
        "baskets[0].tier AS tier", "item", "baskets"
    )
    classes = with_dense_ids(first_items, "class", ["tier", "item"]).select(
        "class", "baskets"
    )
    overlaps = _top_class_overlaps(classes, k + 1)
    top_overlaps = top_k_per_group(
        overlaps, ["class"], ranking_order("count", "other"), k + 1
    )

    partners = top_items.join(classes, "baskets").selectExpr(
        "class AS other", "item AS partner"
    )
    candidates = top_overlaps.drop("rank").join(partners, "other")
    top_partners = top_k_per_group(
        candidates, ["class"], ranking_order("count", "partner"), k + 1
    )
    return (
        lookup_join(item_classes, classes.join(top_partners, "class"), "baskets")
        .where("item <> partner")
        .selectExpr("item", "partner", "0L AS shared")
    )


def _top_class_overlaps(classes: DataFrame, k: int) -> DataFrame:
    """Return the shared basket ``count`` of ``class``/``other`` pairs that co-occur in their tier.

    The result includes at least the top ``k`` pairs for each class.
    """
    block_size = _BLOCK_CLASSES
    num_partitions = get_shuffle_partitions(classes.sparkSession)
    member_lists = spill(
        classes.selectExpr(
            "class",
            "filter(baskets, b -> b.tier > baskets[0].tier).number AS above",
            "explode(filter(baskets, b -> b.tier = baskets[0].tier).number) AS number",
        )
        .groupBy("number", expr(f"class div {block_size} AS block"))
        .agg(expr("collect_list(struct(class, above)) AS members"))
    )

    def count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _count_block_pair(batches, block_size, k)

    left, right = in_block_pairs(
        member_lists, member_lists, ["number"], "block", _LISTS_PER_TASK
    )
    right = right.withColumnsRenamed({"block": "other_block", "members": "others"})
    return (
        left.join(right, ["number", *BLOCKS])
        .select("block", "other_block", "members", "others")
        .repartition(num_partitions, "block", "other_block")
        .groupBy("block", "other_block")
        .applyInArrow(count_overlaps, "class bigint, other bigint, count bigint")
    )


def _count_block_pair(
    batches: Iterator[pa.RecordBatch], block_size: int, k: int
) -> pa.RecordBatch:
    """Accumulate co-occurrence counts for two blocks of classes; return the top ``k`` per class."""
    counts = np.zeros((block_size, block_size), np.int64)
    higher_baskets = ({}, {})
    for batch in batches:
        sides = [
            _register_classes(batch[name], seen)
            for name, seen in zip(["members", "others"], higher_baskets)
        ]
        for left_ids, right_ids in zip(*sides):
            counts[np.ix_(left_ids % block_size, right_ids % block_size)] += 1
    left_ids, right_ids = (np.array(sorted(seen)) for seen in higher_baskets)
    counts = counts[np.ix_(left_ids % block_size, right_ids % block_size)]

    # Add shared higher-tier baskets, but only for classes that co-occur in their own tier.
    cooccurs = counts > 0
    indices_by_basket = defaultdict(lambda: ([], []))
    for side, seen in enumerate(higher_baskets):
        for index, class_id in enumerate(sorted(seen)):
            for basket_id in seen[class_id]:
                indices_by_basket[basket_id][side].append(index)
    for indices in filter(all, indices_by_basket.values()):
        counts[np.ix_(*indices)] += 1
    counts *= cooccurs

    top_indices = np.argsort(-counts, axis=1, kind="stable")[:, :k]
    row, rank = np.nonzero(np.take_along_axis(counts, top_indices, axis=1))
    column = top_indices[row, rank]
    result = {
        "class": left_ids[row],
        "other": right_ids[column],
        "count": counts[row, column],
    }
    return pa.record_batch(result)


def _register_classes(
    member_lists: pa.ListArray, higher_baskets: dict[int, list[int]]
) -> list[np.ndarray]:
    """Return the class IDs in each list, recording unseen classes in ``higher_baskets``."""
    class_ids, basket_ids = member_lists.flatten().flatten()
    for class_id, index in zip(*np.unique(class_ids.to_numpy(), return_index=True)):
        if class_id not in higher_baskets:
            higher_baskets[class_id] = basket_ids[index].as_py()
    return np.split(
        class_ids.to_numpy(),
        np.cumsum(pc.list_value_length(member_lists).to_numpy())[:-1],
    )


def _add_large_basket_counts(
    candidates: DataFrame, memberships: DataFrame
) -> DataFrame:
    item_baskets = memberships.select("item", "baskets.number")
    pairs = (
        candidates.groupBy("item", "partner")
        .agg(expr("sum(shared) AS shared"))
        .join(item_baskets.toDF("item", "own"), "item", "left")
        .join(item_baskets.toDF("partner", "theirs"), "partner", "left")
    )
    overlap_count = "coalesce(array_size(array_intersect(own, theirs)), 0)"
    return pairs.selectExpr("item", "partner", f"shared + {overlap_count} AS shared")
