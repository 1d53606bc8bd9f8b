"""Find the cross-tile comparisons required so that no near-duplicate link is missed.

Documents that are similar but below the threshold, such as pages built from one template, share
buckets without ever being linked, so each would be compared against every other tile. To prune
these comparisons, shingles exclusive to one document are counted once. They cannot be part of any
intersection, which gives an upper bound (``reach``) on the size of any matching document and
resolves such buckets in linear time.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from playmart.llm.tasks import releasing, slice_by_bytes
from playmart.llm.tiles import Comparison
from playmart.operators.joins import lookup_join
from playmart.session import spill

# Count exclusive shingles only if that is cheaper than some bucket's cross-tile comparisons.
_SHOULD_COUNT_SHINGLES = "visits > 3 * nodes + 2000"

_LINK_CANDIDATE_CONDITION = (
    "rank < highest AND smallest <= reach AND n_shingles <= widest"
)


def find_required_visits(
    bucket_members: DataFrame,
    assignments: DataFrame,
    texts: DataFrame,
    comparison: Comparison,
    node_count: int,
) -> DataFrame:
    """Pair each node with every other tile (``meeting``) where it may link to a larger cluster.

    ``bucket_members`` has one row per ``node`` and ``bucket``. ``assignments`` has ``node_count``
    rows with each node's ``tile``, ``label`` and ``n_shingles``.
    """
    member_count = bucket_members.count()
    cluster_ranks = assignments.groupBy("label").agg(
        expr("struct(count(*) AS size, label) AS rank")
    )
    ranked_nodes = lookup_join(assignments, cluster_ranks, "label", at_most=node_count)
    ranked_members = spill(
        lookup_join(
            bucket_members.select("node", "bucket"),
            ranked_nodes,
            "node",
            at_most=node_count,
        )
    )
    tile_stats, candidates = _find_bucket_candidates(
        ranked_members.withColumn("private", lit(0)), comparison, member_count
    )

    bucket_costs = candidates.groupBy("bucket", "nodes").agg(
        expr("sum(tiles) AS visits")
    )
    if bucket_costs.where(_SHOULD_COUNT_SHINGLES).count():
        unresolved_members = spill(
            lookup_join(
                ranked_members,
                bucket_costs,
                "bucket",
                "left_semi",
                at_most=member_count,
            )
        )
        unresolved_texts = lookup_join(
            texts,
            unresolved_members.select("node"),
            "node",
            "left_semi",
            at_most=member_count,
        )
        exclusive_counts = _count_exclusive_shingles(unresolved_texts, comparison)
        members_with_counts = spill(
            lookup_join(
                unresolved_members, exclusive_counts, "node", "left", at_most=node_count
            )
        )
        tile_stats, candidates = _find_bucket_candidates(
            members_with_counts.fillna(0, "private"), comparison, member_count
        )

    probes = candidates.drop("highest", "smallest", "widest")
    return spill(
        lookup_join(probes, tile_stats, "bucket", at_most=member_count)
        .where(f"{_LINK_CANDIDATE_CONDITION} AND tile <> meeting")
        .select("meeting", "node", "label", "n_shingles")
        .distinct()
    )


def _find_bucket_candidates(
    members: DataFrame, comparison: Comparison, member_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return statistics per bucket and tile, and the nodes that may have a match in their bucket.

    Each bucket's largest cluster is excluded, so it is never checked against individual tiles.
    """
    numerator, denominator = comparison.similarity.as_integer_ratio()
    max_match_size = expr(
        f"(n_shingles - private) * {numerator + denominator} div {numerator} - n_shingles"
    )
    members = members.withColumn("reach", max_match_size)
    tile_stats = members.groupBy("bucket", expr("tile AS meeting")).agg(
        expr("max(rank) AS highest"),
        expr("min(n_shingles) AS smallest"),
        expr("max(reach) AS widest"),
        expr("count(*) AS seats"),
    )
    bucket_stats = tile_stats.groupBy("bucket").agg(
        expr("max(highest) AS highest"),
        expr("min(smallest) AS smallest"),
        expr("max(widest) AS widest"),
        expr("sum(seats) AS nodes"),
        expr("count(*) AS tiles"),
    )
    multi_tile_members = lookup_join(
        members, bucket_stats.where("tiles > 1"), "bucket", at_most=member_count
    )
    return tile_stats, spill(multi_tile_members.where(_LINK_CANDIDATE_CONDITION))


def _count_exclusive_shingles(texts: DataFrame, comparison: Comparison) -> DataFrame:
    """Count the shingles exclusive to each ``node``, omitting nodes that have none."""
    count_nodes = releasing(partial(_count_nodes_per_shingle, comparison=comparison))
    partial_counts = texts.select("node", "text").mapInArrow(
        count_nodes, "shingle bigint, node bigint, n bigint"
    )
    return (
        partial_counts.groupBy("shingle")
        .agg(expr("min(node) AS node"), expr("sum(n) AS n"))
        .where("n = 1")
        .groupBy("node")
        .agg(expr("count(*) AS private"))
    )


def _count_nodes_per_shingle(
    batches: Iterator[pa.RecordBatch], comparison: Comparison
) -> Iterator[pa.RecordBatch]:
    """For each slice of texts, yield every shingle with its first node and its node count."""
    for batch in batches:
        nodes = batch["node"].to_numpy()
        for texts in slice_by_bytes(batch["text"]):
            sets = comparison.sets(texts)
            slice_nodes = nodes[: len(texts)]
            nodes = nodes[len(texts) :]
            shingles, first_indices, counts = np.unique(
                sets.values, return_index=True, return_counts=True
            )
            columns = {
                "shingle": shingles.view(np.int64),
                "node": slice_nodes[sets.owners[first_indices]],
                "n": counts,
            }
            yield pa.record_batch(columns)
