"""Iterative graph algorithms over a DataFrame of edges from ``src`` to ``dst``.

Each iteration is a join followed by an aggregation with map-side combine, so the neighbours of a
high-degree node are never collected in one task. State is checkpointed to shared storage, which
truncates lineage and limits recomputation after an executor failure to the current iteration.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from playmart.operators.joins import lookup_join
from playmart.operators.keys import with_dense_ids
from playmart.session import cached, delete_spill_files, materialize, spill

# Broadcast scores are collected again on every iteration, so keep this threshold low.
BROADCAST_SCORES = 10_000
# The edges of a node with more outgoing weight than this are salted to spread them across tasks.
PART_WEIGHT = 100_000

_TRANSITIONS_PER_TASK = 2_000_000
_PAGERANK_STEPS_PER_CHECK = 4


def connected_components(edges: DataFrame, at_most: int | None = None) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node it is connected to.

    The smallest node of each component is omitted from the result.

    Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014) reduce each component to a star. A path of n nodes takes about log n steps.
    For numeric nodes, ``at_most`` may give a known upper bound on their count; see ``lookup_join``.
    """
    links = edges.selectExpr("greatest(src, dst) AS src", "least(src, dst) AS dst")
    links = spill(links.where("src <> dst").distinct())
    while not _is_star_forest(links):
        previous_links = links
        links = spill(_small_star(materialize(_large_star(links, at_most)), at_most))
        delete_spill_files(previous_links)
    return links.selectExpr("src AS node", "dst AS component")


def _large_star(edges: DataFrame, at_most: int | None) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood minimum. Assumes ``src > dst``."""
    min_neighbours = edges.groupBy("src").agg(F.min("dst")).toDF("dst", "lowest")
    joined = lookup_join(edges, min_neighbours, "dst", "left", at_most)
    return joined.selectExpr("src", "nvl(lowest, dst) AS dst")


def _small_star(edges: DataFrame, at_most: int | None) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("src").agg(expr("min(dst) AS lowest"))
    joined = lookup_join(edges, min_neighbours, "src", at_most=at_most)
    return joined.selectExpr(
        "if(dst = lowest, src, dst) AS src", "lowest AS dst"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        expr("max(points) AND count(*) > 1 AS unsettled")
    )
    return not nodes.where("unsettled").count()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each ``node``'s ``in_weight``, ``out_weight`` and weighted PageRank ``score``.

    An edge of ``weight`` 0 only declares its nodes. The random walk teleports to any node with
    probability ``1 - damping``, and always from a dangling node. Scores sum to 1.

    The scores are proportional to the solution of ``x = teleport + damping * P'x`` for any positive
    ``teleport``. If an iteration changes no score by more than ``e * teleport``, every score is
    within relative error ``e`` of that solution. This is the convergence criterion, so
    ``tolerance`` holds for each score and not just on average.

    The edges are partitioned once, by source, and cached on the executors. Each iteration shuffles
    only the scores and the partial sums.
    """
    edges = spill(edges)
    weights = (
        edges.selectExpr(
            "stack(2, src, 0L, weight, dst, weight, 0L) AS (node, gained, given)"
        )
        .groupBy("node")
        .agg(expr("sum(gained) AS in_weight"), expr("sum(given) AS out_weight"))
    )
    nodes = with_dense_ids(weights, "id", ["node"])
    num_nodes = nodes.count()
    nodes = nodes.withColumn(
        "parts", expr(f"least(out_weight, {num_nodes}) div {PART_WEIGHT} + 1")
    )
    # A zero-weight self-loop carries each node's score, salt count and teleport term forward.
    share_expr = f"{damping}D * weight / out_weight AS share"
    transitions = spill(
        edges.where("weight > 0")
        .join(nodes.selectExpr("node AS src", "id", "out_weight", "parts"), "src")
        .join(nodes.selectExpr("node AS dst", "id AS target"), "dst")
        .selectExpr("id", "target % parts AS part", "target", share_expr, "0L AS parts")
        .union(nodes.selectExpr("id", "0L", "id AS target", "0D", "parts"))
    )
    delete_spill_files(edges)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, transitions.count() // _TRANSITIONS_PER_TASK)
    use_broadcast = num_nodes <= BROADCAST_SCORES

    def distribute_scores(scores: DataFrame) -> DataFrame:
        replicated = scores.selectExpr(
            "id", "explode(sequence(0, parts - 1)) AS part", "score"
        )
        if use_broadcast:
            return broadcast(replicated)
        return replicated.repartition(num_partitions, "id", "part").hint("shuffle_hash")

    partitioned = transitions.repartition(
        num_partitions, *(["target"] if use_broadcast else ["id", "part"])
    )
    with cached(partitioned):
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        partitioned.count()
        initial_scores = nodes.selectExpr("id", "parts", "1D AS score")
        scores, total = _iterate_until_converged(
            partitioned, initial_scores, distribute_scores, 1 - damping, tolerance
        )
    delete_spill_files(transitions)
    return nodes.join(scores, "id").select(
        "node", "in_weight", "out_weight", (col("score") / total).alias("score")
    )


def _iterate_until_converged(
    transitions: DataFrame,
    scores: DataFrame,
    distribute_scores: Callable[[DataFrame], DataFrame],
    teleport: float,
    tolerance: float,
) -> tuple[DataFrame, float | None]:
    """Iterate PageRank to within ``tolerance``; return the unnormalized scores and their sum."""
    while True:
        for _ in range(_PAGERANK_STEPS_PER_CHECK):
            scores = (
                transitions.join(distribute_scores(scores), ["id", "part"])
                .groupBy(expr("target AS id"))
                .agg(
                    expr(f"{teleport}D + sum(share * score) AS score"),
                    expr("sum(if(share = 0, score, 0)) AS before"),
                    expr("max(parts) AS parts"),
                )
            )
        scores = materialize(scores)
        total, mean_delta, max_delta = scores.selectExpr(
            "sum(score)", "avg(score - before)", "max(abs(score - before))"
        ).first()
        if total is None or max_delta <= teleport * tolerance / (2 + tolerance):
            return scores, total
        # Adjust the teleport term to keep the sum stable, which removes the slowest-decaying error.
        teleport -= mean_delta
