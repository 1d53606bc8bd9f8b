"""Test the per-iteration shuffle and broadcast costs of the graph algorithms."""

import pytest

from playmart.operators import graph
from tests.support.compare import get_physical_plan, to_tuples
from tests.support.costs import costs
from tests.support.rows import table
from tests.test_graphs import EDGES_SCHEMA, solve_pagerank


def test_pagerank_on_large_graph_avoids_score_broadcast_and_edge_shuffle(
    spark, monkeypatch
):
    weights = {
        (a, b): 1 + a * b % 5 for a in range(200) for b in range(a % 3, 201, 1 + a % 2)
    }
    edges_df = table(
        spark, EDGES_SCHEMA, [(*edge, weight) for edge, weight in weights.items()]
    )
    original_materialize = graph.materialize
    checks = []

    def materialize_spy(scores_df):
        with costs(spark) as metrics:
            materialized_df = original_materialize(scores_df)
        checks.append(
            (
                "Broadcast" in get_physical_plan(scores_df),
                metrics["shuffled_rows"] > len(weights),
            )
        )
        return materialized_df

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    monkeypatch.setattr(graph, "BROADCAST_SCORES", 100)
    monkeypatch.setattr(graph, "PART_WEIGHT", 150)
    scores = dict(to_tuples(graph.pagerank(edges_df).select("node", "score")))
    assert scores == pytest.approx(solve_pagerank(range(201), weights), rel=1e-3)
    assert set(checks) == {(False, False)}
