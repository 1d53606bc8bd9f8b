"""Test the iterative graph algorithms against direct solutions and graphs of known structure."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from playmart.analytics.queries import artist_flow_rank
from playmart.operators.graph import connected_components, pagerank
from tests.support.compare import to_tuples
from tests.support.rows import read_rows, table

EDGES_SCHEMA = "src bigint, dst bigint, weight bigint"


def solve_pagerank(nodes, weights) -> dict:
    index = {node: i for i, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(index), len(index)))
    for (src, dst), weight in weights.items():
        transition_matrix[index[src], index[dst]] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    teleport = np.full(len(index), 0.15 / len(index))
    return dict(
        zip(
            index,
            np.linalg.solve(np.eye(len(index)) - 0.85 * transition_matrix.T, teleport),
        )
    )


def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain_nodes = Random(1).sample(range(20_000), 20_000)
    star_edges = [(-1, -spoke) for spoke in range(1, 500)]
    edges_df = table(
        spark,
        "src bigint, dst bigint",
        [*pairwise(chain_nodes), *star_edges, *star_edges],
    )
    expected = dict.fromkeys(range(1, 20_000), 0) | dict.fromkeys(range(-498, 0), -499)
    assert dict(to_tuples(connected_components(edges_df))) == expected


def test_pagerank_is_within_tolerance_with_cycles_dangling_and_isolated_nodes(spark):
    weights = {(0, 1): 1, (1, 0): 1, (2, 0): 5, (2, 3): 1, (4, 4): 0}
    weights |= {(n, 2): 1 for n in range(5, 15)}
    edges_df = table(
        spark, EDGES_SCHEMA, [(*edge, weight) for edge, weight in weights.items()]
    )
    scores = dict(to_tuples(pagerank(edges_df).select("node", "score")))
    assert scores == pytest.approx(solve_pagerank(range(15), weights), rel=1e-3)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "crowded_dir"])
def test_artist_flow_rank_matches_pagerank_of_artist_transitions(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sessions = defaultdict(list)
    for row in read_rows(data_dir, "staging_events"):
        session_key = (row["userid"], row["sessionid"])
        item = row["iteminsession"]
        if (
            row["page"] == "NextSong"
            and row["userid"]
            and None not in (*session_key, row["artist"])
        ):
            sessions[session_key].append(
                (row["ts"], -np.inf if item is None else item, row["artist"])
            )
    artist_sequences = [
        [artist for _, _, artist in sorted(plays)] for plays in sessions.values()
    ]
    transitions = [
        (a, b) for artists in artist_sequences for a, b in pairwise(artists) if a != b
    ]
    expected = solve_pagerank(set().union(*artist_sequences), Counter(transitions))
    out_weights, in_weights = (Counter(endpoints) for endpoints in zip(*transitions))

    ranked_artists = artist_flow_rank(spark, data_dir).collect()
    assert {row.artist: row.score for row in ranked_artists} == pytest.approx(
        expected, rel=1e-3
    )
    assert sum(row.score for row in ranked_artists) == pytest.approx(1)
    for row in ranked_artists:
        assert (row.in_weight, row.out_weight) == (
            in_weights[row.artist],
            out_weights[row.artist],
        )
