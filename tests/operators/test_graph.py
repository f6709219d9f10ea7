import numpy as np

from farelake.operators import graph
from farelake.storage.scratch import create_literal_df
from tests import brute_force
from tests.compare import assert_same_rows

EDGE_SCHEMA = {"source": "bigint", "target": "bigint", "weight": "bigint"}


def random_edges(n_nodes, n_edges):
    """Return random edge weights keyed by node pair, with self-loops, dangling nodes and negative or sparse IDs."""
    rng = np.random.default_rng(n_edges)
    node_ids = (rng.permutation(n_nodes) - 3) * 10**10
    return {
        tuple(rng.choice(node_ids, 2).tolist()): int(rng.integers(1, 4))
        for _ in range(n_edges)
    }


def create_edges_df(spark, graphs):
    edges = [
        (name, *edge, weight)
        for name, weights in graphs.items()
        for edge, weight in weights.items()
    ]
    return create_literal_df(spark, edges, {"name": "string", **EDGE_SCHEMA})


def test_page_rank_solves_balance_equations(spark):
    # Two nodes that link only to each other are the slowest case to converge.
    graphs = {
        "sparse": random_edges(12, 14),
        "dense": random_edges(6, 30),
        "pair": {(1, 2): 1, (2, 1): 1, (3, 1): 1},
    }
    ranks_df = graph.page_rank(create_edges_df(spark, graphs), ["name"], damping=0.85)
    expected = [
        (name, *row)
        for name, weights in graphs.items()
        for row in brute_force.page_rank(weights, 0.85)
    ]
    assert_same_rows(ranks_df, expected)


def test_connected_components_ignore_edge_direction(spark):
    chain = [5, 9, 2, 8, 3, 7, 4, 6, 1]
    graphs = {
        "random": random_edges(40, 25),
        "chain": dict.fromkeys([*zip(chain, chain[1:]), (0, 0)], 1),
    }
    components_df = graph.connected_components(create_edges_df(spark, graphs), ["name"])
    expected = [
        (name, *row[:2])
        for name, edges in graphs.items()
        for row in brute_force.components(edges)
    ]
    assert_same_rows(components_df, expected)


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    materialize_calls = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialize_calls.append(df) or original_materialize(df),
    )
    chain_df = original_materialize(
        spark.range(300).selectExpr("id AS source", "id + 1 AS target", "2L AS weight")
    )
    assert graph.connected_components(chain_df).filter("component = 0").count() == 301
    assert (
        graph.shortest_paths(chain_df).filter("length = 2 * (target - source)").count()
        == 301 * 300 // 2
    )
    assert len(materialize_calls) < 25


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    weights = random_edges(20, 45)
    edges_df = create_literal_df(
        spark, [(*edge, weight) for edge, weight in weights.items()], EDGE_SCHEMA
    )
    assert_same_rows(
        graph.shortest_paths(edges_df), brute_force.shortest_paths(weights)
    )
