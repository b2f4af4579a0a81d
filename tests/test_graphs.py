"""Test the graph algorithms against their textbook definitions."""

import random
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from platebook.operators.graphs import (
    communities,
    connected_components,
    page_rank,
    shortest_paths,
)
from platebook.queries import journeys
from platebook.queries.sql_parts import MOVES
from tests.support import connect_duckdb, make_df, collect_sorted_rows

WEIGHTED_EDGE_COLUMNS = "source long, target long, weight long"
FLOWS_SQL = f"WITH {MOVES} SELECT from_key, to_key, count(*) FROM moves GROUP BY ALL"


def build_adjacency_matrix(edges):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    return nodes, weights


def solve_page_rank(weights, damping=0.85):
    num_nodes = len(weights)
    adjusted_weights = np.where(weights.sum(axis=1, keepdims=True) > 0, weights, 1.0)
    transition_matrix = adjusted_weights / adjusted_weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(num_nodes) - damping * transition_matrix.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )


def modularity(weights, labels):
    adjacency = weights + weights.T
    degrees = adjacency.sum(axis=1)
    same_community = np.equal.outer(labels, labels)
    return (
        (adjacency - np.outer(degrees, degrees) / adjacency.sum()) * same_community
    ).sum() / adjacency.sum()


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain = list(pairwise(range(60)))
    star = [(100, leaf) for leaf in range(101, 120)]
    edges_df = make_df(
        spark,
        "source long, target long",
        [*chain, *star, (101, 100), (200, 200), (301, 300)],
    )
    nodes_by_component = {}
    for node, component in collect_sorted_rows(connected_components(edges_df)):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(60)),
        list(range(100, 120)),
        [300, 301],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_page_rank_with_dangling_node_and_disconnected_component(spark):
    edges = [(1, 2, 3), (1, 3, 1), (2, 3, 2), (3, 1, 1), (3, 4, 5), (7, 8, 1)]
    nodes, weights = build_adjacency_matrix(edges)
    scores = dict(page_rank(make_df(spark, WEIGHTED_EDGE_COLUMNS, edges)).collect())
    assert scores == pytest.approx(
        dict(zip(nodes, solve_page_rank(weights), strict=True)), abs=1e-8
    )


def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark):
    rng = random.Random(5)
    costs = {
        tuple(rng.sample(range(14), 2)): rng.choice([0, 1, 2, 3]) for _ in range(25)
    }
    costs |= dict.fromkeys(pairwise(range(13, 24)), 1)
    distances = {pair: (cost, 1) for pair, cost in costs.items()}
    for via, source, target in product(range(24), repeat=3):
        if (
            source != target
            and (source, via) in distances
            and (via, target) in distances
        ):
            candidate = tuple(
                map(
                    sum,
                    zip(distances[source, via], distances[via, target], strict=True),
                )
            )
            distances[source, target] = min(
                candidate, distances.get((source, target), candidate)
            )
    edges_df = make_df(
        spark,
        "source long, target long, cost long",
        [(*pair, cost) for pair, cost in costs.items()],
    )
    assert collect_sorted_rows(shortest_paths(edges_df)) == sorted(
        (*pair, *length) for pair, length in distances.items()
    )


def test_communities_on_ring_of_cliques(spark):
    cliques = [range(start, start + 4) for start in (0, 10, 20)]
    edges = [(*pair, 5) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(3, 10, 1), (13, 20, 1), (23, 0, 1)]
    result_df = communities(make_df(spark, WEIGHTED_EDGE_COLUMNS, edges))
    assert collect_sorted_rows(result_df, "node", "community") == [
        (node, clique[0]) for clique in cliques for node in clique
    ]


def test_location_flow_rank_matches_reference_on_edge_cases(spark, odd_snapshot):
    nodes, weights = build_adjacency_matrix(
        connect_duckdb(odd_snapshot).sql(FLOWS_SQL).fetchall()
    )
    expected = np.column_stack(
        [nodes, weights.sum(axis=0), weights.sum(axis=1), solve_page_rank(weights)]
    )
    assert np.array(
        collect_sorted_rows(journeys.location_flow_rank(spark, odd_snapshot))
    ) == pytest.approx(expected, abs=1e-8)


def test_traffic_zones_have_high_modularity_that_no_merge_improves(spark, data_root):
    data_dir = data_root / "sf0.1"
    nodes, weights = build_adjacency_matrix(
        connect_duckdb(data_dir).sql(FLOWS_SQL).fetchall()
    )
    locations, move_counts, zones = np.array(
        collect_sorted_rows(journeys.traffic_zones(spark, str(data_dir)))
    ).T
    assert locations.tolist() == nodes
    assert move_counts.tolist() == (weights + weights.T).sum(axis=1).tolist()
    assert all(zone == locations[zones == zone].min() for zone in zones)
    score = modularity(weights, zones)
    assert score >= 0.6
    assert all(
        modularity(weights, np.where(zones == a, b, zones)) <= score
        for a, b in combinations(set(zones), 2)
    )
