"""Check connected components and hop distances against a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from martwright.operators import components
from martwright.operators.distances import hops_from
from martwright.sources.literals import create_df
from tests.support import collect_tuples


def brute_force_hops(sources, memberships) -> dict:
    nodes_by_group = defaultdict(set)
    for node, group, *_ in memberships:
        nodes_by_group[group].add(node)
    hops, frontier, distance = {}, set(sources), 0
    while frontier:
        hops |= dict.fromkeys(frontier, distance)
        neighbors = set().union(
            *(nodes for nodes in nodes_by_group.values() if nodes & frontier)
        )
        frontier, distance = neighbors - hops.keys(), distance + 1
    return hops


def test_connected_components_converge_quickly_on_chains_stars_and_random_edges(
    spark, monkeypatch
):
    rng = random.Random(0)
    iterations = []
    original_parents = components._parents
    monkeypatch.setattr(
        components,
        "_parents",
        lambda edges_df: iterations.append(1) or original_parents(edges_df),
    )
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(300)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2999, n) for n in range(2000, 2300)] + [(5000, 5000), (5001, None)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(160)
    ]
    result = components.connected_components(
        create_df(spark, edges, "a bigint, b bigint")
    )

    memberships = [
        (endpoint, edge) for edge in edges if None not in edge for endpoint in edge
    ]
    expected = {}
    for node in sorted({endpoint for endpoint, _ in memberships}):
        if node not in expected:
            expected |= dict.fromkeys(brute_force_hops([node], memberships), node)
    assert sorted(collect_tuples(result)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
    assert len(iterations) < 16


@pytest.mark.parametrize("tile_rows", [100, 10_000], ids=["in pieces", "whole"])
def test_hops_match_breadth_first_search(spark, tile_rows):
    rng = random.Random(1)
    rows = [(n, -1, "large") for n in range(200)]
    rows += [(rng.randrange(150, 260), rng.randrange(60), "large") for _ in range(200)]
    rows += [(n + offset, n, "chain") for n in range(1000, 1045) for offset in (0, 1)]
    rows += [(2000, 2000, "clean"), (2001, 2000, "clean")]
    sources = [rows[200][0], 1000, 1040, 1040, 7777]
    memberships = create_df(spark, rows, "node bigint, token bigint, ring string")
    result = hops_from(
        create_df(spark, zip(sources), "node bigint"), memberships, tile_rows
    )
    assert sorted(collect_tuples(result)) == sorted(
        brute_force_hops(sources, rows).items()
    )
