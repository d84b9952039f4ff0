import random
from collections import defaultdict
from graphlib import TopologicalSorter
from itertools import pairwise

import pytest

from loadgate.operators import graphs
from tests.helpers import assert_same_rows, make_df


def path(prefix, length, shuffled=False):
    nodes = [f"{prefix}{i:04}" for i in range(length)]
    if shuffled:
        random.Random(length).shuffle(nodes)
    return list(pairwise(nodes))


def build_cycle_edges(prefix, length, shuffled=False):
    edges = path(prefix, length, shuffled)
    return [*edges, (edges[-1][1], edges[0][0])]


def build_mixed_graph():
    """Build a graph with random edges, long paths and cycles, chained cycles, a hub and self-loops."""
    rng = random.Random(7)
    edges = [(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(190)]
    edges += [
        (f"d{n}", f"d{n + rng.randrange(1, 9)}") for n in range(40) for _ in range(2)
    ]
    edges += path("p", 400) + [("p0100", "p0250")] + path("q", 60, shuffled=True)
    edges += (
        build_cycle_edges("r", 150)
        + build_cycle_edges("s", 30, shuffled=True)
        + build_cycle_edges("t", 2)
        + build_cycle_edges("u", 3)
    )
    edges += [
        ("top", "r0000"),
        ("r0070", "between"),
        ("between", "s0003"),
        ("s0009", "t0000"),
    ]
    edges += [
        ("t0001", "u0000"),
        ("u0000", "u0000"),
        ("self", "self"),
        ("above", "self"),
    ]
    edges += [(f"h{i}", "hub") for i in range(50)] + [("hub", "leaf")]
    return sorted(set(edges))


@pytest.fixture(params=[build_mixed_graph(), []], ids=["tangle", "empty"])
def links(request):
    return request.param


def create_edges_df(spark, edges):
    return make_df(spark, "parent string, child string", *edges).coalesce(2)


def shortest_path_lengths(edges):
    """Return the shortest path length from each node to every node it reaches in one or more hops."""
    children = defaultdict(set)
    for parent, child in edges:
        children[parent].add(child)
    result = {}
    for source in {node for edge in edges for node in edge}:
        distances, frontier, depth = {}, {source}, 0
        while frontier := {
            child for node in frontier for child in children[node]
        } - set(distances):
            depth += 1
            distances |= dict.fromkeys(frontier, depth)
        result[source] = distances
    return result


def test_finds_connected_components(spark, links):
    distances = shortest_path_lengths(
        links + [(child, parent) for parent, child in links]
    )
    expected = [
        (node, min(component), len(component))
        for node, component in distances.items()
        if len(component) > 1
    ]
    assert_same_rows(graphs.connected_groups(create_edges_df(spark, links)), expected)


def test_finds_cyclic_strongly_connected_components(spark, links):
    distances = shortest_path_lengths(links)
    components = {
        node: [other for other in distances[node] if node in distances[other]]
        for node in distances
    }
    expected = [
        (node, min(component), len(component))
        for node, component in components.items()
        if component
    ]
    assert_same_rows(graphs.rings(create_edges_df(spark, links)), expected)


def test_computes_node_heights(spark, links):
    distances = shortest_path_lengths(links)
    children = {
        node: [child for child, depth in descendants.items() if depth == 1]
        for node, descendants in distances.items()
        if not any(other in distances[other] for other in descendants)
    }
    heights = {}
    for node in TopologicalSorter(children).static_order():
        heights[node] = max((heights[child] + 1 for child in children[node]), default=0)
    expected = [(node, height) for node, height in heights.items() if height]
    assert_same_rows(graphs.levels(create_edges_df(spark, links)), expected)


def test_finds_nodes_reachable_from_roots(spark, links):
    distances = shortest_path_lengths(links)
    roots = set(distances) - {child for _, child in links}
    expected = [
        (root, node, depth) for root in roots for node, depth in distances[root].items()
    ]
    assert_same_rows(
        graphs.reachable_from_tops(create_edges_df(spark, links)), expected
    )


def test_resolves_chains_to_terminal_nodes(spark, links):
    successor = dict(reversed(links))
    distances = shortest_path_lengths(list(successor.items()))
    terminals = {
        node: next(
            (
                (end, hops)
                for end, hops in distances[node].items()
                if end not in successor
            ),
            None,
        )
        for node in successor
    }
    expected = [
        (node, successor[node], *(terminal or (None, None)))
        for node, terminal in terminals.items()
    ]
    assert_same_rows(
        graphs.follow_chains(create_edges_df(spark, successor.items())), expected
    )
