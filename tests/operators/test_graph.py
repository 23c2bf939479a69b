"""Tests comparing the graph operators with a reference breadth-first search."""

import random
from itertools import pairwise, permutations, product

from firstlight.operators import graph
from tests.support.compare import sorted_tuples
from tests.support.tables import make_df


def reference_distances(edges: list[tuple], start: int) -> dict[int, int]:
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {dst for src, dst in edges if src in frontier} - distances.keys()
        hops += 1
    return distances


def make_mixed_graph(seed: int, chain: int) -> list[tuple]:
    """Return the edges of a shuffled chain, a star, and a random graph with cycles and self-loops."""
    rng = random.Random(seed)
    star_edges = [(2000, leaf) for leaf in range(1990, 2010)]
    random_edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(40)]
    return [*pairwise(rng.sample(range(100, 1000), chain)), *star_edges, *random_edges]


def test_connected_components_are_labelled_by_min_node_id(spark):
    edges = make_mixed_graph(0, chain=150)
    undirected_edges = edges + [edge[::-1] for edge in edges]
    labels = {
        node: min(reference_distances(undirected_edges, node))
        for node in dict(undirected_edges)
    }
    components_df = graph.connected_components(
        make_df(spark, "a int, b int", [*edges, (5000, None)])
    )
    assert sorted_tuples(components_df) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def test_shortest_paths_follow_edge_direction_within_each_group(spark):
    groups = {
        group_id: {(a, b) for a, b in make_mixed_graph(group_id, chain=20) if a != b}
        for group_id in (1, 2)
    }
    # Dense enough to have more two-hop paths than edges.
    groups[3] = set(random.Random(3).sample(list(permutations(range(60), 2)), 240))
    edge_rows = [
        (group_id, *edge) for group_id, edges in groups.items() for edge in edges
    ]
    expected = sorted(
        (group_id, start, end, hops)
        for group_id, edges in groups.items()
        for start in dict(edges)
        for end, hops in reference_distances(edges, start).items()
        if hops
    )
    paths_df = graph.shortest_path_lengths(
        make_df(spark, "name int, start int, end int", edge_rows), ["name"]
    )
    assert sorted_tuples(paths_df) == expected


def test_nearest_sources_break_ties_by_min_source_id(spark):
    edges = make_mixed_graph(3, chain=40)
    links = {(node, token) for token, edge in enumerate(edges) for node in edge}
    links |= {(node, -1) for node in (3, 17, 29, 1995)}
    neighbours = [
        (a, b)
        for (a, token_a), (b, token_b) in product(links, links)
        if token_a == token_b
    ]
    sources = [edges[0][0], 3, 8, 1991, 7777]
    nearest = {}
    for source in sources:
        for node, hops in reference_distances(neighbours, source).items():
            nearest[node] = min(nearest.get(node, (hops, source)), (hops, source))
    actual_df = graph.find_nearest_sources(
        make_df(spark, "node int, token int", links),
        make_df(spark, "node int", zip(sources * 2)),
    )
    assert sorted_tuples(actual_df.select("node", "hops", "source")) == sorted(
        (node, *best) for node, best in nearest.items()
    )


def test_hub_degrees_are_computed_before_dropping_links(spark):
    links_df = make_df(
        spark, "a int, b int", [(1, 1), (1, 2), (1, 3), (2, 3), (3, 3), (4, 4), (4, 2)]
    )
    filtered_df = graph.drop_hub_links(links_df, [["a"], ["b"]], max_links=2)
    assert sorted_tuples(filtered_df.select("a", "b")) == [(4, 2), (4, 4)]
