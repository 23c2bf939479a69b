from collections.abc import Iterable


def reference_components(num_nodes: int, edges: Iterable) -> list[int]:
    """Label each node in `range(num_nodes)` with the smallest node id in its connected component."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return int(node)

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return [find_root(node) for node in range(num_nodes)]
