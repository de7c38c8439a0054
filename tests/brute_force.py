"""Brute-force reference implementations of the graph operators."""

from collections import defaultdict
from collections.abc import Hashable, Iterable


def find_connected_components(
    nodes: Iterable[int], memberships: Iterable[tuple[Hashable, int]]
) -> dict[int, set[int]]:
    """Map each node to its connected component, including itself. Nodes that share a group are connected."""
    groups = defaultdict(list)
    for group, node in memberships:
        groups[group].append(node)
    components = {node: {node} for node in nodes}
    for members in groups.values():
        merged = set().union(*(components[member] for member in members))
        components.update(dict.fromkeys(merged, merged))
    return components
