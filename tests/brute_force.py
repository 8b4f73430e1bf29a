"""Brute-force reference implementations of the graph and geometry operators."""

import math
from collections.abc import Hashable, Iterable


def pieces(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components as sets of nodes."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_by_label(pairs: Iterable[tuple]) -> set[frozenset]:
    """Group `(member, label)` pairs into one set of members per label."""
    members_by_label = {}
    for member, label in pairs:
        members_by_label.setdefault(label, set()).add(member)
    return set(map(frozenset, members_by_label.values()))


def shortest_distances(edges: list[tuple], source: Hashable) -> dict:
    """Compute shortest-path distances from `source` over `(src, dst, cost)` edges using Bellman-Ford."""
    distances, changed = {source: 0.0}, True
    while changed:
        changed = False
        for src, dst, cost in edges:
            if src in distances and distances[src] + cost < distances.get(
                dst, math.inf
            ):
                distances[dst], changed = distances[src] + cost, True
    return distances


def metres_between(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the approximate distance in metres between two positions given in degrees."""
    return math.hypot((a[0] - b[0]) * 81_000, (a[1] - b[1]) * 111_000)
