"""Brute-force reference implementations of distributed algorithms."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable


def group_by_key(rows: Iterable, key: Callable) -> dict:
    """Group rows by key, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of an undirected graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def quantile(values: Iterable, percent: float):
    """Return the nearest-rank percentile: the smallest value with at least `percent`% of values at or below it."""
    sorted_values = sorted(values)
    return sorted_values[max(math.ceil(len(sorted_values) * percent / 100), 1) - 1]
