"""Naive pairwise reference implementations for checking the library, which avoids all-pairs work."""

from __future__ import annotations

import math
from collections.abc import Iterable
from os.path import commonprefix


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    """Return each node with the minimum node id and size of its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def _strip_common_prefix(a: str, b: str) -> tuple[str, str]:
    prefix_length = len(commonprefix([a, b]))
    return a[prefix_length:], b[prefix_length:]


def is_one_edit(a: str, b: str) -> bool:
    """Return whether the Levenshtein distance between the strings is at most one."""
    a, b = _strip_common_prefix(a, b)
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def is_one_swap(a: str, b: str) -> bool:
    a, b = _strip_common_prefix(a, b)
    return a[:2] == b[:2][::-1] and a[2:] == b[2:]


def great_circle_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    haversine = math.sin((lat_a - lat_b) / 2) ** 2 + lon_term
    return 2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1)))
