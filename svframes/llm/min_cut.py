"""Minimum-cost binary labelling of a graph using maximum flow (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_source_side(
    preferences: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties resolve to the smallest source side.

    A positive preference is the source-to-node capacity, and a negative one gives the node-to-sink capacity. Each
    edge is (u, v, capacity), where the capacity is the cost of separating the two nodes.
    """
    excess = list(preferences)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            end, parents = _find_nearest_deficit(start, excess, residual, source_side)
            if end is None:
                # These nodes have no augmenting path to the sink, so later searches skip them.
                for node in parents:
                    source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
            excess[start] -= flow
            excess[end] += flow
    return source_side


def _find_nearest_deficit(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    """Return the nearest node with residual capacity to the sink (or None) and the BFS parent map."""
    parents, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return neighbour, parents
                queue.append(neighbour)
    return None, parents
