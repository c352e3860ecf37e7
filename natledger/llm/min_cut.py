"""Binary labelling of the nodes of a sparse graph by minimum s-t cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes that maximize total gain minus the weight of the cut edges.

    A positive gain is the capacity from the source to the node; a negative gain is the capacity
    from the node to the sink. Flow is pushed along shortest augmenting paths until none remain. The
    nodes still reachable from the source form the smallest optimal set.
    """
    excess = list(gains)
    is_source_side = [False] * len(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    for start in range(len(gains)):
        while excess[start] > 0 and not is_source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, residual, excess, is_source_side
            )
            if end is None:
                # No later augmentation can create a path from these nodes to the sink.
                for node in predecessors:
                    is_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return is_source_side


def _find_augmenting_path(
    start: int,
    residual: list[dict[int, int]],
    excess: list[int],
    is_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for the nearest node with residual capacity to the sink."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not is_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None
