"""Minimum-cost binary labelling of a sparse graph's nodes using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def find_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the smallest source side.

    A positive gain is the capacity from the source to a node; a negative gain gives its capacity to the sink.
    Each edge is a pair of nodes and the cost of cutting it. Each node's supply is pushed along shortest augmenting
    paths to nodes with remaining demand. If a search finds no such path, all visited nodes are permanently
    assigned to the source side and skipped in later searches.
    """
    supply = list(gains)
    capacity: list[dict[int, int]] = [{} for _ in supply]
    for u, v, cost in edges:
        capacity[u][v] = capacity[v][u] = capacity[u].get(v, 0) + cost

    on_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            end, predecessors = _find_augmenting_path(
                start, supply, capacity, on_source_side
            )
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                supply[start],
                -supply[end],
                *(capacity[tail][head] for tail, head in path)
            )
            supply[start] -= flow
            supply[end] += flow
            for tail, head in path:
                capacity[tail][head] -= flow
                capacity[head][tail] += flow
    return on_source_side


def _find_augmenting_path(
    start: int,
    supply: list[int],
    capacity: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    predecessors, queue = {start: start}, [start]
    for node in queue:
        if supply[node] < 0:
            return node, predecessors
        for neighbour, residual in capacity[node].items():
            if (
                residual
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    return None, predecessors
