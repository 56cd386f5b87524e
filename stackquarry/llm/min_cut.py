"""Optimal binary labelling of a small graph by minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections import defaultdict
from collections.abc import Iterable, Sequence


def source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest node set that maximises its total terminal capacity minus the weight of the cut edges.

    A positive terminal capacity is a node's capacity from the source, and a negative one its capacity to the sink.
    Flow is augmented along breadth-first search trees until none reaches the sink; the final trees form the result.
    """
    excess = list(terminal_capacities)
    residual = defaultdict(lambda: defaultdict(int))
    for first, second, weight in edges:
        residual[first][second] += weight
        residual[second][first] += weight
    while True:
        queue = [node for node, amount in enumerate(excess) if amount > 0]
        parents, augmented = dict.fromkeys(queue), False
        for node in queue:
            if excess[node] < 0:
                augmented |= _augment_path(node, parents, excess, residual)
                continue
            for neighbor, capacity in residual[node].items():
                if capacity and neighbor not in parents:
                    parents[neighbor] = node
                    queue.append(neighbor)
        if not augmented:
            return set(parents)


def _augment_path(
    leaf: int,
    parents: dict[int, int | None],
    excess: list[int],
    residual: dict[int, dict[int, int]],
) -> bool:
    """Push the bottleneck flow from the root of a search tree to ``leaf``, and return whether any flow was pushed."""
    path, root = [], leaf
    while (parent := parents[root]) is not None:
        path.append((parent, root))
        root = parent
    flow = min(
        excess[root], -excess[leaf], *(residual[start][end] for start, end in path)
    )
    excess[root] -= flow
    excess[leaf] += flow
    for start, end in path:
        residual[start][end] -= flow
        residual[end][start] += flow
    return flow > 0
