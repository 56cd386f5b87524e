"""Maximum-weight bipartite matching within groups, using shortest augmenting paths (Kuhn 1955; Tomizawa 1971)."""

import heapq
from collections import defaultdict
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from stackquarry.operators.ranking import top_per_group


def max_weight_matching(
    df: DataFrame,
    group_col: str,
    left_col: str,
    right_col: str,
    weight_col: str,
    n_few: int,
) -> DataFrame:
    """Return the rows that form a maximum-weight one-to-one matching of ``left_col`` to ``right_col`` in each group.

    ``left_col`` must have at most ``n_few`` distinct values. Only the top ``n_few`` edges of each are needed, since
    the other left nodes cannot take them all, so task input does not grow with the cardinality of ``right_col``.
    """

    def match_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([(left_col, "ascending"), (right_col, "ascending")])
        edges = list(
            zip(
                *(
                    table[name].to_pylist()
                    for name in (left_col, right_col, weight_col)
                ),
                strict=True
            )
        )
        matching = solve_max_weight_matching(edges)
        return table.filter([matching.get(left) == right for left, right, _ in edges])

    candidates = top_per_group(
        df, [group_col, left_col], [desc(weight_col), right_col], n_few
    ).drop("rank")
    return candidates.groupBy(group_col).applyInArrow(
        match_group, df.schema.toNullable()
    )


def solve_max_weight_matching(
    edges: Iterable[tuple[Hashable, Hashable, float]],
) -> dict:
    """Return a maximum-weight matching of ``(left, right, weight)`` edges as a mapping from left to right nodes."""
    adjacency = defaultdict(dict)
    potentials = defaultdict(float)
    right_to_left = {}
    left_to_right = {}
    for left, right, weight in edges:
        # Give each left node its own zero-weight dummy node so that it can stay unmatched.
        adjacency[left] |= {(True, right): weight, (False, left): 0.0}
    for source in adjacency:
        heap, visited, left, path_cost = [], {}, source, 0.0
        while True:
            for right, weight in adjacency[left].items():
                heapq.heappush(
                    heap, (path_cost - weight + potentials[right], right, left)
                )
            while heap[0][1] in visited:
                heapq.heappop(heap)
            distance, right, left = heapq.heappop(heap)
            visited[right] = left, distance
            if right not in right_to_left:
                break
            left = right_to_left[right]
            path_cost = distance + adjacency[left][right] - potentials[right]
        for node, (_, node_distance) in visited.items():
            potentials[node] += distance - node_distance
        while right is not None:
            left = right_to_left[right] = visited[right][0]
            left_to_right[left], right = right, left_to_right.get(left)
    return {left: right for left, (is_real, right) in left_to_right.items() if is_real}
