"""Minimum spanning forest of a weighted graph, using Borůvka's algorithm.

The minimum-weight edge leaving a tree always belongs to the forest. In each iteration all trees select that edge and
merge, which at least halves the number of trees. Once the edges between trees fit in a single task, that task runs
the remaining iterations locally.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    stack,
    struct,
)

from stackquarry.operators.graphs.batching import LINKS_PER_TASK
from stackquarry.operators.graphs.components import (
    connected_components,
    find_component_roots,
)
from stackquarry.operators.joins import skew_join, union_all
from stackquarry.runtime.workspace import checkpoint, store


def spanning_forest(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the minimum spanning forest as ``weight``, ``left`` and ``right``, with ``left < right``.

    Edge direction, self-loops and duplicates are ignored. Ties are broken by node name, so the result is unique.
    """
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    crossing = edges.select("left", "right", struct("weight", *endpoints).alias("edge"))
    forest = []
    while True:
        crossing = (
            crossing.filter(col("left") != col("right"))
            .groupBy(*endpoints)
            .agg(F.min("edge").alias("edge"))
        )
        if (crossing := store(crossing)).count() <= edges_per_task:
            final_edges = crossing.groupBy().applyInArrow(
                _finish, crossing.schema.toNullable()
            )
            return union_all([*forest, final_edges]).select("edge.*")
        edges_by_tree = crossing.withColumn(
            "tree", explode(array("left", "right"))
        ).groupBy("tree")
        min_edges = edges_by_tree.agg(
            F.min(struct("edge", "left", "right")).alias("pick")
        )
        forest.append(checkpoint(min_edges.select("pick.*").distinct()))
        components = checkpoint(
            edge_components(forest[-1].withColumn("program", lit("")), edges_per_task)
        )
        for endpoint in "left", "right":
            crossing = skew_join(
                crossing,
                components.select(col("name").alias(endpoint), "component"),
                endpoint,
            )
            crossing = crossing.withColumn(endpoint, col("component")).drop("component")


def edge_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Run :func:`connected_components` on a ``left``–``right`` edge list, with one graph per ``program``."""
    adjacency = stack(lit(2), "left", array("right"), "right", array("left")).alias(
        "name", "refs"
    )
    return connected_components(edges.select("program", adjacency), 2 * edges_per_task)


def _finish(crossing: pa.Table) -> pa.Table:
    sort_keys = [(f"edge.{name}", "ascending") for name in ("weight", "left", "right")]
    crossing = crossing.take(pc.sort_indices(crossing.flatten(), sort_keys))
    names = pa.chunked_array(crossing["left"].chunks + crossing["right"].chunks)
    endpoints = (
        pc.rank(names, tiebreaker="dense").to_numpy().astype(np.int64).reshape(2, -1)
    )
    n_trees = endpoints.max() + 1
    is_selected = np.zeros(len(crossing), bool)
    while (candidates := np.flatnonzero(endpoints[0] != endpoints[1])).size:
        min_edges = candidates[
            np.unique(endpoints[:, candidates].T, return_index=True)[1] // 2
        ]
        is_selected[min_edges] = True
        endpoints = find_component_roots(n_trees, *endpoints[:, min_edges])[endpoints]
    return crossing.filter(is_selected)
