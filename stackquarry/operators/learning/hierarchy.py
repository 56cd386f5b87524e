"""Hierarchical density-based clustering with noise, after HDBSCAN (Campello et al., PAKDD 2013).

The mutual reachability distance of two vectors is the maximum of their distance and their two *core distances*, the
distances to their k-th nearest neighbours. The spanning forest of the neighbour graph under this metric is cut at a
fixed number of levels. Only each level's large components are collected to the driver, which selects the most stable.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    conv,
    greatest,
    lit,
    lpad,
    percentile_approx,
    posexplode,
    sqrt,
)

from stackquarry.operators.graphs.forest import edge_components, spanning_forest
from stackquarry.operators.itemsets import MinSupport
from stackquarry.operators.joins import skew_join
from stackquarry.operators.neighbors.approximate import approximate_neighbors
from stackquarry.operators.ranking import with_row_number
from stackquarry.runtime.sizing import collect_bounded
from stackquarry.runtime.workspace import checkpoint, store

N_LEVELS = 32
MAX_COMPONENTS = 1_000_000
# Points that join a cluster only in this final fraction of its stability are treated as noise.
_FRINGE = 0.1


class _ClusterNode(NamedTuple):
    """A cluster's cumulative stability at each ``level`` and ``component``, and its best selection of subclusters."""

    life: list[tuple[float, int, str]]
    of_parts: float
    parts: list[tuple[int, str]]

    @property
    def stability(self) -> float:
        return self.life[-1][0] if self.life else 0.0

    def best_choice(self) -> tuple[float, list[tuple[int, str]]]:
        if self.stability < self.of_parts:
            return self.of_parts, self.parts
        return self.stability, [
            next(
                entry[1:]
                for entry in self.life
                if entry[0] >= (1 - _FRINGE) * self.stability
            )
        ]


def cluster_by_density(
    vectors: DataFrame, min_size: MinSupport, n_core: int = 5, n_neighbors: int = 15
) -> DataFrame:
    """Return each string ``id`` with its ``core_distance`` and ``cluster`` (smallest member id, or null for noise).

    Distances are Euclidean between L2-normalized vectors. Identical vectors are deduplicated and share one result,
    so duplicates alone cannot form a cluster. ``min_size`` sets the minimum number of distinct vectors per cluster.
    """
    deduplicated = store(vectors.groupBy("vector").agg(F.min("id").alias("name")))
    n_distinct = deduplicated.count()
    short_ids = _assign_short_ids(deduplicated.select("name").distinct(), n_distinct)
    points = store(deduplicated.join(short_ids, "name", "left").select("vector", "id"))
    distance = sqrt(greatest(2 - 2 * F.round("similarity", 9), lit(1e-12))).alias(
        "distance"
    )
    knn = store(
        approximate_neighbors(points, n_neighbors).select(
            "query", "neighbor", "rank", distance
        )
    )
    core_distances = (
        knn.filter(col("rank") <= n_core)
        .groupBy("query")
        .agg(F.max("distance").alias("core_distance"))
    )
    pairs = skew_join(
        knn.join(core_distances, "query"),
        core_distances.toDF("neighbor", "other_core"),
        "neighbor",
    )
    edges = pairs.select(
        "query", "neighbor", greatest("distance", "core_distance", "other_core")
    )
    labels = extract_clusters(
        spanning_forest(edges.toDF("left", "right", "weight")),
        min_size.min_count(n_distinct),
    )
    labels = skew_join(
        labels.toDF("query", "id"), short_ids.toDF("cluster", "id"), "id"
    ).drop("id")
    results = points.withColumnRenamed("id", "query").join(
        core_distances, "query", "left"
    )
    results = results.join(labels, "query", "left")
    return skew_join(vectors, results, "vector").select(
        "id", "cluster", "core_distance"
    )


def _assign_short_ids(names: DataFrame, n_names: int) -> DataFrame:
    """Map each ``name`` to a short, order-preserving ``id``, used as its surrogate key in all edges and levels."""
    short_id = lpad(
        conv(col("id").cast("string"), 10, 36), len(np.base_repr(n_names, 36)), "0"
    )
    return store(
        with_row_number(names, ["name"], "id").select("name", short_id.alias("id"))
    )


def extract_clusters(forest: DataFrame, min_size: int) -> DataFrame:
    """Return the ``cluster`` of each non-noise ``name``, given a spanning forest with positive weights."""
    forest = checkpoint(forest)
    min_cut, max_cut = forest.agg(
        percentile_approx("weight", 0.01), F.max("weight")
    ).first()
    # The last cut is exactly the maximum weight, so the top level contains the whole forest.
    cuts = np.unique(np.geomspace(min_cut or 1, max_cut or 1, N_LEVELS)).tolist()
    edges = forest.select("*", posexplode(lit(cuts)).alias("level", "cut")).filter(
        col("weight") <= col("cut")
    )
    members = edge_components(edges.withColumn("program", col("level").cast("string")))
    members = members.filter(col("component_size") >= min_size).withColumn(
        "level", col("program").cast("int")
    )
    members = checkpoint(members.drop("program"))

    parents = members.select(
        (col("level") - 1).alias("level"), "name", col("component").alias("parent")
    )
    tree = members.filter(col("name") == col("component")).join(
        parents, ["level", "name"], "left"
    )
    selected = _select_stable_clusters(
        collect_bounded(tree, MAX_COMPONENTS, "components of all levels"), cuts
    )
    clusters = forest.sparkSession.createDataFrame(
        selected, "level int, component string"
    )
    return members.join(broadcast(clusters), clusters.columns).select(
        "name", col("component").alias("cluster")
    )


def _select_stable_clusters(
    components: list[Row], cuts: list[float]
) -> list[tuple[int, str]]:
    """Return the level and name of each selected cluster.

    Stability is a cluster's size summed over the densities (inverse distances) at which it exists. A cluster is
    selected unless its best subclusters are more stable in total. A single root is selected only if it never splits.
    """

    def merge_nodes(nodes: list[_ClusterNode]) -> _ClusterNode:
        choices = [node.best_choice() for node in nodes]
        return _ClusterNode(
            [],
            sum(value for value, _ in choices),
            [part for _, parts in choices for part in parts],
        )

    density_spans = -np.diff(1 / np.array(cuts), append=0)
    children_by_parent = defaultdict(list)
    for row in sorted(components, key=lambda row: (row.level, row.component)):
        children = children_by_parent[row.level, row.component]
        node = children[0] if len(children) == 1 else merge_nodes(children)
        node.life.append(
            (
                node.stability + row.component_size * density_spans[row.level],
                row.level,
                row.component,
            )
        )
        children_by_parent[row.level + 1, row.parent].append(node)
    roots = children_by_parent[len(cuts), None]
    return (len(roots) == 1 and roots[0].parts) or merge_nodes(roots).parts
