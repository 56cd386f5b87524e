"""Connected components, treating edges as undirected."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from stackquarry.operators.graphs.batching import (
    LINKS_PER_TASK,
    resolved_edges,
    index_links,
    resource_links,
    solve_small_graphs,
)
from stackquarry.operators.joins import skew_join
from stackquarry.runtime.workspace import checkpoint

_SCHEMA = "program string, name string, component string, component_size bigint"


def connected_components(
    resources: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each node's ``component``, identified by its smallest node name, and ``component_size``."""
    links = resource_links(resources)
    batch_results, large_graphs = solve_small_graphs(
        links, _solve_batch, _SCHEMA, links_per_task
    )
    if large_graphs is None:
        return batch_results
    edges = checkpoint(_symmetrize_edges(resolved_edges(large_graphs)))
    nodes = (
        large_graphs.select("program", col("source").alias("name"))
        .distinct()
        .withColumn("label", col("name"))
    )
    labelled = checkpoint(
        _relabel(nodes, "label", _contract_components(edges, links_per_task, seed=0))
    )
    components = labelled.groupBy("program", "label").agg(
        F.min("name").alias("component"), count("*").alias("component_size")
    )
    return batch_results.unionByName(
        skew_join(labelled, components, ["program", "label"]).drop("label")
    )


def _contract_components(edges: DataFrame, links_per_task: int, seed: int) -> DataFrame:
    """Assign each ``name`` in a symmetric edge list a ``label`` that identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the node with the
    lowest hash among itself and its neighbours. Any graph, even a long chain, shrinks by a constant factor per
    iteration until it fits in a single task.
    """
    batch_results, large_graphs = solve_small_graphs(
        edges, _solve_batch, _SCHEMA, links_per_task
    )
    labels = batch_results.select("program", "name", col("component").alias("label"))
    if large_graphs is None:
        return labels
    source_key, target_key = (
        struct(xxhash64(endpoint, lit(seed)), col(endpoint).alias("label"))
        for endpoint in ("source", "target")
    )
    min_keys = large_graphs.groupBy("program", col("source").alias("name")).agg(
        F.min(least(source_key, target_key)).alias("choice")
    )
    representatives = checkpoint(min_keys.select("program", "name", "choice.label"))
    canonical_edges = large_graphs.filter(col("source") < col("target"))
    contracted = checkpoint(
        _symmetrize_edges(
            _relabel(
                _relabel(canonical_edges, "source", representatives),
                "target",
                representatives,
            )
        )
    )
    return checkpoint(
        labels.unionByName(
            _relabel(
                representatives,
                "label",
                _contract_components(contracted, links_per_task, seed + 1),
            )
        )
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = stack(lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    return (
        edges.filter(col("source") != col("target"))
        .select("program", both_directions)
        .distinct()
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each name in ``column`` with its label, leaving unmatched names unchanged."""
    lookup = labels.select(
        "program", col("name").alias(column), col("label").alias("_label")
    )
    joined = skew_join(df, lookup, ["program", column], "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def find_component_roots(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each node's component root using vectorised union-find.

    Each iteration attaches the larger of an edge's two roots to the smaller and applies path compression, until
    both endpoints of every edge share a root.
    """
    roots = np.arange(n_nodes)
    while not np.array_equal(
        source_roots := roots[sources], target_roots := roots[targets]
    ):
        np.minimum.at(
            roots,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _solve_batch(links: pa.Table) -> pa.Table:
    graph = index_links(links)
    is_resolved = graph.targets >= 0
    roots = find_component_roots(
        graph.nodes.num_rows, graph.sources[is_resolved], graph.targets[is_resolved]
    )
    return pa.table(
        {
            "program": graph.nodes["program"],
            "name": graph.nodes["source"],
            "component": graph.nodes["source"].take(roots),
            "component_size": np.bincount(roots)[roots],
        }
    )
