"""Dependency cycle detection: strongly connected components (SCCs), computed by trimming and colouring.

An edge whose source has no incoming edges, or whose target has no outgoing edges, cannot be on a cycle and is
trimmed. Nodes are then given random priorities and two colours each: the node with the lowest priority value among
their ancestors, and likewise among their descendants. A node whose two colours match belongs to that colour's SCC.
An edge between differently coloured nodes cannot be on a cycle either, so each iteration also splits the remaining
graph into small subgraphs.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from stackquarry.operators.graphs.batching import (
    LINKS_PER_TASK,
    index_links,
    resource_links,
    solve_small_graphs,
)
from stackquarry.operators.joins import skew_join, union_all
from stackquarry.runtime.workspace import checkpoint, store

_SCHEMA = "program string, name string, cycle string, cycle_size bigint"


def strongly_connected_components(
    resources: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each node on a cycle with its SCC (``cycle``, identified by its smallest node name) and ``cycle_size``."""
    results = []
    links = resource_links(resources).dropna()
    for seed in count():
        batch_results, large_graphs = solve_small_graphs(
            links, _solve_batch, _SCHEMA, links_per_task
        )
        results.append(batch_results)
        if large_graphs is None:
            return union_all(results)
        components, links = _extract_components(_trim(large_graphs.distinct()), seed)
        results.append(components)


def _trim(edges: DataFrame) -> DataFrame:
    for endpoint, opposite in ("target", "source"), ("source", "target"):
        valid_endpoints = edges.select(
            "program", col(opposite).alias(endpoint)
        ).distinct()
        edges = checkpoint(
            skew_join(edges, valid_endpoints, ["program", endpoint], "left_semi")
        )
    return edges


def _extract_components(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one distributed iteration, returning the SCCs found and the edges that may belong to other SCCs."""
    colour_aggs = [
        F.min(when(col("is_forward") == direction, col("colour.name")))
        for direction in (True, False)
    ]
    nodes = checkpoint(
        _propagate_colours(edges, seed)
        .groupBy("program", "name")
        .agg(array(*colour_aggs).alias("colours"))
    )
    is_assigned = col("colours")[0] == col("colours")[1]
    members = nodes.filter(is_assigned)
    component_keys = ["program", "colours"]
    components = members.groupBy(*component_keys).agg(
        F.min("name").alias("cycle"), F.count("*").alias("cycle_size")
    )
    components = components.filter(col("cycle_size") > 1)

    unassigned = nodes.filter(~is_assigned)
    remaining_edges = skew_join(
        edges, unassigned.withColumnRenamed("name", "source"), ["program", "source"]
    )
    remaining_edges = skew_join(
        remaining_edges,
        unassigned.withColumnRenamed("name", "target"),
        [*component_keys, "target"],
        "left_semi",
    )
    return skew_join(members, components, component_keys).drop("colours"), store(
        remaining_edges.drop("colours")
    )


def _propagate_colours(edges: DataFrame, seed: int) -> DataFrame:
    """Propagate each node's ``colour`` forwards and backwards along the edges until convergence.

    Each node also reads the colour of the node its own colour refers to (pointer jumping), so long cycles converge
    in few iterations.
    """
    both_directions = stack(
        lit(2), lit(True), "source", "target", lit(False), "target", "source"
    )
    arcs = edges.select("program", both_directions.alias("is_forward", "giver", "name"))
    node_keys = ["program", "is_forward", "name"]
    colours = arcs.select(
        "program", "is_forward", explode(array("giver", "name")).alias("name")
    ).distinct()
    colours = checkpoint(
        colours.withColumn(
            "colour", struct(xxhash64("name", lit(seed)).alias("turn"), "name")
        )
    )
    while True:
        shortcuts = colours.select(*node_keys, col("colour.name").alias("giver"))
        sender_colours = colours.select(*node_keys, "colour").withColumnRenamed(
            "name", "giver"
        )
        messages = skew_join(
            arcs.unionByName(shortcuts),
            sender_colours,
            ["program", "is_forward", "giver"],
        )
        messages = union_all([messages, colours.withColumn("before", col("colour"))])
        # Use store() because a checkpoint would retain the plan's size estimate, which every self-join squares.
        colours = store(
            messages.groupBy(*node_keys).agg(
                *(F.min(name).alias(name) for name in ("colour", "before"))
            )
        )
        if colours.filter(col("colour") != col("before")).isEmpty():
            return colours


def _solve_batch(links: pa.Table) -> pa.Table:
    graph = index_links(links)
    n_nodes = graph.nodes.num_rows
    rng = np.random.default_rng(0)
    edges = np.stack([graph.sources, graph.targets])[:, graph.targets >= 0]
    scc_ids = np.arange(n_nodes)
    while edges.size:
        edges = edges[:, np.isin(edges[0], edges[1]) & np.isin(edges[1], edges[0])]
        priorities = rng.permutation(n_nodes)
        forward = _min_upstream_priority(priorities, *edges)
        backward = _min_upstream_priority(priorities, *edges[::-1])
        members = np.flatnonzero(forward == backward)
        min_id_by_colour = np.full(n_nodes, n_nodes)
        np.minimum.at(min_id_by_colour, forward[members], scc_ids[members])
        scc_ids[members] = min_id_by_colour[forward[members]]
        has_same_colours = np.equal(*forward[edges]) & np.equal(*backward[edges])
        edges = edges[:, has_same_colours & (forward != backward)[edges[0]]]
    sizes = np.bincount(scc_ids)[scc_ids]
    names = graph.nodes["source"]
    columns = {
        "program": graph.nodes["program"],
        "name": names,
        "cycle": names.take(scc_ids),
        "cycle_size": sizes,
    }
    return pa.table(columns).filter(sizes > 1)


def _min_upstream_priority(
    priorities: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the minimum priority value over each node and its ancestors."""
    node_by_priority = np.argsort(priorities)
    colours = priorities
    previous = None
    while not np.array_equal(colours, previous):
        previous = colours
        colours = colours[node_by_priority[colours]]
        np.minimum.at(colours, targets, previous[sources])
    return colours
