"""Compute the longest path from each node and detect nodes that can reach a cycle.

Links in this module have a ``length``. A node's depth is the maximum, over its links, of the link length plus the
target's depth. A link with a null target represents a complete path of known length; any other link is *open*.
A node is *settled* once its depth is final.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from stackquarry.operators.graphs.batching import (
    LINKS_PER_TASK,
    resolved_edges,
    index_links,
    resource_links,
    solve_small_graphs,
)
from stackquarry.operators.joins import skew_join, union_all
from stackquarry.runtime.sizing import broadcast_if_small
from stackquarry.runtime.workspace import checkpoint

_SCHEMA = "program string, name string, depth int"
# Cap lengths, which double per iteration around a cycle. No real path reaches the cap, since depths are 32-bit.
_MAX_PATH_LENGTH = 2**31 - 1
_MAX_PENDING_RESULTS = 32
_EXTRA_LEVELS_PER_REWRITE = 8


def longest_paths(
    resources: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each node's ``depth``, which is null if and only if ``reaches_cycle`` is true."""
    links = resource_links(resources).withColumn(
        "length", col("target").isNotNull().cast("bigint")
    )
    batch_results, large_graphs = solve_small_graphs(
        links, _solve_batch, _SCHEMA, links_per_task
    )
    results = [batch_results]
    if large_graphs is not None:
        zero_length_paths = large_graphs.select(
            "program", "source", lit(0).alias("length")
        )
        large_graphs = checkpoint(
            _longest_links(union_all([resolved_edges(large_graphs), zero_length_paths]))
        )
    n_levels = 0
    while large_graphs is not None:
        n_levels += _EXTRA_LEVELS_PER_REWRITE
        settled, large_graphs = _reduce_graph(large_graphs, n_levels)
        results.append(settled)
        if large_graphs is not None:
            batch_results, large_graphs = solve_small_graphs(
                large_graphs, _solve_batch, _SCHEMA, links_per_task
            )
            results.append(batch_results)
        if len(results) > _MAX_PENDING_RESULTS:
            results = [checkpoint(union_all(results))]
    return union_all(results).withColumn("reaches_cycle", col("depth").isNull())


def _longest_links(links: DataFrame) -> DataFrame:
    return links.groupBy("program", "source", "target").agg(
        F.max("length").alias("length")
    )


def _reduce_graph(
    links: DataFrame, n_levels: int
) -> tuple[DataFrame, DataFrame | None]:
    """Run one distributed iteration, returning the settled nodes and the remaining links, if any.

    A link to a settled node becomes a complete path, and a link to a node with one open link bypasses that node
    (pointer jumping). The number of links therefore never grows, and a chain takes a logarithmic number of
    iterations. Pointer jumping helps little when most nodes branch, so in that case up to ``n_levels`` more levels
    are settled before the links are rewritten.
    """
    is_open = col("target").isNotNull()
    nodes = checkpoint(
        links.groupBy("program", col("source").alias("name")).agg(
            F.max(when(~is_open, col("length"))).alias("known_depth"),
            count("target").alias("n_open"),
            F.max("target").alias("next_target"),
            F.max(when(is_open, col("length"))).alias("next_length"),
        )
    )
    is_settled = col("n_open") == 0
    depth = when(is_settled, col("known_depth")).cast("int").alias("depth")
    n_settled, n_chained, n_nodes = nodes.agg(
        count_if(is_settled), count_if(col("n_open") == 1), count("*")
    ).first()
    if not n_settled:
        # Every node depends on another unsettled node, so they all reach a cycle.
        return nodes.select("program", "name", depth), None
    if 2 * (n_settled + n_chained) < n_nodes:
        newly_settled = _resolve_levels(links, nodes, n_levels)
        nodes = checkpoint(
            union_all(
                [
                    nodes.join(newly_settled, ["program", "name"], "left_anti"),
                    newly_settled,
                ]
            )
        )
        links = skew_join(
            links,
            newly_settled.select("program", col("name").alias("source")),
            ["program", "source"],
            "left_anti",
        )

    # Apply pointer jumping first, since a rewritten link may point to a settled node that is about to be removed.
    contracted = _contract_nodes(
        links.filter(is_open), nodes.filter(col("n_open") == 1)
    )
    known_paths = (
        nodes.filter(~is_settled)
        .select("program", "name", "known_depth")
        .toDF("program", "source", "length")
    )
    remaining = _longest_links(
        union_all([_contract_nodes(contracted, nodes.filter(is_settled)), known_paths])
    )
    return nodes.filter(is_settled).select("program", "name", depth), checkpoint(
        remaining
    )


def _resolve_levels(links: DataFrame, nodes: DataFrame, n_levels: int) -> DataFrame:
    """Settle up to ``n_levels`` more topological levels and return their nodes.

    Only the frontier and the partially processed nodes are carried between iterations.
    """
    sources = nodes.select("program", "name", "n_open", "known_depth")
    incoming = checkpoint(
        skew_join(
            links.dropna().withColumnRenamed("source", "name"),
            sources,
            ["program", "name"],
        )
    )
    frontier = nodes.filter(col("n_open") == 0)
    pending = []
    levels = []
    for _ in range(n_levels):
        targets = broadcast_if_small(
            frontier.select("program", "name", "known_depth").toDF(
                "program", "target", "below"
            )
        )
        depth = greatest("known_depth", col("length") + col("below")).alias(
            "known_depth"
        )
        updates = skew_join(incoming, targets, ["program", "target"])
        updates = updates.select(
            "program", "name", "n_open", depth, lit(1).alias("n_done")
        )
        visited = union_all([updates, *pending]).groupBy("program", "name", "n_open")
        visited = checkpoint(
            visited.agg(
                F.max("known_depth").alias("known_depth"),
                F.sum("n_done").alias("n_done"),
            )
        )
        is_done = col("n_done") == col("n_open")
        frontier = visited.filter(is_done)
        pending = [visited.filter(~is_done)]
        levels.append(frontier)
        if frontier.isEmpty():
            break
    return checkpoint(
        union_all(levels).drop("n_done").withColumn("n_open", lit(0)).hint("rebalance")
    )


def _contract_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each link to one of ``nodes`` with that node's outgoing links, summing the lengths.

    Each of ``nodes`` must have at most one open link.
    """

    def extend_link(target: Column, length_column: str) -> Column:
        total_length = least(col("length") + col(length_column), lit(_MAX_PATH_LENGTH))
        return struct(target.alias("target"), total_length.alias("length"))

    replacements = array(
        when(col("n_open").isNull(), struct("target", "length")).otherwise(
            extend_link(lit(None), "known_depth")
        ),
        when(col("n_open") == 1, extend_link(col("next_target"), "next_length")),
    )
    joined = skew_join(
        links, nodes.withColumnRenamed("name", "target"), ["program", "target"], "left"
    )
    return joined.select("program", "source", inline(array_compact(replacements)))


def _solve_batch(links: pa.Table) -> pa.Table:
    """Compute depths level by level in reverse topological order. Nodes that reach a cycle get a null depth."""
    graph = index_links(links)
    n_nodes = graph.nodes.num_rows
    lengths = links["length"].to_numpy()
    is_complete = links["target"].is_null().to_numpy()
    depths = np.zeros(n_nodes, np.int64)
    np.maximum.at(depths, graph.sources[is_complete], lengths[is_complete])

    target_order = np.argsort(graph.targets)
    starts = np.searchsorted(graph.targets[target_order], np.arange(n_nodes + 1))
    n_open = np.bincount(graph.sources[graph.targets >= 0], minlength=n_nodes)
    frontier = np.flatnonzero(n_open == 0)
    while frontier.size:
        n_incoming = starts[frontier + 1] - starts[frontier]
        offsets = np.repeat(starts[frontier + 1] - n_incoming.cumsum(), n_incoming)
        incoming = target_order[offsets + np.arange(len(offsets))]
        sources = graph.sources[incoming]
        np.maximum.at(
            depths, sources, depths[graph.targets[incoming]] + lengths[incoming]
        )
        np.subtract.at(n_open, sources, 1)
        frontier = np.unique(sources[n_open[sources] == 0])
    depth = pa.array(depths.astype(np.int32), mask=n_open > 0)
    return pa.table(
        {
            "program": graph.nodes["program"],
            "name": graph.nodes["source"],
            "depth": depth,
        }
    )
