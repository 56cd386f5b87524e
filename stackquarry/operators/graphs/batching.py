"""Batch small graphs into tasks and split off graphs that are too large for a single task.

Nearly all programs have only a few resources, so running a distributed iteration per hop would cost far more than
the computation itself. These functions operate on *links*: rows of ``program``, ``source`` and a nullable
``target``, in which every node appears as a source at least once.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    pmod,
    xxhash64,
)

from stackquarry.functions.arrays import coalesce_to_empty
from stackquarry.operators.joins import skew_join
from stackquarry.runtime.sizing import broadcast_if_small

LINKS_PER_TASK = 500_000
# A task processes its batches sequentially, so this determines its memory use unless a single program has more links.
LINKS_PER_BATCH = 25_000


class IndexedLinks(NamedTuple):
    """A batch of links encoded as integer node indices.

    ``nodes`` holds one link row per node, sorted by program and name. ``sources`` and ``targets`` hold each link's
    endpoints as indices into ``nodes``, with -1 for a null or unresolved target.
    """

    nodes: pa.Table
    sources: np.ndarray
    targets: np.ndarray


def referenced_names() -> Column:
    """Return the distinct names a resource references, excluding nulls and self-references."""
    return array_except(coalesce_to_empty("refs"), array("name", lit(None)))


def resource_links(resources: DataFrame, *attributes: Column) -> DataFrame:
    """Explode resources into links with the given source ``attributes``. Links may be duplicated or unresolved."""
    targets = explode_outer(referenced_names()).alias("target")
    return resources.select(
        "program", col("name").alias("source"), targets, *attributes
    )


def resolved_edges(links: DataFrame) -> DataFrame:
    """Keep links whose target is a node in the same program."""
    nodes = links.select("program", col("source").alias("target")).distinct()
    return skew_join(links, nodes, ["program", "target"])


def solve_small_graphs(
    links: DataFrame,
    solve: Callable[[pa.Table], pa.Table],
    schema: str,
    links_per_task: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Apply ``solve`` to batches of complete programs, each program having at most ``links_per_task`` links.

    Returns the output of ``solve`` and the links of the oversized programs, or ``None`` if there are none.
    """
    link_counts = links.groupBy("program").agg(count("*").alias("n"))
    is_large = col("n") > links_per_task
    n_links, n_large = link_counts.agg(F.sum("n"), count_if(is_large)).first()
    small_graphs, large_graphs = links, None
    if n_large:
        large_programs = broadcast_if_small(
            link_counts.filter(is_large).select("program")
        )
        small_graphs, large_graphs = (
            skew_join(links, large_programs, "program", how)
            for how in ("left_anti", "left_semi")
        )
    n_batches = (n_links or 0) // min(links_per_task, LINKS_PER_BATCH) + 1
    n_batches = max(links.sparkSession.sparkContext.defaultParallelism, n_batches)
    batches = small_graphs.withColumn(
        "batch", pmod(xxhash64("program"), lit(n_batches))
    ).groupBy("batch")
    return (
        batches.applyInArrow(lambda batch: solve(batch.drop_columns("batch")), schema),
        large_graphs,
    )


def index_links(links: pa.Table) -> IndexedLinks:
    """Encode the node names in a batch of links as integer indices."""
    n_links = links.num_rows
    names = pa.chunked_array(links["source"].chunks + links["target"].chunks)
    name_ranks = pc.rank(names, tiebreaker="dense").to_numpy().astype(np.int64)
    program_ranks = (
        pc.rank(links["program"], tiebreaker="dense").to_numpy().astype(np.int64)
    )
    keys = np.tile(program_ranks, 2) * (2 * n_links + 1) + name_ranks
    node_keys, first_rows, sources = np.unique(
        keys[:n_links], return_index=True, return_inverse=True
    )
    candidates = np.minimum(
        np.searchsorted(node_keys, keys[n_links:]), len(node_keys) - 1
    )
    targets = np.where(node_keys[candidates] == keys[n_links:], candidates, -1)
    return IndexedLinks(links.take(first_rows), sources, targets)
