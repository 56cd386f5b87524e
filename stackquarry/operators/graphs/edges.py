"""Resolve resource references into typed edges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, greatest, least, lit

from stackquarry.operators.graphs.batching import (
    LINKS_PER_TASK,
    index_links,
    resource_links,
    solve_small_graphs,
)
from stackquarry.operators.joins import skew_join

_SCHEMA = """program string, source string, target string, source_type string, solution string,
             target_type string, resolved boolean, mutual boolean"""


def resolve_references(
    resources: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return one row per reference from a ``source`` to a ``target``, excluding self-references.

    ``resources`` must include the alias columns. A reference is an edge if it is ``resolved`` within its program,
    and is ``mutual`` if the reverse edge also exists. ``source_type`` and ``target_type`` hold each endpoint's
    ``shared_type``, and ``solution`` comes from the source.
    """
    links = resource_links(
        resources, col("shared_type").alias("source_type"), col("solution")
    )
    batch_results, large_graphs = solve_small_graphs(
        links, _resolve_batch, _SCHEMA, links_per_task
    )
    return (
        batch_results
        if large_graphs is None
        else batch_results.unionByName(_resolve_distributed(large_graphs))
    )


def _resolve_distributed(links: DataFrame) -> DataFrame:
    edge_keys = ["program", least("source", "target"), greatest("source", "target")]
    nodes = (
        links.select("program", "source", "source_type")
        .toDF("program", "target", "target_type")
        .distinct()
    )
    references = links.filter(col("target").isNotNull()).distinct()
    joined = skew_join(
        references,
        nodes.withColumn("resolved", lit(True)),
        ["program", "target"],
        "left",
    )
    # Detect reverse edges with a window to avoid another join. Each window partition has at most two rows.
    return joined.fillna(False).withColumn(
        "mutual", count("*").over(Window.partitionBy(*edge_keys)) > 1
    )


def _resolve_batch(links: pa.Table) -> pa.Table:
    links = links.group_by(links.column_names, use_threads=False).aggregate([])
    nodes, sources, targets = index_links(links)
    is_resolved = targets >= 0
    edge_ids = sources * nodes.num_rows + targets
    reverse_edge_ids = targets * nodes.num_rows + sources
    references = (
        links.append_column(
            "target_type",
            nodes["source_type"].take(pa.array(targets, mask=~is_resolved)),
        )
        .append_column("resolved", pa.array(is_resolved))
        .append_column(
            "mutual",
            pa.array(is_resolved & np.isin(reverse_edge_ids, edge_ids[is_resolved])),
        )
    )
    return references.filter(links["target"].is_valid())
