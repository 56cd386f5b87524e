"""Connected components using distributed union-find.

Each task runs union-find on its own edges. A node seen by several tasks links their local roots, and those links
form the edges of a contracted graph. Roots are chosen by a new random priority each round, so any graph, even a
long chain, shrinks by a constant fraction of its nodes per round (Bögeholz, Brand and Todor, ICDE 2020).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, min_by, xxhash64

from stackquarry.llm.batches import group_by_size
from stackquarry.llm.tables import checkpoint_and_release_shuffles
from stackquarry.operators.joins import skew_join

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each node ``id`` with a ``component``, which is the id of one of that component's members.

    ``edges`` has the columns ``left`` and ``right`` and should already be materialized.
    """
    n_tasks = edges.count() // edges_per_task + 1
    priorities = [
        xxhash64(lit(seed), side).alias(f"{side}_turn") for side in ("left", "right")
    ]
    edges = edges.select("left", "right", *priorities)
    # Co-locating a node's edges helps but is not required, so AQE is free to split those of a high-degree node.
    rebalanced = edges.withColumn("later", greatest("left_turn", "right_turn")).hint(
        "rebalance", n_tasks, "later"
    )
    partitioned = edges.repartition(1) if n_tasks == 1 else rebalanced
    forest = checkpoint_and_release_shuffles(
        partitioned.mapInArrow(
            partial(_union_find, edges_per_task), "id bigint, component bigint"
        )
    )
    if n_tasks == 1:
        return forest

    parents = checkpoint_and_release_shuffles(
        forest.groupBy("id").agg(
            min_by("component", xxhash64(lit(seed), "component")).alias("root")
        )
    )
    root_links = skew_join(forest, parents, "id").filter(
        col("component") != col("root")
    )
    contracted_edges = checkpoint_and_release_shuffles(
        root_links.select(
            col("component").alias("left"), col("root").alias("right")
        ).distinct()
    )
    root_components = connected_components(
        contracted_edges, edges_per_task, seed + 1
    ).withColumnRenamed("id", "root")
    labelled = skew_join(parents, root_components, "root", "left")
    return checkpoint_and_release_shuffles(
        labelled.select("id", coalesce("component", "root").alias("component"))
    )


def _union_find(
    edges_per_task: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hook each edge's higher-hash root under the lower one and compress paths, until its endpoints share a root."""
    for batch_group in group_by_size(batches, len, edges_per_task):
        edges = pa.Table.from_batches(batch_group)
        ids = np.concatenate([edges["left"].to_numpy(), edges["right"].to_numpy()])
        priorities = np.concatenate(
            [edges["left_turn"].to_numpy(), edges["right_turn"].to_numpy()]
        )
        # The hash is a bijection on 64-bit integers, so a priority uniquely identifies a node.
        _, first_indices, node_indices = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        endpoints = node_indices.reshape(2, -1)
        parents = np.arange(len(first_indices))
        while not np.array_equal(*(roots := parents[endpoints])):
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            while not np.array_equal(parents, grandparents := parents[parents]):
                parents = grandparents
        yield pa.record_batch(
            {"id": ids[first_indices], "component": ids[first_indices][parents]}
        )
