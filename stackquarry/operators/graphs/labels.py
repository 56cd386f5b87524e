"""Weisfeiler-Lehman signatures (Shervashidze et al., JMLR 2011), which hash a graph's node types and structure.

Each iteration combines a node's label with the multisets of its successors' and predecessors' labels. The standard
method sorts and hashes each neighbour list. This implementation instead represents a multiset as the sum of its
members' 128-bit hashes. Partial sums can be merged in any order, so high-degree nodes and very large programs never
need to be collected in one place. The batch and distributed implementations produce bit-identical hashes, so a
signature does not depend on which one processed the program.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    format_string,
    lit,
    pmod,
    stack,
    when,
    xxhash64,
)

from stackquarry.operators.graphs.batching import (
    LINKS_PER_TASK,
    resolved_edges,
    index_links,
    resource_links,
    solve_small_graphs,
)
from stackquarry.operators.joins import skew_join, union_all
from stackquarry.runtime.workspace import checkpoint

_SCHEMA = "program string, signature string, n_labels bigint"
_HASH_COLUMNS = ("high", "low")
# Hash salts for a label's role in a sum: the node itself, a target, a source, or a member of the program signature.
_OWN, _TARGET, _SOURCE, _MEMBER = range(4)
# The five XXH64 primes and the seed used by Spark's xxhash64.
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_SEED = 42


def program_signatures(
    resources: DataFrame, steps: int, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return a ``signature`` of each program's final node labels, and the distinct label count ``n_labels``.

    Each node's initial label is its ``shared_type``, which may be null.
    """
    solve = partial(_signatures_batch, steps)
    links = resource_links(resources, xxhash64("shared_type").alias("kind"))
    batch_results, large_graphs = solve_small_graphs(
        links, solve, _SCHEMA, links_per_task
    )
    if large_graphs is None:
        return batch_results
    links = checkpoint(
        union_all(
            [resolved_edges(large_graphs), large_graphs.drop("target")]
        ).distinct()
    )
    return batch_results.unionByName(_signatures_distributed(links, steps))


def _hash_sums(role: Column) -> list[Column]:
    """Return aggregates that sum the high and low halves of the label hashes, each modulo 2**64."""
    offset, modulus = (lit(str(2**bits)).cast("decimal(20,0)") for bits in (63, 64))
    hashes = (
        xxhash64((2 * role + half).cast("bigint"), *_HASH_COLUMNS).cast("decimal(20,0)")
        for half in (0, 1)
    )
    return [
        (pmod(F.sum(hash_col) + offset, modulus) - offset).cast("bigint")
        for hash_col in hashes
    ]


def _signatures_distributed(links: DataFrame, steps: int) -> DataFrame:
    # Treat each node's null-target link as a self-loop, so that each iteration reads the labels only once.
    role = when(col("target").isNull(), _OWN).otherwise(_TARGET)
    both_directions = stack(
        lit(2),
        "source",
        coalesce("target", "source"),
        role,
        "target",
        "source",
        lit(_SOURCE),
    )
    neighbours = links.select(
        "program", both_directions.alias("name", "neighbour", "role")
    ).dropna()
    nodes = links.filter(col("target").isNull())
    labels = nodes.select("program", "source", "kind", "kind").toDF(
        "program", "name", *_HASH_COLUMNS
    )
    for _ in range(steps):
        messages = skew_join(
            neighbours,
            labels.withColumnRenamed("name", "neighbour"),
            ["program", "neighbour"],
        )
        labels = (
            messages.groupBy("program", "name")
            .agg(*_hash_sums(col("role")))
            .toDF("program", "name", *_HASH_COLUMNS)
        )
    signature = format_string("%016x%016x", *_hash_sums(lit(_MEMBER)))
    return labels.groupBy("program").agg(
        signature.alias("signature"), count_distinct(*_HASH_COLUMNS).alias("n_labels")
    )


def _hash_labels(labels: np.ndarray, role: int) -> np.ndarray:
    """Compute both halves of each label's hash, matching Spark's ``xxhash64(2 * role + half, high, low)``."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> 64 - bits

    hashes = np.full(labels.shape, _SEED, np.uint64)
    for value in (
        np.array([2 * role, 2 * role + 1], np.uint64),
        labels[:, :1],
        labels[:, 1:],
    ):
        hashes = (hashes + _PRIMES[4] + 8) ^ rotate_left(
            value * _PRIMES[1], 31
        ) * _PRIMES[0]
        hashes = rotate_left(hashes, 27) * _PRIMES[0] + _PRIMES[3]
        hashes = (hashes ^ hashes >> 33) * _PRIMES[1]
        hashes = (hashes ^ hashes >> 29) * _PRIMES[2]
        hashes ^= hashes >> 32
    return hashes


def _signatures_batch(steps: int, links: pa.Table) -> pa.Table:
    graph = index_links(links)
    n_nodes = graph.nodes.num_rows
    is_resolved = graph.targets >= 0
    sources, targets = np.divmod(
        np.unique(graph.sources[is_resolved] * n_nodes + graph.targets[is_resolved]),
        n_nodes,
    )
    labels = graph.nodes["kind"].to_numpy().astype(np.uint64)[:, None].repeat(2, axis=1)
    for _ in range(steps):
        sums = _hash_labels(labels, _OWN)
        np.add.at(sums, sources, _hash_labels(labels, _TARGET)[targets])
        np.add.at(sums, targets, _hash_labels(labels, _SOURCE)[sources])
        labels = sums

    programs = graph.nodes["program"].unique()
    program_indices = pc.index_in(graph.nodes["program"], programs).to_numpy()
    signatures = np.zeros((len(programs), 2), np.uint64)
    np.add.at(signatures, program_indices, _hash_labels(labels, _MEMBER))
    node_labels = pa.table(
        {"owner": program_indices, "high": labels[:, 0], "low": labels[:, 1]}
    )
    distinct_labels = node_labels.group_by(
        node_labels.column_names, use_threads=False
    ).aggregate([])
    return pa.table(
        {
            "program": programs,
            "signature": [
                f"{high:016x}{low:016x}" for high, low in signatures.tolist()
            ],
            "n_labels": np.bincount(distinct_labels["owner"].to_numpy()),
        }
    )
