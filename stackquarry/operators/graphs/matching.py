"""Distributed subgraph matching for programs too large for a single task, using one join per shape edge.

A partial match stores in ``places`` the program nodes assigned to the shape nodes matched so far. A node is *open*
while it has unmatched edges; the other assignments matter only because later nodes cannot reuse them. Matches with
the same open assignments can therefore be pruned to a *representative set* (Monien 1985), whose size depends only on
the size of the shape. This avoids enumerating every combination of a hub node's neighbours.

A cycle keeps two nodes open, so join order also matters for cyclic shapes. The order is chosen from the fan-out of each
edge kind: a triangle containing a hub is matched starting from the edge between the two non-hub nodes and closed at
the hub, rather than by pairing up the hub's edges.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from stackquarry.operators.graphs.shapes import Shape
from stackquarry.operators.joins import skew_join, union_all
from stackquarry.operators.ranking import top_per_group
from stackquarry.runtime.workspace import store

# Join modes: an edge leads to a new node with further edges, to a new leaf node, or to an already matched node.
_INNER, _LEAF, _CLOSING = range(3)
_EDGE_KIND_COLUMNS = ("anchor_type", "is_outward", "type")
_STEP_TYPE = pa.struct(
    {
        "anchor": pa.int32(),
        "anchor_type": pa.string(),
        "is_outward": pa.bool_(),
        "type": pa.string(),
        "mode": pa.int32(),
        "partner": pa.int32(),
        "open": pa.list_(pa.int32()),
        "n_unplaced": pa.int32(),
    }
)


class _Way(NamedTuple):
    """A half-edge: a shape edge traversed from its ``anchor`` endpoint."""

    anchor: int
    other: int
    is_outward: bool

    @property
    def back(self) -> "_Way":
        return _Way(self.other, self.anchor, not self.is_outward)


class _FanoutStats(NamedTuple):
    """Statistics for one edge kind: maximum anchor and edge counts per program, and maximum fan-out per anchor."""

    n_anchors: int = 0
    n_edges: int = 0
    widest: int = 0


def half_edges(edges: DataFrame) -> DataFrame:
    """Return one row per edge endpoint: ``node`` and its ``anchor_type``, and the ``other`` node and its ``type``."""
    columns = "program", "node", "anchor_type", "other", "type", "is_outward"
    outgoing = edges.select(
        "program", "source", "source_type", "target", "target_type", lit(True)
    )
    incoming = edges.select(
        "program", "target", "target_type", "source", "source_type", lit(False)
    )
    return store(outgoing.union(incoming).toDF(*columns).hint("rebalance"))


def match_shapes_distributed(
    adjacency: DataFrame, shapes: DataFrame, n_edges: int
) -> DataFrame:
    """Return a ``(program, key)`` row for each shape that a program contains.

    ``shapes`` must have ``types`` and ``code`` columns, and every shape must have ``n_edges`` edges.
    """

    @arrow_udf(from_arrow_type(pa.list_(_STEP_TYPE)))
    def plan_joins(types: pa.Array, codes: pa.Array, fanouts: pa.Array) -> pa.Array:
        parsed_shapes = map(Shape.read, types.to_pylist(), codes.to_pylist())
        return pa.array(
            list(map(_plan_join_order, parsed_shapes, fanouts.to_pylist())),
            pa.list_(_STEP_TYPE),
        )

    plans = store(
        _with_fanout_stats(shapes, adjacency).select(
            "key", plan_joins("types", "code", "fans").alias("steps")
        )
    )
    # The other shape nodes can use at most n_edges of a leaf's candidates, so keeping n_edges + 1 is enough.
    leaves = top_per_group(
        adjacency, ["program", "node", *_EDGE_KIND_COLUMNS], ["other"], n_edges + 1
    ).drop("rank")
    edges_by_mode = {
        _INNER: adjacency,
        _LEAF: leaves,
        _CLOSING: adjacency.withColumn("partner", col("other")),
    }
    candidates = union_all(
        df.withColumn("mode", lit(mode)) for mode, df in edges_by_mode.items()
    )
    candidates = store(candidates.fillna("").hint("rebalance"))

    step = col("step")
    assignments = col("places")
    matches = None
    for step_index in range(n_edges):
        probes = plans.select("key", col("steps")[step_index].alias("step"))
        join_keys = {name: step[name] for name in (*_EDGE_KIND_COLUMNS, "mode")}
        if step_index:
            probes = skew_join(matches, probes, "key")
            partner = coalesce(get(assignments, step["partner"]), lit(""))
            join_keys |= {
                "program": col("program"),
                "node": get(assignments, step["anchor"]),
                "partner": partner,
            }
        extended = skew_join(probes.withColumns(join_keys), candidates, list(join_keys))
        used_nodes = assignments if step_index else array("node")
        extended = extended.where(
            (col("mode") == _CLOSING) | ~array_contains(used_nodes, col("other"))
        )
        extended = extended.withColumn(
            "places", array_union(used_nodes, array("other"))
        )
        if step_index + 1 < n_edges:
            open_nodes = transform(
                step["open"], lambda position: get(assignments, position)
            ).alias("open")
            matches = _prune_matches(
                extended.select(
                    "program", "key", open_nodes, "places", "step.n_unplaced"
                )
            )
    return extended.select("program", "key").distinct()


def _with_fanout_stats(shapes: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Add ``fans``, the fan-out statistics for the edge kinds between each shape's node types.

    Shapes with no such edges are dropped, since no program can contain them.
    """
    degrees = adjacency.groupBy("program", "node", *_EDGE_KIND_COLUMNS).count()
    program_stats = degrees.groupBy("program", *_EDGE_KIND_COLUMNS).agg(
        count("*"), F.sum("count"), F.max("count")
    )
    kinds = program_stats.toDF(
        "program", *_EDGE_KIND_COLUMNS, *_FanoutStats._fields
    ).groupBy(*_EDGE_KIND_COLUMNS)
    kinds = kinds.agg(array(*map(F.max, _FanoutStats._fields)).alias("fan"))
    joined = skew_join(
        shapes.withColumn("anchor_type", explode(array_distinct("types"))),
        kinds,
        "anchor_type",
    )
    by_shape = joined.where(array_contains("types", col("type"))).groupBy(
        *shapes.columns
    )
    return by_shape.agg(collect_list(struct(*_EDGE_KIND_COLUMNS, "fan")).alias("fans"))


def _plan_join_order(shape: Shape, kinds: list[dict]) -> list[dict]:
    """Build a greedy join order from each start node and return the one with the fewest estimated output rows."""
    by_kind = {
        tuple(kind[name] for name in _EDGE_KIND_COLUMNS): _FanoutStats(*kind["fan"])
        for kind in kinds
    }
    fanouts = {}
    for outgoing in (_Way(*edge, True) for edge in shape.edges):
        for half_edge in outgoing, outgoing.back:
            fanouts[half_edge] = by_kind.get(
                (
                    shape.types[half_edge.anchor],
                    half_edge.is_outward,
                    shape.types[half_edge.other],
                ),
                _FanoutStats(),
            )
    orders = (
        list(_greedy_join_order(shape, start, fanouts))
        for start in range(len(shape.types))
    )
    return [
        step
        for _, step in min(
            orders, key=lambda order: sum(n_joined for n_joined, _ in order)
        )
    ]


def _greedy_join_order(
    shape: Shape, start: int, fanouts: dict[_Way, _FanoutStats]
) -> Iterator[tuple[int, dict]]:
    """Yield ``(estimated output rows, step)`` for each join.

    Prefers an edge that closes a cycle, then the edge estimated to leave the fewest matches after pruning.
    """
    pending, degrees, matched = (
        list(fanouts),
        Counter(edge.anchor for edge in fanouts),
        [start],
    )
    n_candidates = {
        node: min(
            stats.n_anchors for edge, stats in fanouts.items() if edge.anchor == node
        )
        for node in degrees
    }
    n_retained = n_candidates[start]

    def estimate_rows(edge: _Way) -> tuple[int, int]:
        n_combinations = math.prod(
            n_candidates[node]
            for node in matched
            if node != edge.anchor and degrees[node]
        )
        growth = (
            fanouts[edge].widest
            if edge.other not in matched and degrees[edge.other] > 1
            else 1
        )
        n_joined = min(n_retained * growth, n_combinations * fanouts[edge].n_edges)
        open_nodes = (
            node
            for node in {*matched, edge.other}
            if degrees[node] > (node in (edge.anchor, edge.other))
        )
        return (
            min(n_joined, math.prod(n_candidates[node] for node in open_nodes)),
            n_joined,
        )

    while pending:
        frontier = (edge for edge in pending if edge.anchor in matched)
        edge = min(
            frontier,
            key=lambda edge: (
                edge.other not in matched,
                estimate_rows(edge),
                -matched.index(edge.anchor),
            ),
        )
        n_retained, n_joined = estimate_rows(edge)
        pending = [
            remaining for remaining in pending if remaining not in (edge, edge.back)
        ]
        degrees.subtract([edge.anchor, edge.other])
        mode = (
            _CLOSING
            if edge.other in matched
            else _INNER if degrees[edge.other] else _LEAF
        )
        matched += [edge.other] * (mode != _CLOSING)
        step = {
            "anchor": matched.index(edge.anchor),
            "anchor_type": shape.types[edge.anchor],
            "is_outward": edge.is_outward,
            "type": shape.types[edge.other],
            "mode": mode,
            "partner": matched.index(edge.other) if mode == _CLOSING else None,
            "open": [
                position for position, node in enumerate(matched) if degrees[node]
            ],
            "n_unplaced": len(shape.types) - len(matched),
        }
        yield n_joined, step


def _prune_matches(matches: DataFrame) -> DataFrame:
    """Prune partial matches to representative sets within each partition, both before and after the shuffle."""
    group_keys = "program", "key", "open"

    def prune_partitions(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*group_keys).mapInArrow(
            _prune_batches, matches.schema.toNullable()
        )

    return store(prune_partitions(prune_partitions(matches).repartition(*group_keys)))


def _prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(
            *(
                batch[name].to_pylist()
                for name in ("program", "key", "open", "places", "n_unplaced")
            )
        )
        keep_mask = []
        for _, group in groupby(rows, lambda row: row[:3]):
            retained = []
            for *_, nodes, n_unmatched in group:
                keep_mask.append(
                    _has_hitting_set(
                        [previous.difference(nodes) for previous in retained],
                        n_unmatched,
                    )
                )
                retained += [set(nodes)] * keep_mask[-1]
        yield batch.filter(keep_mask)


def _has_hitting_set(matches: list[set[str]], max_size: int) -> bool:
    """Return whether some set of at most ``max_size`` nodes intersects every match."""
    if len(matches) <= max_size:
        return all(matches)
    choices = min(matches, key=len) if max_size else ()
    return any(
        _has_hitting_set(
            [match for match in matches if node not in match], max_size - 1
        )
        for node in choices
    )
