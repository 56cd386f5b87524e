"""Level-wise mining of frequent connected subgraphs across many graphs (Kuramochi and Karypis, ICDM 2001).

Each level extends the frequent shapes by one edge and keeps the candidates whose connected subshapes are all frequent.
Every program tracks the shapes it matched at the previous level, so it is only searched for candidates whose subshapes
it contains, and is dropped once it matches none. Identical graphs are deduplicated and searched once.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lit,
    md5,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from stackquarry.operators.graphs.matching import half_edges, match_shapes_distributed
from stackquarry.operators.graphs.shapes import (
    HostGraph,
    Shape,
    extend_shape,
    connected_subshapes,
)
from stackquarry.operators.itemsets import DEFAULT_SUPPORT, MinSupport
from stackquarry.operators.joins import skew_join, union_all
from stackquarry.runtime.sizing import broadcast_if_small, iter_arrow_blocks
from stackquarry.runtime.workspace import checkpoint, store

EDGES_PER_ROW = 10_000
CANDIDATES_PER_PASS = 100_000

Batches = Iterator[pa.RecordBatch]


def mine_subgraphs(
    edges: DataFrame,
    groups: DataFrame,
    support: MinSupport = DEFAULT_SUPPORT,
    edges_per_row: int = EDGES_PER_ROW,
    candidates_per_pass: int = CANDIDATES_PER_PASS,
) -> DataFrame:
    """Return frequent shapes of any size, as sorted ``types`` and canonical ``code``, for each ``group`` they occur in.

    ``edges`` has distinct rows of ``program``, ``source``, ``target``, ``source_type`` and ``target_type``, and
    ``groups`` maps each program to its group. A program contains a shape if it has distinct nodes of those types with
    at least those edges. ``n`` is the number of the group's programs that contain the shape, and ``support`` is ``n``
    as a fraction of the group's programs that have edges.

    Programs with more than ``edges_per_row`` edges are matched with distributed joins, which gives the same result.
    """
    edges = checkpoint(
        edges.select("program", "source", "target", "source_type", "target_type")
    )
    is_large = (col("count") > edges_per_row).alias("is_large")
    sizes = (
        edges.groupBy("program")
        .count()
        .join(groups.withColumn("is_counted", lit(True)), "program", "left")
    )
    sizes = checkpoint(sizes.select("program", "group", "is_counted", is_large))
    n_programs, n_large = sizes.agg(
        count_if("is_counted"), count_if("is_large")
    ).first()
    programs = sizes.filter("is_counted").select("program", "group")
    small_edges = edges
    large_adjacency = None
    edge_counts = []
    if n_large:
        large_programs = broadcast_if_small(sizes.filter("is_large"))
        small_edges = skew_join(edges, large_programs, "program", "left_anti")
        large_edges = skew_join(edges, large_programs, "program").filter("is_counted")
        large_adjacency = half_edges(large_edges)
        shape = _edge_shape(col("source_type"), col("target_type"))
        edge_counts.append(
            large_edges.groupBy(shape, "group").agg(
                count_distinct("program").alias("n")
            )
        )
    graphs = checkpoint(_build_graph_rows(small_edges, programs))
    edge_counts.append(graphs.select(explode("shapes").alias("shape"), "group", "n"))
    graphs = graphs.withColumn("held", transform("shapes", _shape_key)).drop("shapes")

    def filter_frequent(counts: DataFrame) -> DataFrame:
        group_counts = collect_list(struct("group", "n")).alias("counts")
        shapes = counts.groupBy("shape").agg(group_counts, F.sum("n").alias("n"))
        return store(shapes.filter(col("n") >= support.min_count(n_programs)).drop("n"))

    levels = [
        filter_frequent(
            union_all(edge_counts).groupBy("shape", "group").agg(F.sum("n").alias("n"))
        )
    ]
    while True:
        candidates = _generate_candidates(levels[-1], levels[0])
        blocks = iter_arrow_blocks(candidates, "key", candidates_per_pass)
        if (graphs := _match_candidates(graphs, blocks)) is None:
            break
        match_counts = [graphs.select(explode("held").alias("key"), "group", "n")]
        if large_adjacency is not None:
            matches = match_shapes_distributed(
                large_adjacency,
                candidates.select("key", "shape.*"),
                n_edges=len(levels) + 1,
            )
            match_counts.append(
                skew_join(matches, programs, "program").select(
                    "key", "group", lit(1).alias("n")
                )
            )
        counts = (
            union_all(match_counts).groupBy("key", "group").agg(F.sum("n").alias("n"))
        )
        levels.append(filter_frequent(counts.join(candidates, "key")))

    counts = union_all(levels).select("shape.*", inline("counts"))
    counts = skew_join(counts, programs.groupBy("group").count(), "group")
    return counts.select(
        "types", "code", "group", "n", (col("n") / col("count")).alias("support")
    )


def _edge_shape(source_type: Column, target_type: Column) -> Column:
    code = when(source_type <= target_type, "0>1").otherwise("1>0")
    types = sort_array(array(source_type, target_type))
    return struct(types.alias("types"), code.alias("code")).alias("shape")


def _shape_key(shape: Column) -> Column:
    """Return a 16-byte hash that identifies the shape in the per-program match lists."""
    return unhex(md5(to_json(shape)))


def _build_graph_rows(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one row per group and distinct indexed graph, with its program count ``n`` and single-edge ``shapes``.

    Edges are shuffled once, and the join reuses that partitioning. Derived columns are added after deduplication.
    """
    endpoints = [
        struct(col(f"{end}_type").alias("type"), col(end).alias("name"))
        for end in ("source", "target")
    ]
    programs = edges.groupBy("program").agg(
        sort_array(collect_list(array(*endpoints))).alias("edges")
    )
    programs = programs.withColumn(
        "nodes", sort_array(array_distinct(flatten("edges")))
    )
    node_indices = transform(
        flatten("edges"), lambda node: array_position("nodes", node).cast("int") - 1
    )
    programs = programs.select(
        "program", col("nodes.type").alias("types"), node_indices.alias("ends")
    )
    graphs = (
        programs.join(groups.distinct(), "program")
        .groupBy("group", "types", "ends")
        .agg(count("*").alias("n"))
    )

    def edge_shape_at(offset: Column) -> Column:
        return _edge_shape(
            *(get("types", get("ends", position)) for position in (offset, offset + 1))
        )

    offsets = sequence(lit(0), size("ends") - 2, lit(2))
    return graphs.withColumn(
        "shapes", array_distinct(transform(offsets, edge_shape_at))
    )


def _generate_candidates(shapes: DataFrame, single_edges: DataFrame) -> DataFrame:
    """Return each one-edge extension (``shape``, ``key``) whose connected subshapes (``parts``) are in ``shapes``."""
    edge_kind = when(col("shape.code") == "0>1", col("shape.types")).otherwise(
        reverse("shape.types")
    )
    edge_kinds = single_edges.select(
        edge_kind.alias("kind"), explode("shape.types").alias("type")
    )
    parents = skew_join(
        shapes.select("shape", explode("shape.types").alias("type")), edge_kinds, "type"
    )
    parents = parents.groupBy("shape", _shape_key(col("shape")).alias("part")).agg(
        collect_set("kind").alias("kinds")
    )
    # These rows are few but expensive to process, so size-based partitioning would create too few tasks.
    parents = parents.repartition(shapes.sparkSession.sparkContext.defaultParallelism)
    extensions = parents.mapInArrow(
        _extend_shapes,
        "shape struct<types: array<string>, code: string>, n_parts bigint, part binary",
    )
    candidates = extensions.groupBy("shape", "n_parts").agg(
        collect_list("part").alias("parts")
    )
    candidates = candidates.filter(size("parts") == col("n_parts"))
    return checkpoint(
        candidates.select(_shape_key(col("shape")).alias("key"), "shape", "parts")
    )


def _extend_shapes(batches: Batches) -> Batches:
    for row in (row for batch in batches for row in batch.to_pylist()):
        extensions = list(
            extend_shape(Shape.read(**row["shape"]), map(tuple, row["kinds"]))
        )
        columns = {
            "shape": [
                {"types": shape.types, "code": shape.code} for shape in extensions
            ],
            "n_parts": [len(set(connected_subshapes(shape))) for shape in extensions],
            "part": [row["part"]] * len(extensions),
        }
        shape_type = pa.struct({"types": pa.list_(pa.string()), "code": pa.string()})
        yield pa.record_batch(
            columns,
            pa.schema(
                {"shape": shape_type, "n_parts": pa.int64(), "part": pa.binary()}
            ),
        )


def _match_candidates(
    graphs: DataFrame, blocks: Iterator[pa.Table]
) -> DataFrame | None:
    """Return the graphs that match any candidate, with the matched keys in ``held``, or ``None`` without candidates."""
    initial_graphs = graphs = graphs.withColumn("found", array().cast("array<binary>"))
    for block in blocks:
        match_block = partial(
            _match_batches, graphs.sparkSession.sparkContext.broadcast(block)
        )
        graphs = checkpoint(graphs.mapInArrow(match_block, graphs.schema.toNullable()))
    if graphs is initial_graphs:
        return None
    return (
        graphs.drop("held").withColumnRenamed("found", "held").filter(size("held") > 0)
    )


def _match_batches(candidates: Broadcast, batches: Batches) -> Batches:
    keys, shapes, parts = (column.to_pylist() for column in candidates.value.columns)
    shapes, candidates_by_part = [Shape.read(**shape) for shape in shapes], defaultdict(
        list
    )
    for index, candidate_parts in enumerate(parts):
        for part in candidate_parts:
            candidates_by_part[part].append(index)

    def match_graph(graph: dict) -> list[bytes]:
        host = HostGraph(graph["types"], graph["ends"][::2], graph["ends"][1::2])
        part_counts = Counter(
            chain.from_iterable(candidates_by_part[part] for part in graph["held"])
        )
        eligible = (
            index
            for index, n_parts in part_counts.items()
            if n_parts == len(parts[index])
        )
        return graph["found"] + [
            keys[index] for index in eligible if host.holds(shapes[index])
        ]

    for batch in batches:
        matched_keys = pa.array(
            (match_graph(row.as_py()) for row in batch.to_struct_array()),
            pa.list_(pa.binary()),
        )
        yield batch.drop_columns("found").append_column("found", matched_keys)
