"""Tests that compare frequent subgraph mining with brute-force enumeration of each graph's edge subsets."""

import random
from collections import Counter
from itertools import combinations, permutations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stackquarry.operators.graphs.matching import half_edges, match_shapes_distributed
from stackquarry.operators.graphs.shapes import HostGraph, Shape, canonical
from stackquarry.operators.graphs.subgraphs import mine_subgraphs
from stackquarry.operators.itemsets import MinSupport
from stackquarry.plans.resources.dependencies import frequent_subgraphs
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.comparison import run_sql
from tests.tables import resource, collect_sorted_tuples

EDGES_SCHEMA = "program string, source string, target string, source_type string, target_type string"


def reference_canonical_code(shape: Shape) -> tuple[tuple, str]:
    nodes = sorted(
        {node for edge in shape.edges for node in edge},
        key=lambda node: shape.types[node],
    )
    nodes_by_type = [
        [node for node in nodes if shape.types[node] == node_type]
        for node_type in sorted(set(shape.types))
    ]
    orderings = (sum(parts, ()) for parts in product(*map(permutations, nodes_by_type)))
    codes = (
        ",".join(sorted(f"{order.index(a)}>{order.index(b)}" for a, b in shape.edges))
        for order in orderings
    )
    return tuple(shape.types[node] for node in nodes), min(codes)


def is_connected(edges: tuple) -> bool:
    visited = set(edges[0])
    for _ in edges:
        visited |= {
            node for edge in edges if visited.intersection(edge) for node in edge
        }
    return all(source in visited for source, _ in edges)


def enumerate_connected_subgraphs(graph: Shape) -> set[tuple]:
    subsets = (
        edges
        for size in range(len(graph.edges))
        for edges in combinations(graph.edges, size + 1)
    )
    return {
        reference_canonical_code(Shape(graph.types, edges))
        for edges in subsets
        if is_connected(edges)
    }


def generate_graph(
    rng: random.Random, n_nodes: int, n_extra_edges: int, types: str = "ab"
) -> Shape:
    tree_edges = [
        (node, rng.randrange(node))[:: rng.choice([1, -1])]
        for node in range(1, n_nodes)
    ]
    extra_edges = [tuple(rng.sample(range(n_nodes), 2)) for _ in range(n_extra_edges)]
    return Shape(
        tuple(rng.choices(types, k=n_nodes)), tuple(set(tree_edges + extra_edges))
    )


def make_edges_df(spark, graphs: list[Shape]):
    rows = [
        (f"p{i}", f"n{a}", f"n{b}", g.types[a], g.types[b])
        for i, g in enumerate(graphs)
        for a, b in g.edges
    ]
    return spark.createDataFrame(rows, EDGES_SCHEMA)


@settings(deadline=None, max_examples=200)
@given(
    st.integers(),
    st.sampled_from([(2, "a"), (5, "a"), (7, "ab"), (13, "abcdefg")]),
    st.integers(0, 4),
)
def test_canonical_code_is_minimal_over_node_orderings(seed, graph_spec, n_extra_edges):
    shape = generate_graph(
        random.Random(seed), graph_spec[0], n_extra_edges, graph_spec[1]
    )
    assert (canonical(shape).types, canonical(shape).code) == reference_canonical_code(
        shape
    )


@settings(deadline=None, max_examples=300)
@given(st.integers(), st.integers(2, 5), st.integers(0, 1))
def test_host_graph_matching_agrees_with_brute_force(seed, n_nodes, n_extra_edges):
    rng = random.Random(seed)
    graph = generate_graph(rng, 7, 9)
    shape = generate_graph(rng, n_nodes, n_extra_edges)
    has_embedding = any(
        tuple(graph.types[node] for node in mapping) == shape.types
        and all((mapping[a], mapping[b]) in graph.edges for a, b in shape.edges)
        for mapping in permutations(range(7), n_nodes)
    )
    assert HostGraph(graph.types, *zip(*graph.edges)).holds(shape) == has_embedding


@pytest.mark.parametrize(
    ("n_nodes", "limits"),
    [(5, {"candidates_per_pass": 150}), (4, {"edges_per_row": 3})],
)
def test_mined_subgraphs_match_full_enumeration(spark, n_nodes, limits):
    rng = random.Random(1)
    graphs = [generate_graph(rng, n_nodes, i % (n_nodes - 2)) for i in range(24)]
    graphs += graphs[:6] * 2
    group_support = Counter(
        (*shape, "xy"[i % 2])
        for i, graph in enumerate(graphs)
        for shape in enumerate_connected_subgraphs(graph)
    )
    total_support = Counter(
        shape for graph in graphs for shape in enumerate_connected_subgraphs(graph)
    )
    expected = [
        (list(key[0]), *key[1:], n, n / 18)
        for key, n in group_support.items()
        if total_support[key[:2]] >= 3
    ]
    groups_df = spark.createDataFrame(
        [(f"p{i}", "xy"[i % 2]) for i in range(40)], "program string, group string"
    )
    result_df = mine_subgraphs(
        make_edges_df(spark, graphs), groups_df, MinSupport(2, 3), **limits
    )
    assert collect_sorted_tuples(result_df) == sorted(expected, key=repr)


@pytest.mark.parametrize("limits", [{}, {"edges_per_row": 2}])
def test_handles_null_duplicate_and_missing_groups(spark, limits):
    chain = [("x", "y", "a", "b"), ("y", "z", "b", "c")]
    long_chain = [*chain, ("z", "w", "c", "d")]
    programs = {
        "plain": chain,
        "repeated": chain,
        "null group": long_chain,
        "no group": long_chain,
        None: long_chain,
    }
    edges_df = spark.createDataFrame(
        [(name, *edge) for name, graph in programs.items() for edge in graph],
        EDGES_SCHEMA,
    )
    group_rows = [
        ("plain", "g"),
        ("repeated", "g"),
        ("repeated", "g"),
        ("null group", None),
        (None, "g"),
        ("empty", "g"),
    ]
    groups_df = spark.createDataFrame(group_rows, "program string, group string")
    shapes = [(["a", "b"], "0>1"), (["b", "c"], "0>1"), (["a", "b", "c"], "0>1,1>2")]
    # The null group counts toward minimum support but emits no rows; a duplicate only increases its group's size.
    expected = [(*shape, "g", 2, 2 / 3) for shape in shapes]
    assert collect_sorted_tuples(
        mine_subgraphs(edges_df, groups_df, MinSupport(2, 3), **limits)
    ) == sorted(expected, key=repr)


def test_sample_data_motifs_match_reference_pattern_growth(spark, sample_dir):
    query = """SELECT min(tool) AS tool, list([source, source_type, target, target_type]) AS edges FROM (
        WITH nodes AS (SELECT *, min(solution) OVER (PARTITION BY program) AS tool
                       FROM program_resources JOIN resource_aliases USING (resource_type))
        SELECT DISTINCT program, s.tool, s.name AS source, s.shared_type AS source_type,
                        t.name AS target, t.shared_type AS target_type
        FROM nodes s JOIN nodes t USING (program) WHERE list_contains(s.refs, t.name) AND s.name <> t.name
    ) GROUP BY program"""
    programs = run_sql(query, sample_dir).to_pylist()
    graphs = []
    expected = []
    for program in programs:
        nodes = sorted(
            {
                tuple(edge[offset : offset + 2])
                for edge in program["edges"]
                for offset in (0, 2)
            }
        )
        edges = tuple(
            (nodes.index(tuple(edge[:2])), nodes.index(tuple(edge[2:])))
            for edge in program["edges"]
        )
        graphs.append(Shape(tuple(node_type for _, node_type in nodes), edges))
    tool_counts = Counter(program["tool"] for program in programs)
    subsets = {
        (i, frozenset([edge])) for i, graph in enumerate(graphs) for edge in graph.edges
    }
    while subsets:
        codes = {
            (i, edges): reference_canonical_code(Shape(graphs[i].types, tuple(edges)))
            for i, edges in subsets
        }
        matches = {(code, i) for (i, _), code in codes.items()}
        frequent = {
            code
            for code, n in Counter(code for code, _ in matches).items()
            if 50 * n >= len(graphs)
        }
        counts = Counter(
            (*code, programs[i]["tool"])
            for code, i in matches
            if code in frequent and "," in code[1]
        )
        expected += [
            (",".join(types), code, tool, n, n / tool_counts[tool])
            for (types, code, tool), n in counts.items()
        ]
        frontier = (
            (i, edges, set().union(*edges))
            for (i, edges), code in codes.items()
            if code in frequent
        )
        subsets = {
            (i, edges | {edge})
            for i, edges, nodes in frontier
            for edge in graphs[i].edges
            if edge not in edges and not nodes.isdisjoint(edge)
        }
    assert collect_sorted_tuples(frequent_subgraphs(spark, sample_dir)) == sorted(
        expected, key=repr
    )


def test_matching_avoids_combinatorial_explosion_at_hub_node(spark):
    n = 3_000
    spoke_edges = [(spoke, 0) for spoke in range(1, n + 1)] + [
        (spoke, n + spoke) for spoke in range(1, n + 1)
    ]
    hub_graph = Shape(
        ("a", *"b" * n, *"c" * n, "d"), (*spoke_edges, (2 * n, 2 * n + 1))
    )
    shapes = {
        "three arms": ("abbbccc", "1>0,1>4,2>0,2>5,3>0,3>6", True),
        "the one long arm": ("abbbbcd", "1>0,1>5,2>0,3>0,4>0,5>6", True),
        "two long arms": ("abbccdd", "1>0,1>3,2>0,2>4,3>5,4>6", False),
    }
    rows = [(name, list(types), code) for name, (types, code, _) in shapes.items()]
    shapes_df = spark.createDataFrame(
        rows, "key string, types array<string>, code string"
    )
    matches_df = match_shapes_distributed(
        half_edges(make_edges_df(spark, [hub_graph])), shapes_df, n_edges=6
    )
    assert collect_sorted_tuples(matches_df) == [
        ("p0", "the one long arm"),
        ("p0", "three arms"),
    ]
    host = HostGraph(hub_graph.types, *zip(*hub_graph.edges))
    assert all(
        host.holds(Shape.read(types, code)) == should_match
        for types, code, should_match in shapes.values()
    )


def test_finds_branching_motif(spark, make_tables):
    def make_program_rows(program_id: int, tool: str, refs: list[str]) -> list[dict]:
        refs_by_type = {"function": refs, "role": [], "bucket": [], "custom": ["role"]}
        return [
            resource(f"1/p{program_id}", kind, f"{tool}:aws:{kind}", targets)
            for kind, targets in refs_by_type.items()
        ]

    all_refs = ["role", "role", "bucket", "custom", "function", "gone"]
    program_specs = (
        [("cdk", all_refs)] * 3
        + [("pulumi", all_refs)] * 2
        + [("pulumi", ["role"])] * 2
        + [("cdk", [])]
    )
    rows = [
        row
        for program_id, spec in enumerate(program_specs)
        for row in make_program_rows(program_id, *spec)
    ]
    data_dir = make_tables(
        program_resources=rows * 2,
        resource_aliases=EDGE_CASE_TABLES["resource_aliases"],
    )
    assert collect_sorted_tuples(frequent_subgraphs(spark, data_dir)) == [
        ("bucket,function,role", "1>0,1>2", "AWS CDK", 3, 1.0),
        ("bucket,function,role", "1>0,1>2", "Pulumi", 2, 0.5),
    ]


def test_matches_cycles_through_hubs_without_enumerating_neighbor_pairs(spark):
    # Every app and disk is adjacent to both hubs, so joining neighbors through a hub would produce 100 million pairs.
    edges_expr = """stack(5,
        'app' || id, 'app', 'disk' || id, 'disk',
        'app' || id, 'app', 'key', 'key', 'app' || id, 'app', 'net', 'net',
        'disk' || id, 'disk', 'key', 'key', 'disk' || id, 'disk', 'net', 'net'
    ) as (source, source_type, target, target_type)"""
    half_edges_df = half_edges(
        spark.range(10_000).selectExpr("'large' as program", edges_expr)
    )
    shapes = [
        ("square over both hubs", ["app", "disk", "key", "net"], "0>2,0>3,1>2,1>3"),
        ("triangle with a tail", ["app", "disk", "key", "net"], "0>1,0>2,1>2,1>3"),
        ("two apps on one disk", ["app", "app", "disk", "net"], "0>2,0>3,1>2,1>3"),
        ("hubs on each other", ["app", "disk", "key", "net"], "0>1,0>2,1>3,2>3"),
    ]
    shapes = spark.createDataFrame(
        shapes, "key string, types array<string>, code string"
    )
    matches = match_shapes_distributed(half_edges_df, shapes, n_edges=4).collect()
    assert sorted(row.key for row in matches) == [
        "square over both hubs",
        "triangle with a tail",
    ]
