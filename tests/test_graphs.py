"""Test graph algorithms against brute force, in both single-task and distributed execution."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from stackquarry.functions.arrays import collect_sorted_set
from stackquarry.operators.graphs.batching import solve_small_graphs
from stackquarry.operators.graphs.components import connected_components
from stackquarry.operators.graphs.cycles import strongly_connected_components
from stackquarry.operators.graphs.depth import longest_paths
from stackquarry.operators.graphs.edges import resolve_references
from stackquarry.operators.graphs.labels import program_signatures
from stackquarry.plans.resources.dependencies import (
    cross_tool_architectures,
    graph_signatures,
)
from stackquarry.plans.resources.inputs import read_resources
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.tables import resource, read_parquet_rows, collect_sorted_tuples


def generate_resource_graph() -> list[dict]:
    rng = random.Random(2)
    names = [f"n{i}" for i in rng.sample(range(1_000), 100)]
    rows = [
        resource("1/chain", name, refs=names[i + 1 : i + 2])
        for i, name in enumerate(names)
    ]
    rows += [
        resource("1/ring", name, refs=[names[(i + 1) % 30]])
        for i, name in enumerate(names[:35])
    ]
    rows += [
        resource("1/star", name, refs=[names[0], None, "unknown", name])
        for name in names[:40]
    ]
    rows += [
        resource("1/layers", name, refs=rng.sample(names[i + 1 :], 4))
        for i, name in enumerate(names[:40])
    ]
    rows += [
        resource("1/mixed", name, refs=rng.sample(names[:60], rng.randrange(3)))
        for name in names[:60]
    ]
    rows += [
        resource("1/small", "a\x00b", refs=["a"]),
        resource("1/small", "a"),
        resource("1/small", ""),
    ]
    return rows + rows[::7]


def build_adjacency(resources: list[dict]) -> dict[tuple, set[tuple]]:
    refs = {(row["program"], row["name"]): row["refs"] or [] for row in resources}
    return {
        node: {(node[0], name) for name in names if (node[0], name) in refs} - {node}
        for node, names in refs.items()
    }


def reverse_adjacency(successors: dict[tuple, set[tuple]]) -> dict[tuple, set[tuple]]:
    predecessors = defaultdict(set)
    for node, targets in successors.items():
        for target in targets:
            predecessors[target].add(node)
    return predecessors


@pytest.fixture(scope="module")
def tangle(spark, make_tables):
    rows = generate_resource_graph()
    return read_resources(spark, make_tables(program_resources=rows)), build_adjacency(
        rows
    )


@pytest.mark.parametrize("links_per_task", [10_000, 20])
def test_references_resolve_within_their_program(tangle, links_per_task):
    resources_df, successors = tangle
    typed_df = resources_df.selectExpr(
        "*", "upper(name) AS shared_type", "'tool' AS solution"
    )
    references = resolve_references(typed_df, links_per_task).collect()
    assert sorted(row for row in references if row.resolved) == sorted(
        (
            *node,
            target[1],
            node[1].upper(),
            "tool",
            target[1].upper(),
            True,
            node in successors[target],
        )
        for node, targets in successors.items()
        for target in targets
    )
    assert [row[-3:] for row in references if row.target == "unknown"] == [
        (None, False, False)
    ] * 40


@pytest.mark.parametrize("links_per_task", [10_000, 20])
def test_connected_components_match_breadth_first_search(tangle, links_per_task):
    resources_df, successors = tangle
    predecessors = reverse_adjacency(successors)
    expected = {}
    for start in successors:
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = {
                neighbor
                for node in frontier
                for neighbor in successors[node] | predecessors[node]
            } - visited
        expected[start] = (min(visited)[1], len(visited))
    actual = connected_components(resources_df, links_per_task).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*node, *values) for node, values in expected.items()
    )


@pytest.mark.parametrize("links_per_task", [10_000, 20])
def test_longest_paths_match_exhaustive_traversal(tangle, links_per_task):
    resources_df, successors = tangle
    expected = {}
    for start in successors:
        depth, frontier = 0, successors[start]
        while frontier and depth <= 100:
            depth, frontier = depth + 1, {
                target for node in frontier for target in successors[node]
            }
        expected[start] = (None, True) if frontier else (depth, False)
    actual = longest_paths(resources_df, links_per_task).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*node, *values) for node, values in expected.items()
    )


def test_signatures_are_identical_in_single_task_and_distributed_execution(
    spark, make_tables
):
    originals = generate_resource_graph()
    copies = [
        resource(
            "2" + row["program"],
            f"x{row['name']}",
            refs=[f"x{ref}" for ref in row["refs"] or []],
        )
        for row in originals
    ]
    reversed_star = [resource("3/star", "hub", refs=[str(i) for i in range(39)])]
    reversed_star += [resource("3/star", str(i)) for i in range(39)]
    resources_df = read_resources(
        spark, make_tables(program_resources=originals + copies * 9 + reversed_star)
    )

    def group_by_signature(links_per_task: int) -> list[tuple]:
        signatures_df = program_signatures(
            resources_df.withColumnRenamed("resource_type", "shared_type"),
            3,
            links_per_task,
        )
        return collect_sorted_tuples(
            signatures_df.groupBy("signature", "n_labels").agg(
                collect_sorted_set("program")
            )
        )

    single_task_groups = group_by_signature(10_000)
    # With links_per_task=200, an original fits in one task but its copy with duplicate rows does not.
    assert group_by_signature(20) == group_by_signature(200) == single_task_groups
    assert sorted(len(programs) for *_, programs in single_task_groups) == [
        1,
        2,
        2,
        2,
        2,
        2,
        2,
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_signatures_match_unhashed_label_refinement(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    resources = read_parquet_rows(f"{data_dir}/program_resources.parquet")
    shared_types = {
        row["resource_type"]: row["shared_type"]
        for row in read_parquet_rows(f"{data_dir}/resource_aliases.parquet")
    }
    successors = build_adjacency(resources)
    predecessors = reverse_adjacency(successors)
    labels = {
        (row["program"], row["name"]): shared_types.get(row["resource_type"], "")
        for row in resources
    }
    for _ in range(3):
        label_ids = {}
        labels = {
            node: label_ids.setdefault(
                (
                    label,
                    *(
                        tuple(sorted(labels[neighbor] for neighbor in adjacency[node]))
                        for adjacency in (successors, predecessors)
                    ),
                ),
                len(label_ids),
            )
            for node, label in labels.items()
        }
    label_counts = defaultdict(Counter)
    programs_by_signature = defaultdict(list)
    for (program, _), label in labels.items():
        label_counts[program][label] += 1
    for program, counts in label_counts.items():
        programs_by_signature[frozenset(counts.items())].append(program)

    actual = graph_signatures(spark, data_dir).collect()
    assert {row.program: row[2:] for row in actual} == {
        program: (min(group), len(group), len(signature))
        for signature, group in programs_by_signature.items()
        for program in group
    }
    assert len({row.signature for row in actual}) == len(programs_by_signature)


def test_cross_tool_architectures_require_same_graph_in_two_tools(spark, make_tables):
    def make_linked_pair(
        program: str, source_type: str, target_type: str
    ) -> list[dict]:
        return [
            resource(program, f"{program} a", source_type, [f"{program} b"]),
            resource(program, f"{program} b", target_type),
        ]

    resources = [
        *make_linked_pair("1/a", "cdk:aws:function", "cdk:aws:role"),
        *make_linked_pair("1/b", "cdk:aws:function", "cdk:aws:role") * 2,
        *make_linked_pair("2/c", "pulumi:gcp:function", "pulumi:gcp:role"),
        *make_linked_pair("3/reversed", "pulumi:aws:role", "pulumi:aws:function"),
        *make_linked_pair("4/mixed", "cdk:aws:queue", "pulumi:aws:queue"),
        *make_linked_pair("5/untyped", None, "custom"),
    ]
    data_dir = make_tables(
        program_resources=resources,
        resource_aliases=EDGE_CASE_TABLES["resource_aliases"],
    )
    actual_df = cross_tool_architectures(spark, data_dir).drop("signature")
    assert collect_sorted_tuples(actual_df) == [
        ("AWS CDK", 2, 1, "1/a"),
        ("Pulumi", 1, 1, "2/c"),
    ]


@pytest.mark.parametrize("links_per_task", [10_000, 20])
def test_strongly_connected_components_match_mutual_reachability(
    spark, make_tables, links_per_task
):
    # Each pair forms a 2-cycle and depends on the next pair, so most components are only separated in later iterations.
    pairs = [
        resource("1/pairs", f"n{i}", refs=[f"n{i ^ 1}", f"n{i + 2}"]) for i in range(30)
    ]
    rows = generate_resource_graph() + pairs
    successors, reachable = build_adjacency(rows), {}
    for node, targets in successors.items():
        reachable[node] = list(targets)
        for target in reachable[node]:
            reachable[node] += successors[target].difference(reachable[node])
    components = {
        node: [target for target in targets if node in reachable[target]]
        for node, targets in reachable.items()
    }
    expected = [
        (*node, min(members)[1], len(members))
        for node, members in components.items()
        if members
    ]
    actual_df = strongly_connected_components(
        read_resources(spark, make_tables(program_resources=rows)), links_per_task
    )
    assert collect_sorted_tuples(actual_df) == sorted(expected, key=repr)
    assert {2, 30} <= {size for *_, size in expected}


def test_batch_size_is_bounded_without_splitting_programs(spark):
    n_links = 60_000 * spark.sparkContext.defaultParallelism
    links_df = spark.range(n_links).selectExpr(
        "string(id div 10) as program", "string(id) as source", "'' as target"
    )
    batches_df, large_graphs_df = solve_small_graphs(
        links_df,
        lambda batch: pa.table(
            {"n_links": [len(batch)], "n_programs": [len(batch["program"].unique())]}
        ),
        "n_links bigint, n_programs bigint",
        links_per_task=500_000,
    )
    batch_sizes, program_counts = zip(*batches_df.collect(), strict=True)
    assert (sum(batch_sizes), sum(program_counts), large_graphs_df) == (
        n_links,
        n_links // 10,
        None,
    )
    assert max(batch_sizes) < 30_000
