"""Test the spanning forest against Kruskal's algorithm, and density clustering against known synthetic clusters."""

import random
from collections import Counter

import numpy as np
import pytest

from stackquarry.operators.graphs.forest import spanning_forest
from stackquarry.operators.itemsets import MinSupport
from stackquarry.operators.learning import hierarchy
from stackquarry.plans.models.grouping import density_clusters
from tests.awkward_tables import INVALID_VECTORS
from tests.tables import collect_sorted_tuples


@pytest.mark.parametrize("edges_per_task", [10_000, 120])
def test_spanning_forest_matches_kruskal(spark, edges_per_task):
    rng = random.Random(0)
    edges = [
        (rng.randrange(30), *(f"{prefix}{rng.randrange(60)}" for _ in "lr"))
        for prefix in "ab" * 400
    ]
    roots, expected = {node: node for edge in edges for node in edge[1:]}, []
    for weight, left, right in sorted(
        (weight, *sorted(endpoints)) for weight, *endpoints in edges
    ):
        if roots[left] != roots[right]:
            expected.append((weight, left, right))
            roots = {
                node: roots[left] if root == roots[right] else root
                for node, root in roots.items()
            }
    edges_df = spark.createDataFrame(edges, "weight int, left string, right string")
    assert collect_sorted_tuples(spanning_forest(edges_df, edges_per_task)) == sorted(
        expected, key=repr
    )


def test_density_clusters_separate_ring_blob_and_line_from_noise(spark, make_tables):
    rng = np.random.default_rng(0)
    angles = np.linspace(0, 2 * np.pi, 500)
    line_y = np.linspace(-4, 4, 250)
    shapes_2d = {
        "ring": 3 * np.column_stack([np.cos(angles), np.sin(angles)]),
        "blob": rng.normal(0, 0.3, (200, 2)),
        "line": np.column_stack([np.full(250, 6), line_y]),
    }
    shapes = {
        name: rng.normal(np.pad(points, [(0, 0), (0, 29)]), 0.04)
        for name, points in shapes_2d.items()
    }
    shapes |= {"noise": rng.normal(0, 3, (60, 31)), "copies": np.full((300, 31), 9.0)}
    rows = [
        {"program": f"{name}/{i}", "embedding": [40.0, *point]}
        for name, points in shapes.items()
        for i, point in enumerate(points)
    ]
    rows += [
        {"program": f"unusable/{i}", "embedding": vector}
        for i, vector in enumerate(INVALID_VECTORS)
    ]
    actual = density_clusters(
        spark, make_tables(program_vectors=rows), min_percent=5
    ).collect()
    assignment_counts = Counter(
        (row.program.split("/")[0], row.cluster and row.cluster.split("/")[0])
        for row in actual
    )
    assert assignment_counts == {
        (name, name if name in shapes_2d else None): len(points)
        for name, points in shapes.items()
    }
    assert len({row.cluster for row in actual}) == 4


def test_edges_use_surrogate_ids_and_cluster_labels_use_original_ids(
    spark, monkeypatch
):
    endpoints = set()

    def spanning_forest_spy(edges_df):
        endpoints.update(
            node
            for edge in collect_sorted_tuples(edges_df, "left", "right")
            for node in edge
        )
        return spanning_forest(edges_df)

    monkeypatch.setattr(hierarchy, "spanning_forest", spanning_forest_spy)
    points = (
        np.random.default_rng(1).normal(np.eye(3)[np.arange(120) % 2], 0.02).tolist()
    )
    rows = [(f"{'deep/' * 40}{i}", point) for i, point in enumerate(points)]
    vectors_df = spark.createDataFrame(rows, "id string, vector array<float>")
    assignments = collect_sorted_tuples(
        hierarchy.cluster_by_density(vectors_df, MinSupport(30, 10)), "id", "cluster"
    )
    clusters = {cluster for _, cluster in assignments} - {None}
    assert len(assignments) == len(endpoints) == 120 and len(clusters) == 2
    assert all(
        cluster == min(point_id for point_id, label in assignments if label == cluster)
        for cluster in clusters
    )
    assert max(map(len, endpoints)) == 2
