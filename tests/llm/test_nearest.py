"""Tests for the nearest-neighbor block join against brute-force inner product search."""

import math

import numpy as np
import pytest

from stackquarry.llm.nearest import nearest_neighbors, quantise, score_bounds

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize("width", [1, 8, 1500])
def test_score_bounds_hold_for_any_dimension_and_magnitude(width):
    rng = np.random.default_rng(width)
    vectors = rng.standard_cauchy((200, width)) * 10.0 ** rng.integers(
        -30, 30, (200, 1)
    )
    block = quantise(np.arange(200), vectors)
    lower, upper = score_bounds(block, block)
    assert np.all((lower <= vectors @ vectors.T) & (vectors @ vectors.T <= upper))


@pytest.mark.parametrize("block_values", [200, 100_000])
def test_finds_exact_neighbors_with_ties_and_heavily_duplicated_vector(
    spark, block_values
):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(900, 16)) * rng.uniform(0.5, 2, (900, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    vectors[1::9] = vectors[1] + rng.normal(0, 1e-4, (100, 16))
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    actual = sorted(
        nearest_neighbors(
            vectors_df.filter("vec_id % 20 = 0"), vectors_df, 10, block_values
        ).collect()
    )

    expected = []
    for query_id in range(0, 900, 20):
        scores = (vectors.astype(float) * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_k = [
            neighbor_id
            for neighbor_id in np.argsort(-scores, kind="stable")
            if neighbor_id != query_id
        ][:10]
        expected += [
            (query_id, rank, neighbor_id, scores[neighbor_id])
            for rank, neighbor_id in enumerate(top_k, start=1)
        ]
    assert list(map(tuple, actual)) == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [-3.0]),
        (1, [-3.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_embeddings, start=2),
    ]
    vectors_df = spark.createDataFrame(
        [(*row, 0) for row in rows], f"{VECTORS_SCHEMA}, block int"
    )
    assert sorted(map(tuple, nearest_neighbors(vectors_df, vectors_df).collect())) == [
        (0, 1, 1, -3.0),
        (1, 1, 0, -3.0),
    ]
    assert nearest_neighbors(vectors_df, vectors_df.limit(0)).collect() == []
    assert nearest_neighbors(vectors_df.limit(0), vectors_df.limit(0)).collect() == []
