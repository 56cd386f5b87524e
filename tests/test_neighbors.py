"""Test nearest neighbor search against the full cosine similarity matrix."""

from collections import defaultdict

import numpy as np
import pytest

from stackquarry.operators.neighbors.approximate import approximate_neighbors
from stackquarry.operators.neighbors.exact import nearest_neighbors
from stackquarry.plans.semantics.similarity import approx_program_neighbors
from tests.tables import read_parquet_rows


def generate_clustered_vectors(n: int, noise: float = 0.6) -> np.ndarray:
    rng = np.random.default_rng(n)
    return (
        rng.choice(rng.normal(size=(30, 32)), n) + noise * rng.normal(size=(n, 32))
    ).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)


def make_vectors_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id long, vector array<float>"
    )


def validate_and_compute_recall(
    matches: list[tuple], ids: list, vectors: np.ndarray, k: int
) -> float:
    """Validate (query, rank, neighbor, similarity) rows and return recall@k against the exact neighbors."""
    cosines = unit(vectors) @ unit(vectors).T
    index = {id_: i for i, id_ in enumerate(ids)}
    np.fill_diagonal(cosines, -np.inf)
    k = min(k, len(ids) - 1)
    thresholds = np.sort(cosines, axis=1)[:, -k]
    matches_by_query = defaultdict(list)
    n_hits = 0
    for query, rank, neighbor, similarity in matches:
        assert abs(similarity - cosines[index[query], index[neighbor]]) < 1e-12
        matches_by_query[query].append((-round(similarity, 9), neighbor, rank))
        n_hits += similarity >= thresholds[index[query]] - 1e-6
    for query_matches in matches_by_query.values():
        assert [rank for *_, rank in sorted(query_matches)] == list(
            range(1, len(query_matches) + 1)
        )
        assert (
            len({neighbor for _, neighbor, _ in query_matches})
            == len(query_matches)
            <= k
        )
    return n_hits / (k * len(ids))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_program_neighbors_has_high_recall(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    rows = read_parquet_rows(f"{data_dir}/program_vectors.parquet")
    vectors = {
        row["program"]: np.array(row["embedding"] or [], np.float32) for row in rows
    }
    valid_vectors = {
        program: v
        for program, v in vectors.items()
        if len(v) == 32 and np.isfinite(v).all() and v.any()
    }
    matches = approx_program_neighbors(spark, data_dir).collect()
    assert (
        validate_and_compute_recall(
            matches, list(valid_vectors), np.array(list(valid_vectors.values())), 5
        )
        >= 0.93
    )


@pytest.mark.parametrize(
    "vectors",
    [
        pytest.param(
            np.repeat(generate_clustered_vectors(1_000), [500] + [1] * 999, axis=0),
            id="a third are copies",
        ),
        pytest.param(
            np.vstack(
                [
                    generate_clustered_vectors(1_000),
                    generate_clustered_vectors(1)
                    * np.arange(1, 500, dtype=np.float32)[:, None],
                ]
            ),
            id="a third are multiples of one vector",
        ),
        pytest.param(generate_clustered_vectors(1_000, noise=100), id="no structure"),
        pytest.param(
            generate_clustered_vectors(1)
            + generate_clustered_vectors(1_000, noise=100) / 5_000,
            id="nearly equal",
        ),
        pytest.param(generate_clustered_vectors(3), id="fewer than wanted"),
    ],
)
def test_recall_stays_high_with_small_cells(spark, vectors):
    neighbors_df = approximate_neighbors(
        make_vectors_df(spark, vectors), 5, rows_per_cell=100
    )
    matches = neighbors_df.select("query", "rank", "neighbor", "similarity").collect()
    assert (
        validate_and_compute_recall(matches, list(range(len(vectors))), vectors, 5)
        >= 0.93
    )


def test_reaches_target_recall_when_initial_partitionings_have_low_recall(spark):
    vectors = np.random.default_rng(0).normal(size=(20_000, 32)).astype(np.float32)
    matches = (
        approximate_neighbors(make_vectors_df(spark, vectors), 5, rows_per_cell=400)
        .filter("query % 50 = 0")
        .collect()
    )
    thresholds = np.sort(unit(vectors[::50]) @ unit(vectors).T, axis=1)[:, -6]
    assert sum(
        row.similarity >= thresholds[row.query // 50] - 1e-6 for row in matches
    ) >= 0.95 * 5 * len(thresholds)


def test_single_vector_has_no_neighbors(spark):
    assert approximate_neighbors(
        make_vectors_df(spark, generate_clustered_vectors(1)), 5
    ).isEmpty()


def test_comparison_count_grows_subquadratically(spark, caplog):
    caplog.set_level("INFO", "stackquarry.operators.neighbors")
    for n in (1_000, 4_000):
        vectors = generate_clustered_vectors(n, noise=100)
        neighbors_df = approximate_neighbors(
            make_vectors_df(spark, vectors), 5, rows_per_cell=100
        )
        matches = neighbors_df.select(
            "query", "rank", "neighbor", "similarity"
        ).collect()
        assert validate_and_compute_recall(matches, list(range(n)), vectors, 5) >= 0.93
    n_comparisons_small, n_comparisons_large = (
        record.args[0] for record in caplog.records if record.msg.startswith("Compared")
    )
    assert n_comparisons_large < 9 * n_comparisons_small


def test_multi_pass_exact_search_matches_brute_force(spark):
    queries = generate_clustered_vectors(12)
    corpus = generate_clustered_vectors(200)
    neighbors_df = nearest_neighbors(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, corpus),
        3,
        queries_per_pass=8,
    )
    expected = (-unit(queries) @ unit(corpus).T).argsort(axis=1)[:, :3]
    assert [
        row.neighbor for row in neighbors_df.orderBy("query", "rank").collect()
    ] == expected.ravel().tolist()
