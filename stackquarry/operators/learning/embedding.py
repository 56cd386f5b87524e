"""Dense set embeddings via randomized singular value decomposition (Halko, Martinsson and Tropp, 2011).

Co-occurring items map to similar directions. Two sets are therefore close if they share latent topics, even with
few items in common, and one-off items contribute little. The sparse matrix is a DataFrame with one row per set and
item, and each matrix product is a join and an aggregation. Neither the vocabulary nor any single set has to fit on
one machine, and distinct items never collide.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    count,
    expr,
    lit,
    sequence,
    transform,
    xxhash64,
)

from stackquarry.operators.joins import skew_join
from stackquarry.runtime.workspace import checkpoint

N_OVERSAMPLES = 8


def embed_sets(members: DataFrame, key: str, dim: int) -> DataFrame:
    """Compute a unit-length ``embedding`` of ``dim`` dimensions per ``key`` from distinct ``key``, ``item`` rows."""
    weights = members.groupBy(key).agg((count("*") ** -0.5).alias("weight"))
    matrix = checkpoint(skew_join(members.select(key, "item"), weights, key))
    width = dim + N_OVERSAMPLES

    def sum_vectors(df: DataFrame, group_col: str) -> DataFrame:
        sums = ", ".join(f"sum(weight * vector[{index}])" for index in range(width))
        return df.groupBy(group_col).agg(expr(f"array({sums})").alias("vector"))

    noise = transform(
        sequence(lit(1), lit(width)), lambda index: xxhash64(key, index) / 2.0**63
    )
    sets = sum_vectors(
        skew_join(
            matrix, sum_vectors(matrix.withColumn("vector", noise), "item"), "item"
        ),
        key,
    )
    items = checkpoint(sum_vectors(skew_join(matrix, sets, key), "item"))
    sets = checkpoint(sum_vectors(skew_join(matrix, items, "item"), key))
    projection = _principal_projection(
        _gram_matrix(items, width), _gram_matrix(sets, width), dim
    )

    @arrow_udf("array<float>")
    def project(vectors: pa.Array) -> pa.Array:
        projected = vectors.flatten().to_numpy().reshape(-1, width) @ projection
        # A set orthogonal to all learned components falls back to the least significant one.
        projected[np.linalg.norm(projected, axis=1) < 1e-9, -1] = 1.0
        normalized = (
            projected / np.linalg.norm(projected, axis=1, keepdims=True)
        ).astype(np.float32)
        return pa.FixedSizeListArray.from_arrays(normalized.ravel(), dim).cast(
            pa.list_(pa.float32())
        )

    return sets.select(key, project("vector").alias("embedding"))


def _gram_matrix(df: DataFrame, width: int) -> np.ndarray:
    """Compute the Gram matrix: the sum of the outer product of each ``vector`` with itself."""

    def partition_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch["vector"].flatten().to_numpy().reshape(-1, width) for batch in batches
        )
        total = sum((block.T @ block for block in blocks), np.zeros((width, width)))
        yield pa.record_batch(
            {"cell": np.arange(width * width), "value": total.ravel()}
        )

    gram = np.zeros(width * width)
    cells = (
        df.select("vector")
        .mapInArrow(partition_gram, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    for cell, value in cells.collect():
        gram[cell] = value
    return gram.reshape(width, width)


def _principal_projection(
    item_gram: np.ndarray, set_gram: np.ndarray, dim: int
) -> np.ndarray:
    """Return the matrix that orthonormalizes the item vectors and projects onto the top principal axes of the sets."""
    eigenvalues, eigenvectors = np.linalg.eigh(item_gram)
    is_nonzero = eigenvalues > 1e-12 * eigenvalues[-1]
    basis = eigenvectors * np.divide(
        1,
        np.sqrt(np.abs(eigenvalues)),
        out=np.zeros_like(eigenvalues),
        where=is_nonzero,
    )
    projection = (
        basis
        @ np.linalg.eigh(basis.T @ set_gram @ basis).eigenvectors[:, : -dim - 1 : -1]
    )
    # Eigenvector signs are arbitrary, so normalize them to make results reproducible.
    return projection * np.where(projection.sum(axis=0) < 0, -1, 1)
