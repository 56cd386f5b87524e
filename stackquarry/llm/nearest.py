"""Exact maximum inner product search using a block matrix join on int8-quantised vectors.

Each query block is paired with each candidate block in a tile. The product of their codes estimates every score
within a guaranteed error bound. Only pairs whose upper bound reaches the query's k-th largest lower bound are rescored
from the original vectors, and the per-tile top-k lists are heap-merged. Quantisation therefore does not reduce recall.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from stackquarry.llm.batches import lengths_to_offsets, positions_in_runs

BLOCK_VALUES = 1 << 20
_SCORES_PER_BATCH = 1 << 20
_LISTS_PER_MERGE = 64
_MAX_TASKS = 100_000
_NEIGHBORS_SCHEMA = "array<struct<loss: double, vec_id: bigint>>"


class QuantisedBlock(NamedTuple):
    """Vectors sorted by id. Each is its ``codes`` times its scale, plus a residual whose norm is at most its error."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    norms: np.ndarray


def nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id. The
    score is the double-precision inner product, and ties go to the smaller id. Rows are dropped if the id is null, or
    the vector is null, empty, all zeros or contains a null or non-finite value. Shorter vectors are zero-padded. Rows
    are deduplicated by id, keeping the embedding with the smallest hash. If either input is empty, so is the result.
    Each block holds about ``block_values`` values.
    """
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    shapes = [
        df.agg(count("*"), F.max(size("embedding"))).first()
        for df in (queries, candidates)
    ]
    width = max(dim or 1 for _, dim in shapes)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_query_blocks, n_blocks = (
        max(1, math.ceil(n * width / block_values)) for n, _ in shapes
    )
    n_blocks = max(n_blocks, parallelism // n_query_blocks)

    tile_keys = ["query_block", "block"]
    n_tasks = min(n_query_blocks * n_blocks, _MAX_TASKS)
    left = _group_into_blocks(
        queries, "query_block", n_query_blocks, "queries"
    ).withColumn("block", _explode_range(n_blocks))
    right = _group_into_blocks(candidates, "block", n_blocks, "candidates").withColumn(
        "query_block", _explode_range(n_query_blocks)
    )
    tiles = left.repartition(n_tasks, *tile_keys).join(
        right.repartition(n_tasks, *tile_keys).hint("merge"), tile_keys
    )
    top_k = tiles.mapInArrow(
        partial(_search_tiles, width, k),
        f"query_id bigint, block bigint, best {_NEIGHBORS_SCHEMA}",
    )

    merge_udf = arrow_udf(lambda groups: _merge_top_k(k, groups), _NEIGHBORS_SCHEMA)
    while n_blocks > 1:
        n_blocks = math.ceil(n_blocks / _LISTS_PER_MERGE)
        groups = top_k.groupBy("query_id", (col("block") % n_blocks).alias("block"))
        top_k = groups.agg(collect_list("best").alias("best")).withColumn(
            "best", merge_udf("best")
        )
    rank = (col("pos") + 1).alias("rank")
    score = (0 - col("col.loss")).alias("score")
    return top_k.select("query_id", posexplode("best")).select(
        "query_id", rank, "col.vec_id", score
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    df = df.select(col("vec_id").cast("bigint"), "embedding")
    return df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _explode_range(n: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(n - 1)))


def _group_into_blocks(
    df: DataFrame, block_column: str, n_blocks: int, vectors_column: str
) -> DataFrame:
    """Return one row per block. Ids are deduplicated and hash-partitioned, so blocks are balanced for any vectors."""
    df = df.groupBy("vec_id").agg(
        min_by("embedding", xxhash64("embedding")).alias("embedding")
    )
    blocks = df.groupBy(pmod(xxhash64("vec_id"), lit(n_blocks)).alias(block_column))
    return blocks.agg(collect_list(struct("vec_id", "embedding")).alias(vectors_column))


def quantise(ids: np.ndarray, vectors: np.ndarray) -> QuantisedBlock:
    """Quantise non-zero vectors to int8, scaling each to use the full range."""
    scales = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
    scaled = vectors / scales[:, None]
    codes = np.rint(scaled).astype(np.int8)
    norms = np.linalg.norm(scaled, axis=1) * scales
    # The 1e-9 term allows for double-precision rounding error in the bound.
    return QuantisedBlock(
        ids,
        vectors,
        codes,
        scales,
        np.linalg.norm(scaled - codes, axis=1) * scales + 1e-9 * norms,
        norms,
    )


def score_bounds(
    queries: QuantisedBlock, candidates: QuantisedBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on all inner products of two blocks, using the Cauchy-Schwarz inequality."""
    # BLAS has no integer matrix multiplication, but dot products of codes are exact in a wide enough float type.
    dtype = np.float32 if 127**2 * queries.codes.shape[1] < 2**24 else np.float64
    estimates = (
        queries.codes.astype(dtype)
        @ candidates.codes.astype(dtype).T
        * candidates.scales
    )
    estimates *= queries.scales[:, None]
    error_bounds = np.column_stack([queries.norms + queries.errors, queries.errors]) @ [
        candidates.errors,
        candidates.norms,
    ]
    return estimates - error_bounds, np.add(estimates, error_bounds, out=estimates)


def _unpack_vectors(rows: pa.StructArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids, embeddings = rows.take(np.argsort(rows.field("vec_id").to_numpy())).flatten()
    vectors = np.zeros((len(rows), width))
    vectors[np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return ids.to_numpy(), vectors


def _search_tiles(
    width: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, query_rows, candidate_rows in zip(
            batch["block"].to_pylist(), batch["queries"], batch["candidates"]
        ):
            queries, (ids, vectors) = quantise(
                *_unpack_vectors(query_rows.values, width)
            ), _unpack_vectors(candidate_rows.values, width)
            # Duplicate vectors tie, so only their k + 1 smallest ids are needed (one may be the query's own id).
            _, _, group_ids, counts = np.unique_all(
                vectors.view(f"V{8 * width}").ravel()
            )
            eligible = np.sort(
                np.argsort(group_ids, kind="stable")[positions_in_runs(counts) <= k]
            )
            candidates, chunk_size = quantise(ids[eligible], vectors[eligible]), max(
                1, _SCORES_PER_BATCH // len(eligible)
            )
            for start in range(0, len(queries.ids), chunk_size):
                query_chunk = QuantisedBlock(
                    *(column[start : start + chunk_size] for column in queries)
                )
                top_k = _tile_top_k(query_chunk, candidates, k)
                yield pa.record_batch(
                    {
                        "query_id": query_chunk.ids,
                        "block": np.full(len(top_k), block_id),
                        "best": top_k,
                    }
                )


def _tile_top_k(
    queries: QuantisedBlock, candidates: QuantisedBlock, k: int
) -> pa.ListArray:
    """Return each query's top ``k`` candidates as (negated score, id) pairs in ascending order."""
    lower, upper = score_bounds(queries, candidates)
    is_not_self = queries.ids[:, None] != candidates.ids
    lower[~is_not_self] = -np.inf
    kth = max(len(candidates.ids) - k, 0)
    lower.partition(kth, axis=1)
    rows, columns = np.nonzero((upper >= lower[:, kth, None]) & is_not_self)
    scores = np.zeros(len(rows))
    for query_values, candidate_values in zip(queries.vectors.T, candidates.vectors.T):
        scores += query_values[rows] * candidate_values[columns]
    counts = np.bincount(rows, minlength=len(queries.ids))
    top_indices = np.lexsort((columns, -scores, rows))[positions_in_runs(counts) < k]
    neighbors = pa.StructArray.from_arrays(
        [-scores[top_indices], candidates.ids[columns[top_indices]]], ["loss", "vec_id"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.minimum(counts, k)), neighbors
    )


def _merge_top_k(k: int, groups: pa.Array) -> pa.Array:
    def iter_pairs(neighbors: pa.ListScalar) -> Iterator[tuple[float, int]]:
        return zip(
            *(column.to_numpy().tolist() for column in neighbors.values.flatten())
        )

    merged = (
        list(islice(heapq.merge(*map(iter_pairs, neighbor_lists.values)), k))
        for neighbor_lists in groups
    )
    return pa.array(merged, groups.type.value_type)
