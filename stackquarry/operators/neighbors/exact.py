"""Exact nearest-neighbour search, with one pass over the corpus per block of queries."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rint

from stackquarry.operators.joins import union_all
from stackquarry.operators.ranking import top_per_group
from stackquarry.runtime.workspace import checkpoint

QUERIES_PER_PASS = 20_000
# Similarities equal to nine decimal places are ties, so floating-point summation order cannot change a ranking.
_TIE_SCALE = 1e9
_MATRIX_CELLS = 1 << 22


def nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    queries_per_pass: int = QUERIES_PER_PASS,
) -> DataFrame:
    """Return the top ``k`` matches per ``query`` as ``neighbor``, ``similarity`` and ``rank``, breaking ties by id.

    The queries are broadcast to avoid shuffling the corpus, and each task emits only its local top matches.
    More than ``queries_per_pass`` queries are split into blocks that each take one pass.
    """
    block = queries.select("id", "vector").limit(queries_per_pass + 1).toArrow()
    if block.num_rows > queries_per_pass:
        halves = checkpoint(queries).randomSplit([1.0, 1.0])
        return union_all(
            checkpoint(nearest_neighbors(half, corpus, k, queries_per_pass))
            for half in halves
        )
    search = partial(
        _search_partition, corpus.sparkSession.sparkContext.broadcast(block), k
    )
    return rank_matches(
        corpus.select("id", "vector").mapInArrow(
            search, matches_schema(queries, corpus)
        ),
        k,
    )


def matches_schema(queries: DataFrame, corpus: DataFrame) -> str:
    """Return the DDL schema for the output of :func:`best_matches`."""
    query_type, neighbor_type = (
        df.schema["id"].dataType.simpleString() for df in (queries, corpus)
    )
    return f"query {query_type}, neighbor {neighbor_type}, similarity double"


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Rank each query's matches and keep the top ``k``."""
    return top_per_group(
        matches, ["query"], [rint(col("similarity") * _TIE_SCALE).desc(), "neighbor"], k
    )


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of vectors to a float64 matrix with L2-normalized rows."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def best_matches(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` matches in ``corpus`` for each query, breaking ties by smallest id."""
    corpus = corpus.sort_by("id")
    query_indices = [np.empty(0, np.int64)]
    corpus_indices = [np.empty(0, np.int64)]
    similarities = [np.empty(0)]
    if queries.num_rows and corpus.num_rows:
        query_matrix = to_unit_matrix(queries["vector"])
        corpus_matrix = to_unit_matrix(corpus["vector"]).T
        n_corpus = corpus.num_rows
        n_matches = min(k, n_corpus)
        batch_size = max(1, _MATRIX_CELLS // n_corpus)
        for start in range(0, len(query_matrix), batch_size):
            cosines = query_matrix[start : start + batch_size] @ corpus_matrix
            # The fractional term breaks ties by position, and therefore by id.
            sort_keys = np.arange(n_corpus) / n_corpus - np.rint(cosines * _TIE_SCALE)
            top_k = np.argpartition(sort_keys, n_matches - 1, axis=1)[:, :n_matches]
            query_indices.append(
                np.repeat(np.arange(start, start + len(top_k)), n_matches)
            )
            corpus_indices.append(top_k.ravel())
            similarities.append(np.take_along_axis(cosines, top_k, axis=1).ravel())
    return pa.table(
        {
            "query": queries["id"].take(np.concatenate(query_indices)),
            "neighbor": corpus["id"].take(np.concatenate(corpus_indices)),
            "similarity": np.concatenate(similarities),
        }
    )


def _search_partition(
    queries: Broadcast, k: int, corpus: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in corpus:
        yield from best_matches(queries.value, pa.table(batch), k).to_batches()
