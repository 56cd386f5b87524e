"""Approximate nearest neighbours for every vector in a corpus, without an all-pairs comparison.

Each *layout* is a random-projection partitioning of the vectors into cells of bounded size, which are searched by
brute force. Recall is estimated by exact search on a fixed-size sample. While it is below target, more layouts are
added, emitting only matches that improve on a vector's current top k. Each layout has a fixed cost per vector.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from stackquarry.operators.joins import skew_join
from stackquarry.operators.neighbors.exact import (
    nearest_neighbors,
    rank_matches,
    to_unit_matrix,
)
from stackquarry.operators.ranking import top_per_group
from stackquarry.runtime.workspace import checkpoint, run_concurrently, store

ROWS_PER_CELL = 1_024
N_FIRST_LAYOUTS = 8
# This sample size estimates a recall of 0.97 to within about half a percent.
N_PROBES = 1_000
_ROWS_PER_TASK = 500_000
_MATCHES_SCHEMA = "query bigint, neighbor bigint, similarity double"
_SIMILARITY_TOLERANCE = 1e-9

Batches = Iterator[pa.RecordBatch]
_log = logging.getLogger(__name__)


def approximate_neighbors(
    vectors: DataFrame, k: int, recall: float = 0.97, rows_per_cell: int = ROWS_PER_CELL
) -> DataFrame:
    """Find up to ``k`` other rows near each ``query``, with exact ``similarity``, at roughly the target ``recall``.

    Identical vectors share one result. Ties go to the smallest id, so only the first ``k + 1`` duplicates can be
    neighbours and need to be searched, which bounds the cost of heavily duplicated vectors.
    """
    candidates = store(
        top_per_group(vectors, ["vector"], ["id"], k + 1).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    graph = _build_neighbor_graph(
        candidates.select("node", "vector"), k + 1, recall, rows_per_cell
    )
    neighbors = skew_join(
        graph, candidates.select(col("node").alias("neighbor"), "id"), "neighbor"
    )
    neighbors = neighbors.select(
        col("query").alias("node"), col("id").alias("neighbor"), "similarity"
    )
    id_to_node = skew_join(
        vectors, candidates.filter(col("rank") == 1).select("vector", "node"), "vector"
    )
    matches = skew_join(
        id_to_node.select(col("id").alias("query"), "node"), neighbors, "node"
    ).drop("node")
    return rank_matches(matches.filter(col("query") != col("neighbor")), k)


def _build_neighbor_graph(
    points: DataFrame, k: int, target_recall: float, rows_per_cell: int
) -> DataFrame:
    """Return the top ``k`` matches found for each ``node``, including the self-match."""
    n_points = points.count()
    n_layouts = N_FIRST_LAYOUTS

    def search(df: DataFrame, layouts: range) -> DataFrame:
        n_tasks = max(
            points.sparkSession.sparkContext.defaultParallelism,
            len(layouts) * n_points // _ROWS_PER_TASK,
        )
        schema = f"{df.schema.toDDL()}, layout bigint, region bigint, height double"
        sort_cols = "layout", "region", "height"
        hashed = df.mapInArrow(partial(_place, layouts), schema).repartitionByRange(
            n_tasks, *sort_cols
        )
        return hashed.sortWithinPartitions(*sort_cols).mapInArrow(
            partial(_search_cells, k, rows_per_cell), _MATCHES_SCHEMA
        )

    def keep_top_k(matches: DataFrame) -> DataFrame:
        # A query has at most k matches per layout, and one shuffle on query serves both deduplication and ranking.
        pairs = (
            matches.repartition("query")
            .groupBy("query", "neighbor")
            .agg(F.max("similarity").alias("similarity"))
        )
        return checkpoint(rank_matches(pairs, k))

    initial_matches = search(
        points.withColumn("hurdle", lit(-math.inf)), range(n_layouts)
    )
    graph, ground_truth = run_concurrently(
        points.sparkSession,
        partial(keep_top_k, initial_matches),
        partial(_sample_ground_truth, points, k),
    )
    while (recall := _estimate_recall(graph, ground_truth)) < target_recall:
        # Each layout finds roughly the same fraction of the neighbours that are still missing.
        growth = math.log(max(1 - target_recall, 1e-3)) / math.log(
            1 - max(recall, 0.01)
        )
        layouts = range(
            n_layouts, math.ceil(n_layouts * min(max(1.1 * growth, 1.25), 4))
        )
        threshold = (
            when(count("*") == k, F.min("similarity") + _SIMILARITY_TOLERANCE)
            .otherwise(-math.inf)
            .alias("hurdle")
        )
        with_thresholds = checkpoint(
            points.join(
                graph.groupBy(col("query").alias("node")).agg(threshold), "node"
            )
        )
        graph = keep_top_k(
            graph.drop("rank").unionByName(search(with_thresholds, layouts))
        )
        n_layouts = layouts.stop
    n_compared = (n_layouts * rows_per_cell + min(N_PROBES, n_points)) * n_points
    _log.info(
        "Compared at most %d pairs of %d vectors, for a measured recall of %.3f",
        n_compared,
        n_points,
        recall,
    )
    return graph


def _sample_ground_truth(points: DataFrame, k: int) -> DataFrame:
    """Run exact search on a pseudo-random sample; return each ``query``'s match count and ``least`` similarity."""
    probes = points.orderBy(xxhash64("vector")).limit(N_PROBES)
    matches = nearest_neighbors(
        *(df.toDF("id", "vector") for df in (probes, points)), k
    ).groupBy("query")
    return checkpoint(
        matches.agg(count("*").alias("n_exact"), F.min("similarity").alias("least"))
    )


def _estimate_recall(graph: DataFrame, ground_truth: DataFrame) -> float:
    """Estimate the graph's recall on the sampled queries, excluding self-matches and counting ties as hits."""
    hits = count_if(
        col("similarity") >= col("least") - 4 * _SIMILARITY_TOLERANCE
    ).alias("n_hits")
    probes = (
        graph.join(broadcast(ground_truth), "query")
        .groupBy("query", "n_exact")
        .agg(hits)
    )
    n_hits, n_exact = probes.agg(
        F.sum(col("n_hits") - 1), F.sum(col("n_exact") - 1)
    ).first()
    return n_hits / n_exact if n_exact else 1.0


def _place(layouts: range, batches: Batches) -> Batches:
    """Hash each vector with 62 random hyperplanes per layout. One more projection orders vectors with equal hashes."""
    for batch in batches:
        normalized = to_unit_matrix(batch["vector"])
        for layout in layouts:
            projections = normalized @ np.random.default_rng(layout).normal(
                size=(normalized.shape[1], 63)
            )
            hashes = (projections[:, 1:] > 0) @ (1 << np.arange(62))
            columns = [
                *batch.columns,
                np.full(len(batch), layout),
                hashes,
                projections[:, 0],
            ]
            yield pa.record_batch(
                columns, [*batch.column_names, "layout", "region", "height"]
            )


def _search_cells(k: int, rows_per_cell: int, batches: Batches) -> Batches:
    """Bisect each layout's rows along the line between two random vectors until they fit a cell, then search it."""
    for batch in batches:
        nodes, thresholds, layouts = (
            batch[name].to_numpy() for name in ("node", "hurdle", "layout")
        )
        normalized = to_unit_matrix(batch["vector"])
        rng = np.random.default_rng(layouts[0])
        cells = [np.flatnonzero(layouts == layout) for layout in np.unique(layouts)]
        for rows in cells:
            if len(rows) > rows_per_cell:
                pivot_a, pivot_b = normalized[rng.choice(rows, 2, replace=False)]
                cells += np.array_split(
                    rows[np.argsort(normalized[rows] @ (pivot_a - pivot_b))], 2
                )
            else:
                cosines = normalized[rows] @ normalized[rows].T
                queries, neighbors = _top_k_above_threshold(
                    cosines, thresholds[rows], k
                )
                matches = (
                    nodes[rows[queries]],
                    nodes[rows[neighbors]],
                    cosines[queries, neighbors],
                )
                yield pa.record_batch(
                    list(matches), ["query", "neighbor", "similarity"]
                )


def _top_k_above_threshold(
    cosines: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of entries above their row's threshold, limited to the top ``k`` per row."""
    mask = cosines > thresholds[:, None]
    if (rows_over_k := np.flatnonzero(np.count_nonzero(mask, axis=1) > k)).size:
        mask[rows_over_k] = False
        mask[
            rows_over_k[:, None],
            np.argpartition(cosines[rows_over_k], -k, axis=1)[:, -k:],
        ] = True
    return np.divmod(np.flatnonzero(mask), len(cosines))
