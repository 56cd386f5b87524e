"""K-means clustering over sets of items."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from stackquarry.operators.joins import skew_join
from stackquarry.operators.learning.features import (
    SEED,
    repartition_deterministically,
    build_item_index,
    with_features,
)
from stackquarry.operators.ranking import top_per_group
from stackquarry.runtime.workspace import checkpoint, store

MAX_ITERATIONS = 12
N_TOP_ITEMS = 10


class ClusteringResult(NamedTuple):
    """Each row's ``n_items``, ``cluster`` and ``distance``, and each cluster's ``size`` and ``commonest`` items."""

    members: DataFrame
    clusters: DataFrame


def assign_clusters(
    rows: DataFrame, key: str, k: int, unit_length: bool = False
) -> DataFrame:
    """Run k-means and return each row's ``key``, ``items`` and ``cluster``. The item vocabulary must be bounded."""
    rows = store(rows.select(key, "items"))
    if not (n_rows := rows.count()):
        return rows.withColumn("cluster", lit(0))
    vectors = repartition_deterministically(
        with_features(rows, key, build_item_index(rows), unit_length), key, n_rows
    )
    # The block solver fails when there are fewer distinct vectors than clusters.
    kmeans = KMeans(
        k=k,
        seed=SEED,
        maxIter=MAX_ITERATIONS,
        tol=0.01,
        solver="row",
        predictionCol="cluster",
    )
    return kmeans.fit(vectors).transform(vectors).select(key, "items", "cluster")


def cluster_sets(
    rows: DataFrame,
    key: str,
    k: int,
    unit_length: bool = False,
    assign: Callable[..., DataFrame] = assign_clusters,
) -> ClusteringResult:
    """Cluster rows by their non-empty, distinct ``items``, as binary vectors that are L2-normalized if ``unit_length``.

    Each item has its own dimension. Distances are squared Euclidean distances to the exact centroid of each cluster.
    """
    weight = size("items") ** -0.5 if unit_length else lit(1.0)
    assigned = assign(rows, key, k, unit_length)
    entries = assigned.select(
        key,
        "cluster",
        weight.alias("weight"),
        posexplode("items").alias("position", "item"),
    )

    item_totals = checkpoint(
        entries.groupBy("cluster", "item").agg(
            F.sum("weight").alias("total"),
            count("*").alias("n"),
            count_if(col("position") == 0).alias("n_first"),
        )
    )
    # One row per cluster, so at most k rows are broadcast.
    sizes = item_totals.groupBy("cluster").agg(
        F.sum("n_first").alias("size"), F.sum(col("total") ** 2).alias("total_square")
    )
    dot_products = (
        skew_join(
            entries, item_totals.select("cluster", "item", "total"), ["cluster", "item"]
        )
        .groupBy(key, "cluster")
        .agg(
            count("*").cast("int").alias("n_items"),
            F.sum(col("weight") ** 2).alias("square"),
            F.sum(col("weight") * col("total")).alias("product"),
        )
    )
    distance = (
        col("square")
        - 2 * col("product") / col("size")
        + col("total_square") / col("size") ** 2
    )
    members = dot_products.join(broadcast(sizes), "cluster").withColumn(
        "distance", greatest(distance, lit(0.0))
    )

    clusters = sizes.select("cluster", "size").join(
        most_frequent_items(item_totals, "cluster"), "cluster"
    )
    return ClusteringResult(
        members.select(key, "n_items", "cluster", "distance"), clusters
    )


def most_frequent_items(counts: DataFrame, group: str) -> DataFrame:
    """Return each group's top items in rank order as ``commonest``, given rows of ``item`` and its count ``n``."""
    ranked = top_per_group(counts, [group], [desc("n"), "item"], N_TOP_ITEMS).groupBy(
        group
    )
    return ranked.agg(
        sort_array(collect_list(struct("rank", "item", "n"))).alias("commonest")
    )
