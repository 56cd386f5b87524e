"""Models for vocabularies that grow with the data, such as the words of free text.

MLlib holds a coefficient for every item in driver memory. Here weights and centroids are DataFrames with one row per
item, which are joined to the examples.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_union,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    first,
    get,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    to_json,
    unhex,
    when,
    xxhash64,
)

from stackquarry.operators.joins import skew_join
from stackquarry.runtime.workspace import checkpoint, store

ITEMS_PER_SHARD = 500_000
_INTERCEPT_ITEM = ""
_N_STEPS = 150
_WEIGHTS_SCHEMA = "item string, weight double, n bigint"


def fit_item_weights(
    examples: DataFrame,
    label: str,
    regularization: float,
    n_rounds: int = 3,
    items_per_shard: int = ITEMS_PER_SHARD,
) -> DataFrame:
    """Fit a logistic regression and return the ``weight`` of each string ``item``; the empty item is the intercept.

    Uses iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010). Examples are hash-partitioned into shards of
    bounded size. In each round, every shard trains the weights of its own items, and the results are averaged per item.
    """
    rows = examples.select(
        array_union("items", lit([_INTERCEPT_ITEM])).alias("items"),
        col(label).alias("label"),
    )
    rows = store(rows.groupBy("items", "label").count())
    n_shards = (rows.agg(F.sum(size("items"))).first()[0] or 0) // items_per_shard + 1
    rows = rows.withColumn("order", xxhash64("items", "label")).withColumn(
        "shard", pmod("order", lit(n_shards))
    )
    shard_items = store(rows.select("shard", explode("items").alias("item")).distinct())
    weights = examples.sparkSession.createDataFrame([], _WEIGHTS_SCHEMA).drop("n")
    for iteration in range(n_rounds if n_shards > 1 else 1):
        shard_weights = skew_join(shard_items, weights, "item").groupBy("shard")
        train = partial(_train_shard, regularization, 0.3 / 4**iteration)
        updates = (
            rows.groupBy("shard")
            .cogroup(shard_weights)
            .applyInArrow(lambda left, right: train(left, right), _WEIGHTS_SCHEMA)
        )
        weighted_mean = F.sum(col("weight") * col("n")) / F.sum("n")
        weights = store(updates.groupBy("item").agg(weighted_mean.alias("weight")))
    return weights


def _train_shard(
    regularization: float, rate: float, examples: pa.Table, known: pa.Table
) -> pa.Table:
    """Run full-batch Adam with a decaying learning rate on one shard, starting from the ``known`` weights."""
    examples = examples.sort_by("order")
    item_lists = examples["items"].combine_chunks()
    encoded = item_lists.flatten().dictionary_encode()
    row_indices = pc.list_parent_indices(item_lists).to_numpy()
    items = encoded.indices.to_numpy()
    labels = examples["label"].to_numpy()
    counts = examples["count"].to_numpy()
    weights = (
        known["weight"]
        .take(pc.index_in(encoded.dictionary, known["item"]))
        .fill_null(0)
        .to_numpy()
        .copy()
    )
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _N_STEPS + 1):
        errors = (
            (0.5 + 0.5 * np.tanh(np.bincount(row_indices, weights[items]) / 2) - labels)
            * counts
            / counts.sum()
        )
        gradient = np.bincount(items, errors[row_indices]) + regularization * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        step_size = (
            rate
            * (1 - step / (_N_STEPS + 1))
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-9)
    n_examples = np.bincount(items, counts[row_indices]).astype(np.int64)
    return pa.table({"item": encoded.dictionary, "weight": weights, "n": n_examples})


def score_items(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace each row's ``items`` with a ``score`` from 0 to 1, using weights from :func:`fit_item_weights`."""
    rows = store(rows.withColumn("_row", monotonically_increasing_id()))
    exploded = rows.select(
        "_row", explode(array_union("items", lit([_INTERCEPT_ITEM]))).alias("item")
    )
    # Decimal sums are order-independent, so rows with the same items get identical scores.
    margins = (
        skew_join(exploded, weights, "item")
        .groupBy("_row")
        .agg(F.sum(col("weight").cast("decimal(18, 12)")))
    )
    score = 1 / (1 + exp(-coalesce("_margin", lit(0))))
    scored = (
        rows.drop("items")
        .join(margins.toDF("_row", "_margin"), "_row", "left")
        .withColumn("score", score)
    )
    return scored.drop("_row", "_margin")


def assign_by_tables(
    rows: DataFrame, key: str, k: int, unit_length: bool = False, n_rounds: int = 6
) -> DataFrame:
    """Return each row's ``key``, ``items`` and k-means ``cluster``, running Lloyd's algorithm on the distinct sets.

    The initial centroids are ``3 * k`` pseudo-random sets. The smallest clusters are pruned after each iteration until
    ``k`` remain, so that a poor seed does not waste a cluster.
    """
    rows = store(
        rows.select(key, "items", unhex(md5(to_json(sort_array("items")))).alias("set"))
    )
    value = (size("items") ** -0.5 if unit_length else lit(1.0)).alias("value")
    sets = store(
        rows.groupBy("set")
        .agg(first("items").alias("items"), count("*").alias("n"))
        .select("*", value)
    )
    seeds = sets.orderBy("set").limit(3 * k).coalesce(1)
    assigned = checkpoint(
        seeds.withColumn("cluster", monotonically_increasing_id().cast("int"))
    )
    for i in range(n_rounds):
        sizes = (
            assigned.groupBy("cluster")
            .sum("n")
            .orderBy(desc("sum(n)"), "cluster")
            .take(max(3 - i, 1) * k)
        )
        if not sizes:
            break
        assigned = _assign_nearest_centroids(sets, assigned, dict(sizes))
    return skew_join(rows, assigned.select("set", "cluster"), "set").drop("set")


def _assign_nearest_centroids(
    sets: DataFrame, assigned: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    """Assign each set to the cluster with the nearest centroid, renumbering clusters by their position in ``sizes``."""
    position = (array_position(lit(list(sizes)), col("cluster")) - 1).cast("int")
    contribution = (
        col("value") * col("n") / get(lit(list(sizes.values())), position)
    ).alias("mass")
    entries = assigned.filter(position >= 0).select(
        position.alias("place"), contribution, explode("items").alias("item")
    )
    centroid_cols = [f"centre_{i}" for i in range(len(sizes))]
    means = (
        F.sum(when(col("place") == i, col("mass")).otherwise(0))
        for i in range(len(sizes))
    )
    centroids = checkpoint(
        entries.groupBy("item").agg(*means).toDF("item", *centroid_cols)
    )
    sq_norms = centroids.agg(*(F.sum(col(name) ** 2) for name in centroid_cols)).first()

    joined = skew_join(
        sets.select("set", "value", explode("items").alias("item")),
        centroids,
        "item",
        "left",
    ).fillna(0)
    distances = array(
        *(
            F.round(sq_norm - 2 * F.sum(col("value") * col(name)), 9)
            for name, sq_norm in zip(centroid_cols, sq_norms)
        )
    )
    nearest = (
        (array_position(distances, array_min(distances)) - 1)
        .cast("int")
        .alias("cluster")
    )
    return checkpoint(sets.join(joined.groupBy("set").agg(nearest), "set"))
