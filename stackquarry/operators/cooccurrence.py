"""Item co-occurrence counts, computed as matrix products to avoid exploding baskets into pairs."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    from_json,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    to_json,
    when,
    xxhash64,
)

from stackquarry.functions.arrays import collect_sorted_set
from stackquarry.operators.itemsets import match_baskets_to_patterns, itemset_name
from stackquarry.operators.joins import skew_join, union_all
from stackquarry.operators.ranking import top_per_group
from stackquarry.runtime.sizing import broadcast_if_small
from stackquarry.runtime.workspace import checkpoint

# Items per side of a matrix product block. Bounds task memory regardless of vocabulary size.
BLOCK_ITEMS = 1_024
# Number of a basket's 64-bit bitmap words that one task pairs with all of that basket's other words.
WORDS_PER_SLICE = 256


def pair_counts(baskets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the baskets (``n``) containing each pair ``item_a <= item_b``, grouped by the string columns ``group_cols``.

    When both items are equal, ``n`` is the count of that item. Each task multiplies a batch's basket-by-item
    matrix by its transpose, so output size depends on the vocabulary rather than the number of baskets.
    """
    group_key = to_json(array(*group_cols)) if group_cols else lit("[]")
    partial_counts = baskets.select(group_key.alias("keys"), "items").mapInArrow(
        _count_batch_pairs, "keys string, item_a string, item_b string, n bigint"
    )
    counts = partial_counts.groupBy("keys", "item_a", "item_b").agg(
        F.sum("n").alias("n")
    )
    decoded_keys = [
        from_json("keys", "array<string>")[index].alias(key)
        for index, key in enumerate(group_cols)
    ]
    return counts.select(*decoded_keys, "item_a", "item_b", "n")


def _count_batch_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group_key in batch["keys"].unique():
            baskets = batch["items"].filter(pc.equal(batch["keys"], group_key))
            for item_a, item_b, counts in _upper_triangle(baskets):
                yield pa.record_batch(
                    {
                        "keys": pa.repeat(group_key, len(counts)),
                        "item_a": item_a,
                        "item_b": item_b,
                        "n": counts,
                    }
                )


def _upper_triangle(
    baskets: pa.ListArray,
) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    items = baskets.flatten()
    vocabulary = items.unique().sort()
    rows = baskets.value_parent_indices().to_numpy()
    columns = pc.index_in(items, vocabulary).to_numpy()

    def build_block(start: int) -> np.ndarray:
        in_block = (columns >= start) & (columns < start + BLOCK_ITEMS)
        matrix = np.zeros((len(baskets), min(BLOCK_ITEMS, len(vocabulary) - start)))
        matrix[rows[in_block], columns[in_block] - start] = 1
        return matrix

    for left, right in combinations_with_replacement(
        range(0, len(vocabulary), BLOCK_ITEMS), 2
    ):
        product = np.triu(build_block(left).T @ build_block(right), left - right)
        a, b = np.nonzero(product)
        yield vocabulary.take(a + left), vocabulary.take(b + right), product[
            a, b
        ].astype(np.int64)


def cooccurrence(baskets: DataFrame) -> DataFrame:
    """Return each co-occurring pair ``item_a < item_b`` with ``n_both``, ``n_a``, ``n_b``, ``jaccard`` and ``lift``."""
    baskets = checkpoint(baskets.select("items"))
    item_counts = baskets.select(explode("items").alias("item")).groupBy("item").count()
    pairs = (
        pair_counts(baskets)
        .filter(col("item_a") < col("item_b"))
        .withColumnRenamed("n", "n_both")
    )
    pairs = pairs.join(item_counts.toDF("item_a", "n_a"), "item_a").join(
        item_counts.toDF("item_b", "n_b"), "item_b"
    )
    n_both, n_a, n_b = (col(name).cast("double") for name in ("n_both", "n_a", "n_b"))
    lift = n_both * baskets.agg(count("*")).scalar() / (n_a * n_b)
    return pairs.select(
        "item_a",
        "item_b",
        "n_both",
        "n_a",
        "n_b",
        (n_both / (n_a + n_b - n_both)).alias("jaccard"),
        lift.alias("lift"),
    )


def count_distinct_pairs(
    basket_items: DataFrame, group_col: str, words_per_slice: int = WORDS_PER_SLICE
) -> DataFrame:
    """Compute ``n_baskets``, ``n_items`` and ``n_pairs`` per group from ``basket`` and ``item`` rows.

    ``n_pairs`` is the exact number of distinct co-occurring pairs. Both the vocabulary and individual baskets may
    be large. An item that occurs in only one basket cannot produce duplicate pairs, so its pairs are derived from
    the basket size. The remaining items are indexed and processed as bitmaps in 64-by-64 tiles.
    """
    basket_id = xxhash64("basket")
    items = basket_items.groupBy(group_col, "item").agg(
        count("*").alias("n_uses"),
        F.min(basket_id).alias("home"),
        (F.min(basket_id) < F.max(basket_id)).alias("is_shared"),
    )
    # Give adjacent IDs to frequent items, and to rare items from the same basket, so they pack into few bitmap words.
    sorted_items = items.orderBy(
        group_col, when(col("is_shared"), col("n_uses")).desc(), "home"
    )
    item_ids = broadcast_if_small(
        sorted_items.drop("n_uses", "home").withColumn(
            "number", monotonically_increasing_id()
        )
    )
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (col("number") % 64).cast("int")
    )
    bitmaps = checkpoint(
        skew_join(basket_items, item_ids, [group_col, "item"])
        .groupBy(
            group_col, "basket", "is_shared", shiftright("number", 6).alias("word")
        )
        .agg(bit_or(bit_mask).alias("bits"))
    )
    basket_stats = bitmaps.groupBy(group_col, "basket").agg(
        F.sum(bit_count("bits")).alias("size"),
        F.sum(when(col("is_shared"), 0).otherwise(bit_count("bits"))).alias(
            "n_private"
        ),
        ceil(count_if("is_shared") / words_per_slice).alias("n_slices"),
    )
    private_pairs = shiftright(
        col("n_private") * (2 * col("size") - col("n_private") - 1), 1
    )
    partials = [
        item_ids.select(group_col, lit(1).alias("n_items")),
        basket_stats.select(
            group_col, lit(1).alias("n_baskets"), private_pairs.alias("n_pairs")
        ),
        _partner_counts(
            skew_join(bitmaps.filter("is_shared"), basket_stats, [group_col, "basket"]),
            group_col,
        ),
    ]
    return (
        union_all(partials)
        .groupBy(group_col)
        .agg(*(F.sum(name).alias(name) for name in ("n_baskets", "n_items", "n_pairs")))
    )


def _partner_counts(bitmaps: DataFrame, group_col: str) -> DataFrame:
    """For each item and bitmap word, count that word's co-occurring items with a higher ID as ``n_pairs``."""
    left = bitmaps.select(
        group_col,
        "basket",
        pmod(xxhash64("word"), "n_slices").alias("slice"),
        "word",
        "bits",
    )
    right = bitmaps.select(
        group_col,
        "basket",
        explode(sequence(lit(0), col("n_slices") - 1)).alias("slice"),
        col("word").alias("partner_word"),
        col("bits").alias("partner_bits"),
    )
    tiles = left.join(right, [group_col, "basket", "slice"]).filter(
        col("word") <= col("partner_word")
    )
    set_bits = F.filter(
        sequence(lit(0), lit(63)), lambda position: bit_get("bits", position) == 1
    )
    exploded = (
        tiles.drop("basket", "slice")
        .distinct()
        .withColumn("position", explode(set_bits))
    )
    partners = exploded.groupBy(group_col, "word", "position", "partner_word").agg(
        bit_or("partner_bits").alias("partners")
    )
    higher_mask = call_function("shiftleft", lit(-2).cast("bigint"), col("position"))
    higher_bits = col("partners").bitwiseAND(
        when(col("word") == col("partner_word"), higher_mask).otherwise(-1)
    )
    return partners.select(group_col, bit_count(higher_bits).alias("n_pairs"))


def top_small_patterns(
    baskets: DataFrame, group_col: str, owner_col: str, member_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` itemsets of size 2 or 3 per group, ranked by distinct owners with the set in one basket.

    Returns ``rank``, ``itemset``, ``n_owners`` and ``n_members``. Ties are broken by distinct members, then by name.
    Exact counts are computed only for candidates that can still reach the top ``k``.
    """
    baskets = checkpoint(baskets)
    pairs = checkpoint(_candidate_pairs(baskets, group_col, owner_col, k))
    # Apriori pruning: no itemset has more support than its subsets, so a triple is a candidate only if its pairs all are.
    triples = pairs.join(
        pairs.toDF(group_col, "item_b", "item_c"), [group_col, "item_b"]
    )
    triples = triples.join(
        pairs.toDF(group_col, "item_a", "item_c"), [group_col, "item_a", "item_c"]
    )
    candidates = pairs.select(
        group_col, array("item_a", "item_b").alias("pattern")
    ).unionByName(
        triples.select(group_col, array("item_a", "item_b", "item_c").alias("pattern"))
    )
    counts = (
        match_baskets_to_patterns(baskets, candidates, [group_col])
        .groupBy(group_col, itemset_name("pattern").alias("itemset"))
        .agg(
            count_distinct(owner_col).alias("n_owners"),
            count_distinct(member_col).alias("n_members"),
        )
    )
    return top_per_group(
        counts, [group_col], [desc("n_owners"), desc("n_members"), "itemset"], k
    )


def _candidate_pairs(
    baskets: DataFrame, group_col: str, owner_col: str, k: int
) -> DataFrame:
    """Return the pairs whose upper bound on owner count reaches the ``k``-th highest lower bound.

    The lower bound uses each owner's largest basket, and the upper bound uses the union of all its baskets.
    """
    owners = baskets.select(
        group_col, owner_col, "items", explode("items").alias("item")
    ).groupBy(group_col, owner_col)
    owners = owners.agg(
        max_by("items", size("items")).alias("certain"),
        collect_sorted_set("item").alias("possible"),
    )
    counts = pair_counts(
        owners.unpivot(group_col, ["certain", "possible"], "bound", "items"),
        [group_col, "bound"],
    )
    counts = checkpoint(counts.filter(col("item_a") < col("item_b")))
    top_lower_bounds = top_per_group(
        counts.filter(col("bound") == "certain"), [group_col], [desc("n")], k
    )
    thresholds = top_lower_bounds.filter(col("rank") == k).select(
        group_col, col("n").alias("hurdle")
    )
    upper_bounds = counts.filter(col("bound") == "possible").join(
        thresholds, group_col, "left"
    )
    return upper_bounds.filter(col("n") >= coalesce("hurdle", lit(0))).select(
        group_col, "item_a", "item_b"
    )
