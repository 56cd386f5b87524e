"""Test for differences in pattern support between two groups, with clustered data and multiple-testing correction.

Programs in the same repository are often copies of one another, so they are not independent observations. Standard
errors are therefore cluster-robust, using either the sandwich estimator (Liang and Zeger, 1986) or a Poisson bootstrap.
"""

import math
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    md5,
    percentile,
    pmod,
    reflect,
    sequence,
    size,
    sqrt,
    stddev,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from stackquarry.functions.arrays import bind_once
from stackquarry.operators.itemsets import (
    DEFAULT_SUPPORT,
    MinSupport,
    match_baskets_to_patterns,
    mine_itemsets,
)
from stackquarry.operators.joins import skew_join, union_all
from stackquarry.operators.ranking import with_prefix_sum
from stackquarry.runtime.sizing import broadcast_if_small
from stackquarry.runtime.workspace import checkpoint, store

# Standard errors and probabilities below this threshold are treated as floating-point noise.
EPSILON = 1e-9
# Approximate number of basket-pattern matches aggregated per task, which determines task memory usage.
MATCHES_PER_TASK = 75_000
KINDS_PER_SLICE = 500
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(n) for n in range(13)))
_P_VALUE_BUCKETS = 4_096


class Comparison(NamedTuple):
    """Inputs to a two-group test. ``kinds`` has ``n_with`` and ``n_without`` counts per ``cluster`` and distinct basket.

    ``patterns`` has the frequent patterns, each with the number ``n`` of baskets that contain it.
    """

    patterns: DataFrame
    kinds: DataFrame

    @classmethod
    def of(
        cls,
        baskets: DataFrame,
        flag_col: str,
        cluster_col: str,
        min_support: MinSupport = DEFAULT_SUPPORT,
    ) -> "Comparison":
        """Build a comparison between the baskets where ``flag_col`` is true and those where it is false."""
        baskets = checkpoint(
            baskets.select("items", flag_col, col(cluster_col).alias("cluster"))
        )
        counts = count_if(flag_col).alias("n_with"), count_if(~col(flag_col)).alias(
            "n_without"
        )
        patterns = mine_itemsets(baskets, min_support).select("pattern", "n")
        return cls(
            checkpoint(patterns),
            checkpoint(baskets.groupBy("cluster", "items").agg(*counts)),
        )


def _group_sums(prefix: str) -> list[Column]:
    return [
        F.sum(f"n_{group}").alias(f"{prefix}_{group}") for group in ("with", "without")
    ]


def _support_difference(size_with: Column, size_without: Column) -> Column:
    return (
        try_divide("n_with", size_with) - try_divide("n_without", size_without)
    ).alias("difference")


def clustered_differences(
    comparison: Comparison, kinds_per_slice: int = KINDS_PER_SLICE
) -> DataFrame:
    """Estimate the support ``difference`` and ``std_error`` of each ``pattern``, with the ``n_clusters`` containing it.

    Both estimates are null if either group is empty. Clusters without the pattern also contribute, but are not
    scanned for it: their residuals are derived from the sums of squares and cross products of all cluster sizes.

    A cluster with more than ``kinds_per_slice`` distinct baskets is salted across tasks, without affecting the result.
    """
    n_slices = ceil(count("*") / kinds_per_slice).alias("n_slices")
    cluster_sizes = checkpoint(
        comparison.kinds.groupBy("cluster").agg(*_group_sums("size"), n_slices)
    )
    size_with, size_without = (
        col(f"size_{group}").cast("decimal(18, 0)") for group in ("with", "without")
    )
    moments = (
        F.sum(size_with * size_with),
        F.sum(size_with * size_without),
        F.sum(size_without * size_without),
    )
    n_with, n_without, *totals = map(
        lit,
        cluster_sizes.agg(F.sum("size_with"), F.sum("size_without"), *moments).first(),
    )

    pattern_counts = store(_pattern_counts_by_cluster(comparison, cluster_sizes))
    # A basket without the pattern lowers its cluster's residual by `down` ("with" group) or raises it by `up` ("without").
    coefs = try_divide("n_with", n_with**2).alias("down"), try_divide(
        "n_without", n_without**2
    ).alias("up")
    rates = (
        pattern_counts.groupBy("pattern")
        .agg(*_group_sums("n"))
        .select("pattern", _support_difference(n_with, n_without), *coefs)
    )
    coef_with = col("down")
    coef_without = col("up")
    residual = (
        _support_difference(n_with, n_without)
        - coef_with * col("size_with")
        + coef_without * col("size_without")
    )

    # Sum of squared residuals for clusters without the pattern. Complete the square to avoid catastrophic cancellation.
    ss_with, ss_cross, ss_without = (
        (total - moment).cast("double") for total, moment in zip(totals, moments)
    )
    numerator = (
        coef_with * ss_with - coef_without * ss_cross
    ) ** 2 + coef_without**2 * greatest(
        ss_with * ss_without - ss_cross**2, lit(0.0)
    )
    unmatched_ss = coalesce(
        try_divide(numerator, ss_with), coef_without**2 * ss_without
    )
    by_pattern = skew_join(
        pattern_counts, broadcast_if_small(rates), "pattern"
    ).groupBy("pattern", "difference", "down", "up")
    std_error = sqrt(F.sum(residual**2) + unmatched_ss).alias("std_error")
    return by_pattern.agg(count("*").alias("n_clusters"), std_error).drop("down", "up")


def _pattern_counts_by_cluster(
    comparison: Comparison, cluster_sizes: DataFrame
) -> DataFrame:
    """Count matching baskets (``n_with``, ``n_without``) per ``pattern`` and cluster, alongside the cluster's sizes.

    Matches far outnumber baskets, so baskets are repartitioned by cluster and matches are aggregated locally.
    Large clusters are salted into slices that are matched separately, and only their partial sums are shuffled.
    """
    n_matches = comparison.patterns.agg(F.sum("n")).first()[0] or 0
    n_partitions = max(
        cluster_sizes.sparkSession.sparkContext.defaultParallelism,
        n_matches // MATCHES_PER_TASK + 1,
    )
    patterns = broadcast_if_small(comparison.patterns.select("pattern"))
    baskets = checkpoint(skew_join(comparison.kinds, cluster_sizes, "cluster"))
    is_single_slice = col("n_slices") == 1
    unsalted = baskets.filter(is_single_slice).repartition(n_partitions, "cluster")
    salted = baskets.filter(~is_single_slice).repartition(
        n_partitions, "cluster", pmod(xxhash64("items"), "n_slices")
    )
    keys = "pattern", "cluster", "size_with", "size_without"
    counts = (
        match_baskets_to_patterns(df, patterns).groupBy(*keys).agg(*_group_sums("n"))
        for df in (unsalted, salted)
    )
    return union_all(counts).drop("cluster")


def bootstrap_differences(
    comparison: Comparison, n_resamples: int = 200, level: float = 0.95, seed: int = 0
) -> DataFrame:
    """Bootstrap the support ``difference`` of each ``pattern``, with ``std_error`` and ``low``/``high`` percentiles.

    Each resample gives every cluster a Poisson weight derived from its ID and the seed, so no sample is collected
    and results are reproducible. Resamples with an empty group are skipped. Identical baskets are aggregated across
    clusters before pattern matching.
    """
    hash_key = concat_ws(":", lit(seed), col("cluster").cast("string"), "draw")
    uniform = conv(substring(md5(hash_key), 1, 8), 16, 10).cast("bigint") / 2**32
    poisson_weight = bind_once(
        uniform, lambda u: size(F.filter(lit(_POISSON_CDF), lambda cdf: cdf <= u))
    )
    # Draw 0 is the original sample.
    is_resample = col("draw") > 0
    samples = comparison.kinds.withColumn(
        "draw", explode(sequence(lit(0), lit(n_resamples)))
    )
    samples = samples.withColumn(
        "times", when(is_resample, poisson_weight).otherwise(1)
    ).filter(col("times") > 0)
    weighted = samples.withColumns(
        {name: col(name) * col("times") for name in ("n_with", "n_without")}
    )
    draws = collect_list(struct("draw", "n_with", "n_without")).alias("draws")
    basket_counts = checkpoint(
        weighted.groupBy("items", "draw")
        .agg(*_group_sums("n"))
        .groupBy("items")
        .agg(draws)
    )

    sample_sizes = (
        basket_counts.select(inline("draws")).groupBy("draw").agg(*_group_sums("size"))
    )
    sample_sizes_array = sample_sizes.agg(collect_list(struct("*"))).scalar()
    matches = match_baskets_to_patterns(basket_counts, comparison.patterns).select(
        "pattern", inline("draws")
    )
    counts = comparison.patterns.withColumn("sizes", sample_sizes_array).select(
        "pattern", inline("sizes")
    )
    counts = counts.join(
        matches.groupBy("pattern", "draw").agg(*_group_sums("n")),
        ["pattern", "draw"],
        "left",
    ).fillna(0)
    difference = _support_difference(col("size_with"), col("size_without"))
    resampled_difference = when(is_resample, difference)
    return counts.groupBy("pattern").agg(
        F.max(when(~is_resample, difference)).alias("difference"),
        stddev(resampled_difference).alias("std_error"),
        percentile(resampled_difference, (1 - level) / 2).alias("low"),
        percentile(resampled_difference, (1 + level) / 2).alias("high"),
    )


def with_fdr_correction(estimates: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add a two-sided z-test ``p_value`` from ``difference`` and ``std_error``, and control the false discovery rate.

    ``q_value`` is the Benjamini-Hochberg (1995) adjusted p-value, and a row is ``significant`` if it is at most
    ``alpha``. Both values are null without a usable standard error, and are reported as 0 below ``EPSILON``.
    """
    scaled_z = F.abs("difference") / col("std_error") / math.sqrt(2)
    # Spark has no built-in error function, so call the one in its bundled Commons Math library.
    p_value = reflect(
        lit("org.apache.commons.math3.special.Erf"), lit("erfc"), scaled_z
    ).cast("double")
    with_p_values = checkpoint(
        estimates.withColumn("p_value", when(col("std_error") >= EPSILON, p_value))
    )
    adjusted = skew_join(
        with_p_values,
        _q_values(with_p_values.select("p_value").dropna()),
        "p_value",
        "left",
    )
    rounded_cols = {
        name: when(col(name) < EPSILON, 0.0).otherwise(col(name))
        for name in ("p_value", "q_value")
    }
    return adjusted.withColumns(rounded_cols).withColumn(
        "significant", (col("q_value") <= alpha).eqNullSafe(True)
    )


def _q_values(tests: DataFrame) -> DataFrame:
    """For each distinct ``p_value``, find the minimum ``p * n_tests / rank`` at or above it, using range buckets."""
    p_value_counts = (
        tests.groupBy("p_value")
        .count()
        .withColumn("range", floor(col("p_value") ** 0.125 * _P_VALUE_BUCKETS))
    )
    ranked = with_prefix_sum(
        p_value_counts, "count", "n_smaller", [], col("range"), ["p_value"]
    )
    ratio = (
        col("p_value")
        * tests.agg(count("*")).scalar()
        / (col("n_smaller") + col("count"))
    )
    ratios = checkpoint(ranked.select("range", "p_value", ratio.alias("ratio")))
    higher_buckets_window = Window.orderBy(desc("range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_mins = ratios.groupBy("range").agg(F.min("ratio").alias("least"))
    bucket_mins = bucket_mins.select(
        "range", F.min("least").over(higher_buckets_window).alias("beyond")
    )
    running_min = F.min("ratio").over(
        Window.partitionBy("range").orderBy(desc("p_value"))
    )
    return ratios.join(bucket_mins, "range").select(
        "p_value", least(running_min, "beyond").alias("q_value")
    )
