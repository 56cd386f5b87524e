"""Frequent itemsets and association rules over baskets, which are rows with an array of distinct ``items``."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_remove,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from stackquarry.functions.arrays import contains_all, nested_literal
from stackquarry.functions.numbers import chi_square
from stackquarry.operators.joins import skew_join, union_all
from stackquarry.runtime.sizing import collect_bounded
from stackquarry.runtime.workspace import checkpoint, run_concurrently

MAX_GROUPS = 100


@dataclass(frozen=True)
class MinSupport:
    """Minimum support: a frequent pattern occurs in at least ``percent`` percent of cases and ``at_least`` times."""

    percent: int = 2
    at_least: int = 5

    def min_count(self, n_cases: int) -> int:
        """Return the minimum number of occurrences for a pattern to be frequent."""
        return max(self.at_least, -(-n_cases * self.percent // 100))

    def fraction(self, n_cases: int) -> float:
        """Return the support fraction that MLlib rounds up to exactly :meth:`min_count`."""
        return (self.min_count(n_cases) - 0.5) / n_cases


DEFAULT_SUPPORT = MinSupport()


def itemset_name(items: Column | str) -> Column:
    """Return the sorted items as a comma-separated string."""
    return array_join(sort_array(items), ",")


def mine_itemsets(
    baskets: DataFrame, support: MinSupport = DEFAULT_SUPPORT
) -> DataFrame:
    """Return every frequent ``pattern`` of any size, with its basket count ``n`` and relative ``support``."""
    checkpointed = checkpoint(baskets.select("items"))
    return _run_fp_growth(checkpointed, checkpointed.count(), support)


def _run_fp_growth(
    baskets: DataFrame, n_baskets: int, support: MinSupport
) -> DataFrame:
    """Run FP-growth. It merges identical baskets into prefix trees before the shuffle, so duplicates are cheap."""
    if n_baskets < support.min_count(n_baskets):
        itemsets = baskets.limit(0).select("items", lit(0).cast("bigint").alias("freq"))
    else:
        itemsets = (
            FPGrowth(minSupport=support.fraction(n_baskets)).fit(baskets).freqItemsets
        )
    return itemsets.toDF("pattern", "n").withColumn(
        "support", try_divide("n", lit(n_baskets))
    )


def derive_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Derive rules from ``antecedent`` to one ``consequent``, with ``n``, ``support``, ``confidence`` and ``lift``."""
    itemsets = checkpoint(itemsets.withColumn("pattern", sort_array("pattern")))
    candidates = itemsets.withColumn("consequent", explode("pattern"))
    candidates = candidates.withColumn(
        "antecedent", array_remove("pattern", col("consequent"))
    )
    antecedents = itemsets.select(
        col("pattern").alias("antecedent"), col("n").alias("n_antecedent")
    )
    consequents = itemsets.filter(size("pattern") == 1).select(
        col("pattern")[0].alias("consequent"), col("support").alias("base_rate")
    )
    confidence = col("n") / col("n_antecedent")
    rules = candidates.join(antecedents, "antecedent").filter(
        confidence >= min_confidence
    )
    return skew_join(rules, consequents, "consequent").select(
        "antecedent",
        "consequent",
        "n",
        "support",
        confidence.alias("confidence"),
        (confidence / col("base_rate")).alias("lift"),
    )


def match_baskets_to_patterns(
    baskets: DataFrame, patterns: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each basket to every ``pattern`` it contains, using the pattern's first item as a join key."""
    keyed_patterns = patterns.withColumn("_anchor", col("pattern")[0])
    joined = skew_join(
        baskets.withColumn("_anchor", explode("items")),
        keyed_patterns,
        [*by, "_anchor"],
    )
    return joined.filter(contains_all(col("items"), col("pattern"))).drop("_anchor")


def contrast_itemsets(
    baskets: DataFrame, flag: str, support: MinSupport = DEFAULT_SUPPORT
) -> DataFrame:
    """Count each frequent ``pattern`` among the baskets with and without ``flag``.

    Returns ``n_with``, ``n_without``, ``support_with``, ``support_without`` and ``chi_square``.
    """
    checkpointed = checkpoint(baskets.select("items", flag))
    n_baskets, n_flagged = checkpointed.agg(count("*"), count_if(flag)).first()
    patterns = _run_fp_growth(checkpointed, n_baskets, support).select(
        sort_array("pattern").alias("name"), "pattern", "n"
    )
    # Match only the distinct flagged baskets. Unflagged counts are derived from each pattern's total.
    flagged_baskets = (
        checkpointed.filter(col(flag)).groupBy("items").agg(count("*").alias("n_with"))
    )
    matches = match_baskets_to_patterns(flagged_baskets, patterns.drop("n")).select(
        "name", "n_with"
    )
    counts = (
        union_all([matches, patterns.select("name", "n", lit(0).alias("n_with"))])
        .groupBy(col("name").alias("pattern"))
        .agg(
            F.sum("n_with").alias("n_with"),
            (F.sum("n") - F.sum("n_with")).alias("n_without"),
        )
    )
    size_with = lit(n_flagged)
    size_without = lit(n_baskets - n_flagged)
    return counts.withColumns(
        {
            "support_with": try_divide("n_with", size_with),
            "support_without": try_divide("n_without", size_without),
            "chi_square": chi_square(
                col("n_with"), size_with, col("n_without"), size_without
            ),
        }
    )


def itemsets_by_group(
    baskets: DataFrame, group: str, flag: str, support: MinSupport = DEFAULT_SUPPORT
) -> DataFrame:
    """Find each ``pattern`` that is frequent in any of at most ``MAX_GROUPS`` groups, and count it in every group.

    Returns the group, its ``n`` baskets with the pattern, the ``n_with`` of those that have ``flag``, and ``support``.
    """
    sizes = dict(
        collect_bounded(
            baskets.groupBy(group).count(), MAX_GROUPS, f"values of {group}"
        )
    )
    # If there are no groups, use an empty placeholder group to preserve the output schema.
    jobs = [
        partial(_run_fp_growth, baskets.filter(col(group) == key), n, support)
        for key, n in sizes.items() or [("", 0)]
    ]
    itemsets = union_all(run_concurrently(baskets.sparkSession, *jobs))
    patterns = checkpoint(
        itemsets.select(sort_array("pattern").alias("pattern")).distinct()
    )
    basket_counts = baskets.groupBy(group, "items").agg(
        count("*").alias("n"), count_if(flag).alias("n_with")
    )
    grid = patterns.select(
        "pattern",
        explode(nested_literal(sizes, "map<string,bigint>")).alias(group, "size"),
    )
    counts = (
        union_all([match_baskets_to_patterns(basket_counts, patterns), grid])
        .fillna(0)
        .groupBy("pattern", group)
    )
    return counts.agg(
        F.sum("n").alias("n"),
        F.sum("n_with").alias("n_with"),
        (F.sum("n") / F.sum("size")).alias("support"),
    )


def find_rule_violations(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``consequent`` missing from a basket that contains the antecedents of ``n_rules`` rules for it.

    ``antecedent`` and ``confidence`` come from the violated rule with the highest confidence, with ties broken by the
    shortest antecedent. Duplicate baskets are checked once.
    """
    matches = match_baskets_to_patterns(
        baskets.select("items").distinct(),
        rules.withColumnRenamed("antecedent", "pattern"),
    )
    sort_keys = (-F.round("confidence", 9)).alias("doubt"), size("pattern").alias(
        "n_types"
    )
    best_rule = F.min(
        struct(*sort_keys, itemset_name("pattern").alias("antecedent"), "confidence")
    )
    violations = matches.filter(~array_contains("items", col("consequent"))).groupBy(
        "items", "consequent"
    )
    violations = violations.agg(
        count("*").alias("n_rules"),
        *(best_rule[name].alias(name) for name in ("antecedent", "confidence")),
    )
    return skew_join(baskets, violations, "items").drop("items")
