"""Frequent pattern mining over the resource types of programs.

Patterns use shared type names so that they are not specific to whichever tool dominates the data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, shiftright, size

from stackquarry.functions.arrays import collect_sorted_set
from stackquarry.functions.numbers import percent
from stackquarry.operators import cooccurrence, itemsets, significance
from stackquarry.operators.itemsets import MinSupport, itemset_name
from stackquarry.operators.resources import type_baskets
from stackquarry.plans.resources import inputs
from stackquarry.registry import query
from stackquarry.runtime.workspace import checkpoint

# Maps each resource type naming scheme to its column.
TYPE_COLUMNS = {"raw": "resource_type", "shared": "shared_type"}


@query
def resource_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count, Jaccard index and lift for each pair of resource types."""
    pairs = cooccurrence.cooccurrence(inputs.read_baskets(spark, data_dir))
    return pairs.withColumnsRenamed({"item_a": "type_a", "item_b": "type_b"})


@query
def cooccurrence_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of possible type pairs that co-occur in any program, for raw and shared type names."""
    resources = inputs.read_resources_with_types(spark, data_dir)
    type_names = resources.select("program", *TYPE_COLUMNS.values()).toDF(
        "basket", *TYPE_COLUMNS
    )
    counts = cooccurrence.count_distinct_pairs(
        type_names.unpivot("basket", None, "naming", "item").dropna(), "naming"
    )
    naming_schemes = spark.range(1, numPartitions=1).select(
        explode(lit(list(TYPE_COLUMNS))).alias("naming")
    )
    possible_pairs = shiftright(col("n_items") * (col("n_items") - 1), 1)
    return (
        naming_schemes.join(counts, "naming", "left")
        .fillna(0)
        .select(
            "naming",
            col("n_baskets").alias("n_programs"),
            col("n_items").alias("n_types"),
            col("n_pairs").alias("nonzero_pairs"),
            possible_pairs.alias("possible_pairs"),
            percent("n_pairs", possible_pairs).alias("pct_nonzero"),
        )
    )


@query
def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_percent: int = 2, min_programs: int = 5
) -> DataFrame:
    """Mine all itemsets of resource types, of any size, that meet the minimum support."""
    freq_itemsets = itemsets.mine_itemsets(
        inputs.read_baskets(spark, data_dir), MinSupport(min_percent, min_programs)
    )
    return freq_itemsets.select(
        itemset_name("pattern").alias("itemset"),
        size("pattern").alias("n_types"),
        col("n").alias("n_programs"),
        "support",
    )


@query
def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_percent: int = 2,
    min_programs: int = 5,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules that predict an additional resource type from a frequent itemset."""
    freq_itemsets = itemsets.mine_itemsets(
        inputs.read_baskets(spark, data_dir), MinSupport(min_percent, min_programs)
    )
    rules = itemsets.derive_rules(freq_itemsets, min_confidence)
    return rules.withColumn("antecedent", itemset_name("antecedent")).withColumnRenamed(
        "n", "n_programs"
    )


@query
def missing_companions(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.9
) -> DataFrame:
    """List the resource types that high-confidence association rules predict for a program but that it lacks."""
    baskets = checkpoint(inputs.read_baskets(spark, data_dir))
    rules = itemsets.derive_rules(itemsets.mine_itemsets(baskets), 0).filter(
        F.round("confidence", 9) >= min_confidence
    )
    return itemsets.find_rule_violations(baskets, rules).withColumnRenamed(
        "consequent", "missing_type"
    )


@query
def contrast_patterns(
    spark: SparkSession, data_dir: str, min_percent: int = 2, min_programs: int = 5
) -> DataFrame:
    """Compare the support of each frequent itemset in tested and untested catalog programs with a chi-square test."""
    baskets = inputs.read_baskets(spark, data_dir).join(
        inputs.read_test_status(spark, data_dir), "program"
    )
    contrasts = itemsets.contrast_itemsets(
        baskets, "tested", MinSupport(min_percent, min_programs)
    )
    return contrasts.withColumn("pattern", itemset_name("pattern")).toDF(
        "itemset",
        "n_tested",
        "n_untested",
        "support_tested",
        "support_untested",
        "chi_square",
    )


@query
def pattern_significance(
    spark: SparkSession, data_dir: str, false_share: float = 0.05
) -> DataFrame:
    """Test which itemsets differ significantly between tested and untested programs, clustering errors by repository."""
    differences = significance.clustered_differences(
        _build_test_status_comparison(spark, data_dir)
    )
    output_cols = itemset_name("pattern").alias("itemset"), col("n_clusters").alias(
        "n_repositories"
    )
    return significance.with_fdr_correction(
        differences.select(*output_cols, "difference", "std_error"), false_share
    )


@query
def pattern_intervals(
    spark: SparkSession, data_dir: str, n_draws: int = 200, level: float = 0.95
) -> DataFrame:
    """Bootstrap confidence intervals for each itemset's tested vs. untested support gap, resampling by repository."""
    intervals = significance.bootstrap_differences(
        _build_test_status_comparison(spark, data_dir), n_draws, level
    )
    return intervals.withColumn("pattern", itemset_name("pattern")).withColumnRenamed(
        "pattern", "itemset"
    )


def _build_test_status_comparison(
    spark: SparkSession, data_dir: str
) -> significance.Comparison:
    programs = inputs.read_resources_with_types(spark, data_dir).groupBy("program")
    baskets = programs.agg(
        collect_sorted_set("shared_type").alias("items"),
        F.min("repository").alias("repository"),
    )
    labeled_baskets = baskets.filter(size("items") > 0).join(
        inputs.read_test_status(spark, data_dir), "program"
    )
    return significance.Comparison.of(labeled_baskets, "tested", "repository")


@query
def patterns_by_provider(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Rank each provider's type pairs and triples by repository count, so a repository of many examples counts once."""
    keys = ["provider", "repository", "program"]
    baskets = type_baskets(
        inputs.read_resources(spark, data_dir),
        inputs.read_aliases(spark, data_dir),
        keys,
    )
    return cooccurrence.top_small_patterns(baskets, *keys, k).select(
        "provider",
        "rank",
        "itemset",
        col("n_owners").alias("n_repositories"),
        col("n_members").alias("n_programs"),
    )
