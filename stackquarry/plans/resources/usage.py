"""Usage statistics for resource types and cloud providers, and coverage gaps in the dataset."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stackquarry.functions.arrays import nested_literal, collect_sorted_set
from stackquarry.functions.numbers import percent
from stackquarry.operators.aliasing import suggest_aliases
from stackquarry.operators.catalog import filter_redistributable
from stackquarry.operators.covering import greedy_set_cover
from stackquarry.operators.frequencies import value_counts
from stackquarry.operators.joins import skew_join, union_all
from stackquarry.operators.resources import type_baskets, with_aliases
from stackquarry.plans.resources import inputs
from stackquarry.registry import query
from stackquarry.runtime.workspace import checkpoint
from stackquarry.sources.schemas import LANGUAGES, PROVIDERS, SOLUTIONS
from stackquarry.sources.sinks import publish_result
from stackquarry.sources.snapshots import publish
from stackquarry.sources.tables import read_catalog, read_table

# Alias suggestions are evaluated separately at each of these minimum resource counts per type.
SUPPORT_THRESHOLDS = (1, 5, 20)


@query
def normalize_resources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each resource to its shared type, and write the types missing from the alias table as ``unmapped_types``."""
    resources = (
        inputs.read_resources(spark, data_dir)
        .select("program", "name", "resource_type")
        .distinct()
    )
    status = (
        when(col("shared_type").isNotNull(), "mapped")
        .when(col("resource_type").isNull(), "untyped")
        .otherwise("unmapped")
    )
    normalized = with_aliases(
        resources, inputs.read_aliases(spark, data_dir), "left"
    ).withColumn("status", status)
    with publish(spark, output_dir) as snapshot_dir:
        normalized.write.parquet(f"{snapshot_dir}/resources")
        written = spark.read.schema(normalized.schema).parquet(
            f"{snapshot_dir}/resources"
        )
        unmapped = value_counts(
            written.filter(col("status") == "unmapped"), "resource_type"
        )
        unmapped.withColumnRenamed("n", "n_resources").write.parquet(
            f"{snapshot_dir}/unmapped_types"
        )
    return written


@query
def infer_type_aliases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hidden_provider: str = "azure",
) -> DataFrame:
    """Suggest a shared type for each unmapped type, and write precision and recall on a held-out provider's aliases.

    The aliases of ``hidden_provider`` are used only for evaluation. Pass an empty string to train on all providers.
    """
    aliases = inputs.read_aliases(spark, data_dir)
    is_hidden = col("provider") == hidden_provider
    predictions = suggest_aliases(
        inputs.read_resources(spark, data_dir), aliases.filter(~is_hidden)
    )
    labeled = checkpoint(
        predictions.join(aliases.filter(is_hidden), "resource_type", "left")
    )
    held_out = col("shared_type").isNotNull().alias("held_out")

    by_threshold = labeled.filter(held_out).withColumn(
        "min_resources", explode(lit(list(SUPPORT_THRESHOLDS)))
    )
    n_correct = count_if(col("suggested") == col("shared_type"))
    metrics = by_threshold.filter(col("n_resources") >= col("min_resources")).groupBy(
        "min_resources"
    )
    metrics = metrics.agg(
        count("*").alias("n_types"),
        n_correct.alias("n_right"),
        try_divide(n_correct, count("suggested")).alias("precision"),
        (n_correct / count("*")).alias("recall"),
    )
    suggestions = labeled.select(
        "resource_type", "n_resources", held_out, "suggested", "confidence"
    )
    return publish_result("aliases", suggestions, output_dir, quality=metrics)


@query
def provider_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each tool's programs by the cloud provider, or combination of providers, that they deploy to."""
    resources = inputs.read_resources(spark, data_dir).select(
        "program", "name", "repository", "resource_type"
    )
    resource_counts = checkpoint(
        with_aliases(resources.distinct(), inputs.read_aliases(spark, data_dir))
        .groupBy("program", "solution", "repository", "provider")
        .agg(count("*").alias("n"))
    )
    programs = resource_counts.groupBy("program", "solution").agg(
        array_join(collect_sorted_set("provider"), "+").alias("providers"),
        F.min(struct("repository", "provider")).alias("first_part"),
    )
    breakdown = (
        skew_join(resource_counts, programs, ["program", "solution"])
        .groupBy("solution", "providers")
        .agg(
            count_if(struct("repository", "provider") == col("first_part")).alias(
                "n_programs"
            ),
            count_distinct("repository").alias("n_repositories"),
            F.sum("n").alias("n_resources"),
        )
    )
    return breakdown.withColumn(
        "pct",
        percent("n_programs", F.sum("n_programs").over(Window.partitionBy("solution"))),
    )


def _read_shareable_program_traits(
    spark: SparkSession, data_dir: str, *resource_cols: str
) -> DataFrame:
    """Join redistributable catalog programs of a supported tool and language to their distinct ``resource_cols``."""
    programs = read_catalog(spark, data_dir, "programs").withColumnRenamed(
        "id", "program"
    )
    supported = programs.filter(
        col("solution").isin(*SOLUTIONS) & col("language").isin(*LANGUAGES)
    )
    resources = inputs.read_known_resources(spark, data_dir).filter(
        col("provider").isin(*PROVIDERS)
    )
    redistributable = filter_redistributable(
        supported, read_catalog(spark, data_dir, "repositories")
    )
    return skew_join(
        redistributable,
        resources.select("program", *resource_cols).distinct(),
        "program",
    )


@query
def training_subset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, budget: int = 100
) -> DataFrame:
    """Select redistributable programs by greedy set cover over (tool, language, provider, resource type) combinations.

    ``n_new`` counts the combinations that a program adds to those selected before it, so any prefix of the ranking is
    also a good subset. Combinations that occur only in unselected programs are written as ``uncovered``.
    """
    combination = struct("solution", "language", "provider", "shared_type").alias(
        "item"
    )
    candidates = _read_shareable_program_traits(
        spark, data_dir, "provider", "shared_type"
    ).select("program", combination)
    selected, uncovered = greedy_set_cover(candidates, "program", budget)
    n_covered = F.sum("n_new").over(Window.orderBy("rank"))
    n_combinations = F.sum("n_new").over(Window.partitionBy()) + uncovered.count()
    coverage_cols = n_covered.alias("n_covered"), (n_covered / n_combinations).alias(
        "coverage"
    )
    subset = selected.select("rank", "program", "n_new", *coverage_cols)
    return publish_result(
        "subset", subset, output_dir, uncovered=uncovered.select("item.*")
    )


@query
def coverage_gaps(
    spark: SparkSession, data_dir: str, min_programs: int = 30
) -> DataFrame:
    """Classify the coverage of every tool, language and provider combination by its redistributable program count."""
    dimensions = ["solution", "language", "provider"]
    programs = _read_shareable_program_traits(spark, data_dir, "provider")
    combinations = [
        dict(zip(dimensions, values, strict=True))
        for values in product(SOLUTIONS, LANGUAGES, PROVIDERS)
    ]
    grid = spark.range(1, numPartitions=1).select(
        inline(
            nested_literal(
                combinations,
                "array<struct<solution:string,language:string,provider:string>>",
            )
        )
    )
    counts = (
        union_all([programs.select(*dimensions, "program", "repository"), grid])
        .groupBy(*dimensions)
        .agg(
            count_distinct("program").alias("n_programs"),
            count_distinct("repository").alias("n_repositories"),
        )
    )
    n_programs = col("n_programs")
    status = (
        when(n_programs == 0, "missing")
        .when(n_programs < min_programs, "thin")
        .otherwise("covered")
    )
    return counts.withColumn("status", status)


@query
def scenario_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each resource type's share of the curated scenarios with its share of real programs."""
    scenarios = read_table(spark, data_dir, "scenarios").withColumn(
        "resource_type", explode("resource_types")
    )
    scenarios = type_baskets(
        scenarios, inputs.read_aliases(spark, data_dir), ["scenario_id", "difficulty"]
    )
    # Append a null sentinel to every basket so that the same aggregation also yields the total basket counts.
    exploded_types = explode(array_append("items", lit(None).cast("string")))
    counts = checkpoint(
        union_all([inputs.read_baskets(spark, data_dir), scenarios])
        .withColumn("shared_type", exploded_types)
        .groupBy("shared_type")
        .agg(
            count("program").alias("n_programs"),
            count("scenario_id").alias("n_scenarios"),
            avg("difficulty").alias("mean_difficulty"),
        )
    )
    share_cols = [
        try_divide(f"n_{entity}s", counts.agg(F.max(f"n_{entity}s")).scalar()).alias(
            f"{entity}_share"
        )
        for entity in ("program", "scenario")
    ]
    type_counts = counts.filter(col("shared_type").isNotNull())
    return type_counts.select(
        "shared_type", "n_programs", "n_scenarios", *share_cols, "mean_difficulty"
    )


@query
def approx_type_reach(
    spark: SparkSession, data_dir: str, precision: int = 13
) -> DataFrame:
    """Estimate distinct program and repository counts per type and provider, with totals labeled ``ALL``.

    Resources are scanned once into HyperLogLog sketches of ``2 ** precision`` buckets (about 1% error by default).
    Totals are computed by merging those sketches.
    """
    distinct_cols = {"approx_programs": "program", "approx_repositories": "repository"}
    sketch_aggs = (
        hll_sketch_agg(xxhash64(column), precision).alias(name)
        for name, column in distinct_cols.items()
    )
    estimate_aggs = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in distinct_cols
    )
    sketches = (
        inputs.read_known_resources(spark, data_dir)
        .groupBy("provider", "shared_type")
        .agg(*sketch_aggs)
    )
    return sketches.cube("provider", "shared_type").agg(*estimate_aggs).fillna("ALL")
