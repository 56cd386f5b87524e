"""Detect anomalous programs and rare or insecure resource settings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, inline, try_divide

from stackquarry.operators import settings
from stackquarry.operators.graphs.structure import graph_sizes
from stackquarry.operators.joins import skew_join
from stackquarry.operators.outliers import with_robust_z_scores
from stackquarry.plans.resources import inputs
from stackquarry.registry import query
from stackquarry.sources.rules import read_rules


@query
def anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Flag programs whose resource, type or edge counts are outliers by robust z-score, relative to tested programs."""
    resources = inputs.read_resources(spark, data_dir)
    type_counts = resources.groupBy("program").agg(
        count_distinct("resource_type").alias("n_types")
    )
    features = ["n_resources", "n_types", "n_edges"]
    sizes = graph_sizes(resources).join(type_counts, "program")
    scored = with_robust_z_scores(
        sizes.join(inputs.read_test_status(spark, data_dir), "program", "left"),
        features,
        "tested",
    )
    return scored.select(
        "program", *features, "score", (col("score") > threshold).alias("is_anomaly")
    )


@query
def rare_settings(
    spark: SparkSession, data_dir: str, rare_percent: int = 5, norm_percent: int = 20
) -> DataFrame:
    """Flag property values that are rare for their resource type. Free-text properties, such as labels, are skipped."""
    resources = inputs.read_known_resources(spark, data_dir)
    entries = resources.select(
        "program", "name", inline(settings.known_settings()), "shared_type"
    ).distinct()
    rare = settings.rare_values(
        entries, ["shared_type", "prop"], "val", rare_percent, norm_percent
    )
    return rare.withColumn("share", col("n_value") / col("n_group"))


@query
def insecure_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the setting rules and list each resource's findings, each with the lowest matching ``rule_id``."""
    triggered_rules = inline(settings.triggered_rules(read_rules(spark, data_dir)))
    matches = inputs.read_resources(spark, data_dir).select(
        "program", "name", "repository", "resource_type", triggered_rules
    )
    findings = matches.groupBy(
        "program", "name", col("label").alias("finding"), "repository", "resource_type"
    )
    return findings.agg(F.min("rule_id").alias("rule_id"))


def _with_risk_ratio(rates: DataFrame) -> DataFrame:
    """Add each group's finding ``rate``, the pooled ``other_rate`` of all other groups, and their ``risk_ratio``."""

    def sum_other_groups(count_col: str) -> Column:
        return F.sum(count_col).over(Window.partitionBy("finding")) - col(count_col)

    rate = try_divide("n_flagged", "n_exposed")
    other_rate = try_divide(
        sum_other_groups("n_flagged"), sum_other_groups("n_exposed")
    )
    return rates.withColumns(
        {
            "rate": rate,
            "other_rate": other_rate,
            "risk_ratio": try_divide(rate, other_rate),
        }
    )


@query
def findings_by_tool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare misconfiguration rates across tools, counting only resources that specify the setting."""
    resources = inputs.read_known_resources(spark, data_dir)
    return _with_risk_ratio(
        settings.finding_rates(resources, read_rules(spark, data_dir), "solution")
    )


@query
def findings_by_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare misconfiguration rates of tested and untested programs, to validate testing as a proxy for quality."""
    resources = skew_join(
        inputs.read_resources(spark, data_dir),
        inputs.read_test_status(spark, data_dir),
        "program",
    )
    return _with_risk_ratio(
        settings.finding_rates(resources, read_rules(spark, data_dir), "tested")
    )
