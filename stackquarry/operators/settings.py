"""Rule-based checks and rare-value detection for resource settings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    transform,
)

from stackquarry.functions.arrays import coalesce_to_empty
from stackquarry.operators.joins import skew_join
from stackquarry.runtime.workspace import checkpoint
from stackquarry.sources.rules import RuleBook


def known_settings() -> Column:
    """Return a resource's distinct ``settings`` that have a non-null property name and value."""
    non_null = F.filter(
        coalesce_to_empty("settings"),
        lambda setting: setting.prop.isNotNull() & setting.val.isNotNull(),
    )
    return array_distinct(non_null)


def triggered_rules(rules: RuleBook) -> Column:
    """Return the setting rules whose ``prop=val`` terms all match the resource, ordered by rule ID."""
    setting_terms = transform(
        known_settings(), lambda setting: concat_ws("=", setting.prop, setting.val)
    )
    return rules.matching_items("setting", setting_terms)


def applicable_rules(rules: RuleBook) -> Column:
    """Return the setting rules for which the resource sets every referenced property, regardless of value."""
    return rules.matching_items(
        "setting", known_settings().prop, term_as=lambda term: term.partition("=")[0]
    )


def finding_rates(resources: DataFrame, rules: RuleBook, group_by: str) -> DataFrame:
    """Count the applicable (``n_exposed``) and flagged (``n_flagged``) resources per ``finding`` and ``group_by`` value."""
    findings = explode(array_distinct(applicable_rules(rules).label))
    is_flagged = array_contains(triggered_rules(rules).label, col("finding")).alias(
        "flagged"
    )
    exposed = (
        resources.withColumn("finding", findings)
        .select("program", "name", group_by, "finding", is_flagged)
        .distinct()
    )
    return exposed.groupBy("finding", group_by).agg(
        count("*").alias("n_exposed"), count_if("flagged").alias("n_flagged")
    )


def rare_values(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    max_rare_percent: int,
    min_mode_percent: int,
) -> DataFrame:
    """Return rows whose value makes up at most ``max_rare_percent`` of their group, with ``n_value`` and ``n_group``.

    Groups whose most common value is below ``min_mode_percent`` have no baseline to compare against and are skipped.
    """
    df = checkpoint(df)
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("n_value"))
    group_stats = value_counts.groupBy(*keys).agg(
        F.sum("n_value").alias("n_group"), F.max("n_value").alias("n_norm")
    )
    eligible_groups = group_stats.filter(
        col("n_norm") * 100 >= col("n_group") * min_mode_percent
    ).drop("n_norm")
    rare_counts = skew_join(value_counts, eligible_groups, keys).filter(
        col("n_value") * 100 <= col("n_group") * max_rare_percent
    )
    return skew_join(df, rare_counts, [*keys, value_col])
