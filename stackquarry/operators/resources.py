"""Normalize cloud resource types across IaC tools and build per-program baskets of resource types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from stackquarry.functions.arrays import collect_sorted_set
from stackquarry.operators.joins import skew_join
from stackquarry.sources.schemas import CHANGE_TYPES


def with_aliases(df: DataFrame, aliases: DataFrame, how: str = "inner") -> DataFrame:
    """Join the alias table on ``resource_type`` to add ``solution``, ``provider`` and ``shared_type``."""
    alias_lookup = aliases.select(
        "resource_type", "solution", "provider", "shared_type"
    )
    return skew_join(df, alias_lookup, "resource_type", how)


def type_spellings(aliases: DataFrame) -> DataFrame:
    """Map each source code ``spelling`` (a tool-specific type name or a call name) to its ``shared_type``."""
    spellings = aliases.withColumn(
        "spelling", explode(array("resource_type", "call_name"))
    )
    return spellings.groupBy("spelling").agg(F.min("shared_type").alias("shared_type"))


def type_baskets(
    resources: DataFrame, aliases: DataFrame, group_by: Sequence[str] = ("program",)
) -> DataFrame:
    """Collect each group's distinct shared types into a sorted ``items`` array, omitting groups that have none.

    The sets are partially aggregated before the shuffle, and their size is bounded by the alias table.
    """
    return (
        with_aliases(resources, aliases)
        .groupBy(*group_by)
        .agg(collect_sorted_set("shared_type").alias("items"))
    )


def is_valid_change() -> Column:
    """Check that a change feed row has a commit timestamp and a known change type. Never evaluates to null."""
    return col("committed_at").isNotNull() & col("change_type").isin(
        *CHANGE_TYPES
    ).eqNullSafe(True)
