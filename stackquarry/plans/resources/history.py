"""Queries over the change history of programs' resources."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, count, count_if, lag, size

from stackquarry.functions.periods import (
    month_name,
    month_start,
    quarter_name,
    quarter_start,
)
from stackquarry.operators.change_points import detect_stable_segments
from stackquarry.operators.itemsets import MinSupport
from stackquarry.operators.joins import union_all
from stackquarry.operators.ranking import running_total
from stackquarry.operators.resources import is_valid_change, with_aliases
from stackquarry.operators.sequences import frequent_sequences
from stackquarry.plans.resources import inputs
from stackquarry.registry import query
from stackquarry.sources.tables import read_table

CHANGE_COUNT_COLUMNS = {"n_added": "add", "n_modified": "modify", "n_removed": "remove"}


def _read_known_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = read_table(spark, data_dir, "resource_changes").filter(is_valid_change())
    return with_aliases(changes, inputs.read_aliases(spark, data_dir))


@query
def frequent_change_sequences(
    spark: SparkSession, data_dir: str, min_percent: int = 2, min_programs: int = 3
) -> DataFrame:
    """Mine frequent sequences of two or three changes across programs, such as ``add:bucket > add:function``."""
    events = _read_known_changes(spark, data_dir).select(
        "program",
        concat_ws(":", "change_type", "shared_type").alias("step"),
        col("committed_at").alias("time"),
    )
    return frequent_sequences(
        events, "program", MinSupport(min_percent, min_programs)
    ).select(
        array_join("steps", " > ").alias("sequence"),
        size("steps").alias("n_steps"),
        col("n").alias("n_programs"),
        "support",
    )


@query
def resource_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes and first-time adopting programs per resource type and quarter."""
    changes = _read_known_changes(spark, data_dir).withColumn(
        "quarter", quarter_start("committed_at")
    )
    additions = changes.filter(col("change_type") == "add").groupBy(
        "shared_type", col("program").alias("adopter")
    )
    event_dfs = [
        changes.select("shared_type", "quarter", "change_type", "change_id").distinct(),
        additions.agg(F.min("quarter").alias("quarter")),
    ]
    count_aggs = [
        count_if(col("change_type") == change_type).alias(name)
        for name, change_type in CHANGE_COUNT_COLUMNS.items()
    ]
    quarterly_counts = (
        union_all(event_dfs)
        .groupBy("shared_type", "quarter")
        .agg(*count_aggs, count("adopter").alias("n_adopters"))
    )
    return quarterly_counts.select(
        "shared_type",
        quarter_name("quarter").alias("period"),
        *CHANGE_COUNT_COLUMNS,
        "n_adopters",
        running_total("n_adopters", "shared_type", "quarter").alias(
            "cumulative_adopters"
        ),
    )


@query
def usage_shifts(spark: SparkSession, data_dir: str, penalty: float = 2.0) -> DataFrame:
    """Detect change points in each resource type's monthly share of additions, and return the segments between them.

    A type with no change points has one segment (``stretch``). A lower ``penalty`` detects smaller and shorter shifts.
    """
    additions = _read_known_changes(spark, data_dir).filter(col("change_type") == "add")
    events = additions.select(
        "change_id", "shared_type", month_start("committed_at").alias("month")
    ).distinct()
    share = col("n") / col("total")
    return detect_stable_segments(events, "shared_type", "month", penalty).select(
        "shared_type",
        "stretch",
        month_name("first").alias("first_month"),
        month_name("last").alias("last_month"),
        col("n").alias("n_added"),
        share.alias("share"),
        (
            share
            - lag(share).over(Window.partitionBy("shared_type").orderBy("stretch"))
        ).alias("shift"),
    )
