"""Frequency counts and percentages by value. Null keys are excluded from the groups unless stated otherwise.

Counts can also be computed from pre-aggregated input, where ``ROW_COUNT_COLUMN`` holds each row's weight, so that
several reports can share one scan.
"""

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from stackquarry.functions.numbers import compare_mask, percent
from stackquarry.functions.periods import quarter_name, quarter_start
from stackquarry.operators.ranking import sort_single_partition

ROW_COUNT_COLUMN = "_copies"


def copies(df: DataFrame) -> Column:
    """Return the row weight: ``ROW_COUNT_COLUMN`` if the input is pre-aggregated, otherwise 1."""
    return col(ROW_COUNT_COLUMN) if ROW_COUNT_COLUMN in df.columns else lit(1)


def count_rows(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate expression for the weighted row count, optionally filtered by ``condition``."""
    return zeroifnull(
        F.sum(copies(df) if condition is None else when(condition, copies(df)))
    )


def count_by_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Pre-aggregate by ``columns``, including null keys, and store the counts in ``ROW_COUNT_COLUMN``."""
    return df.groupBy(*columns).agg(count_rows(df).alias(ROW_COUNT_COLUMN))


def group_sizes(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count ``n`` for each distinct combination of non-null ``keys``."""
    for key in keys:
        df = df.filter(col(key).isNotNull())
    return df.groupBy(*keys).agg(count_rows(df).alias("n"))


def value_counts(df: DataFrame, key: str) -> DataFrame:
    """Return the frequency ``n`` of each value in descending order, breaking ties by value."""
    return group_sizes(df, key).orderBy(desc("n"), key)


def value_shares(df: DataFrame, key: str) -> DataFrame:
    """Return the frequency ``n`` and percentage ``pct`` of each value. The denominator includes null keys."""
    counts = sort_single_partition(
        df.groupBy(key).agg(count_rows(df).alias("n")), desc("n"), key
    )
    return counts.withColumn(
        "pct", percent("n", F.sum("n").over(Window.partitionBy()))
    ).filter(col(key).isNotNull())


def flag_rate(
    df: DataFrame, key: str, flag: Column, digits: int | None = None
) -> DataFrame:
    """Count the true (``n_true``) and non-null (``n``) flags per key, with the percentage true as ``pct``."""
    grouped = df.filter(col(key).isNotNull()).groupBy(key)
    counts = grouped.agg(
        count_rows(df, flag).alias("n_true"),
        count_rows(df, flag.isNotNull()).alias("n"),
    )
    return counts.withColumn("pct", percent("n_true", "n", digits))


def match_share_aggregates(
    column: str, value: object, name: str, weight: str | None = None
) -> list[Column]:
    """Return aggregates ``n_<name>`` and ``pct_<name>``: the count and percentage of rows equal to ``value``.

    For pre-aggregated input, ``weight`` names the row count column.
    """
    row_weight = col(weight) if weight else lit(1)
    n_matching = zeroifnull(
        F.sum(row_weight * compare_mask(col(column), operator.eq, value).cast("int"))
    )
    return [
        n_matching.alias(f"n_{name}"),
        percent(n_matching, F.sum(row_weight)).alias(f"pct_{name}"),
    ]


def condition_shares(df: DataFrame, **conditions: Column) -> DataFrame:
    """Return one row per condition with its name (``metric``), match count (``n``), ``total`` and ``pct``."""
    counts = [
        struct(lit(name).alias("metric"), count_if(cond).alias("n"))
        for name, cond in conditions.items()
    ]
    totals = df.agg(array(*counts).alias("counts"), count("*").alias("total"))
    return totals.select(inline("counts"), "total").withColumn(
        "pct", percent("n", "total")
    )


def period_counts(df: DataFrame, timestamp: Column) -> DataFrame:
    """Count rows per UTC quarter, returning ``period``, ``period_start`` and ``n``. Empty quarters are omitted."""
    # Drop null timestamps after aggregating, since an earlier filter would parse each timestamp twice.
    grouped = df.select(quarter_start(timestamp).alias("period_start")).groupBy(
        "period_start"
    )
    quarters = grouped.agg(count("period_start").alias("n")).filter(col("n") > 0)
    return sort_single_partition(quarters, "period_start").select(
        quarter_name("period_start").alias("period"), "period_start", "n"
    )


def item_frequencies(df: DataFrame, items: Column) -> DataFrame:
    """Count the rows ``n`` whose array contains each ``item``, with ``pct`` relative to rows with a non-null array."""
    # Append a null sentinel to each array so that the same pass also counts the arrays.
    items_with_sentinel = array_append(
        array_distinct(array_compact(items)), lit(None).cast("string")
    )
    counts = df.select(explode(items_with_sentinel).alias("item")).groupBy("item")
    counts = counts.agg(count("item").alias("n"), count("*").alias("n_rows"))
    n_arrays = counts.agg(F.sum(col("n_rows") - col("n"))).scalar()
    return counts.filter(col("n") == col("n_rows")).select(
        "item", "n", percent("n", n_arrays).alias("pct")
    )
