"""Crosstabs and pivots. Processing uses long format (one row per cell); wide format is for presentation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    inline,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from stackquarry.functions.arrays import nested_literal
from stackquarry.functions.numbers import percent
from stackquarry.operators.frequencies import group_sizes
from stackquarry.operators.ranking import sort_single_partition

# Matches Spark's default for spark.sql.pivotMaxValues.
MAX_PIVOT_COLUMNS = 10_000


def fill_missing_cells(counts: DataFrame, row: str, column: str) -> DataFrame:
    """Return every combination of the observed ``row`` and ``column`` values, with ``n`` set to 0 for missing ones.

    Column values are indexed, each row gets a zero cell per index, and each index is mapped back to its value from
    the existing cells. This avoids collecting either axis to the driver, whatever its cardinality.
    """
    indexed = counts.withColumn("_place", dense_rank().over(Window.orderBy(column)))
    rows = indexed.select(
        row, F.max("_place").over(Window.partitionBy()).alias("_last")
    ).distinct()
    zero_cells = rows.select(
        row, explode(sequence(lit(1), "_last")).alias("_place"), lit(0).alias("n")
    )
    cells = indexed.unionByName(zero_cells, allowMissingColumns=True)
    labeled = cells.withColumn(column, F.max(column).over(Window.partitionBy("_place")))
    return (
        labeled.groupBy("_place", row, column).agg(F.sum("n").alias("n")).drop("_place")
    )


def pivot_counts(counts: DataFrame, row: str, column: str) -> DataFrame:
    """Pivot to one row per ``row`` and one column per ``column`` value, or a sorted ``cells`` map if there are too many."""
    values = counts.select(column).distinct().take(MAX_PIVOT_COLUMNS + 1)
    if len(values) <= MAX_PIVOT_COLUMNS:
        return unstack(counts, row, column, sorted(value for (value,) in values))
    cells = map_from_entries(sort_array(collect_list(struct(column, "n")))).alias(
        "cells"
    )
    return fill_missing_cells(counts, row, column).groupBy(row).agg(cells).orderBy(row)


def unstack(
    counts: DataFrame, row: str, column: str, values: Sequence[str]
) -> DataFrame:
    """Pivot ``n`` into one column per value, filling empty cells with 0."""
    if not values:
        return counts.select(row).distinct()
    # Pivot on positions so that dots, backticks and case in the values cannot affect Spark's column name resolution.
    positions = range(1, len(values) + 1)
    position = array_position(
        nested_literal(values, "array<string>"), col(column)
    ).alias("_position")
    pivoted = (
        counts.select(row, position, "n")
        .groupBy(row)
        .pivot("_position", list(positions))
        .sum("n")
    )
    filled = sort_single_partition(
        pivoted.fillna(0, [str(position) for position in positions]), row
    )
    return filled.toDF(*_deduplicate_headers([row, *values]))


def _deduplicate_headers(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to case-insensitive duplicate names, which Spark's file writers would reject."""
    headers: dict[str, str] = {}
    for name in names:
        header, suffix = name, 1
        while header.lower() in headers:
            suffix += 1
            header = f"{name} ({suffix})"
        headers[header.lower()] = header
    return list(headers.values())


def row_totals(columns: Sequence[str]) -> Column:
    """Return the row-wise sum of ``columns``, treating nulls as 0."""
    return sum((coalesce(name, lit(0)) for name in columns), lit(0))


def crosstab(rows: DataFrame, row: str, column: str) -> DataFrame:
    """Build a wide contingency table, without margins, from the rows where both values are non-null."""
    return pivot_counts(group_sizes(rows, row, column), row, column)


def crosstab_density(rows: DataFrame, row: str, column: str) -> DataFrame:
    """Return a single row with the crosstab's ``nonzero`` cell count, total ``cells`` and density ``pct``."""
    # Count each cell towards both margins. Two distinct counts would trigger a shuffle even on single-partition input.
    margins = array(
        struct(row, lit(None).alias(column)), struct(lit(None).alias(row), column)
    )
    margin_counts = (
        group_sizes(rows, row, column)
        .select(inline(margins))
        .groupBy(row, column)
        .agg(count(row).alias("n"))
    )
    cell_counts = margin_counts.agg(
        zeroifnull(F.sum("n")).alias("nonzero"),
        (count(row) * count(column)).alias("cells"),
    )
    return cell_counts.withColumn("pct", percent("nonzero", "cells"))


def reindex_by(rows: DataFrame, index_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is in ``index_df``, add its ``position`` column and sort by it."""
    return sort_single_partition(
        rows.join(index_df.select(key, "position").hint("merge"), key), "position"
    )
