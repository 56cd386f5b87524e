"""Sorting, top-k selection and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
    struct,
)

from stackquarry.operators.joins import skew_join
from stackquarry.runtime.workspace import store

# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33


def sort_single_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a small aggregated DataFrame in one partition, avoiding the sampling and shuffle of ``orderBy``."""
    return df.coalesce(1).sortWithinPartitions(*order_by)


def sort_with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort the rows and add a zero-based ``position`` column.

    Runs in a single task, so use it only for small aggregated results, such as chart data.
    """
    return sort_single_partition(df, *order_by).withColumn(
        "position", row_number().over(Window.orderBy(*order_by)) - 1
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a one-based ``rank``.

    Spark applies the limit in every task before the shuffle, so even a skewed group shuffles only ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def top_per_group_large_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Like :func:`top_per_group`, but for ``k`` above 1,000, where Spark would shuffle each entire group to one task.

    The keys must not be null. ``df`` is read twice, so it should be materialized first.
    """
    numbered = with_row_number(df, [*keys, *order_by], "rank")
    group_offsets = numbered.groupBy(*keys).agg(F.min("rank").alias("_start"))
    ranked = skew_join(numbered, group_offsets, keys).withColumn(
        "rank", col("rank") - col("_start") + 1
    )
    return ranked.filter(col("rank") <= k).drop("_start")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row number using a distributed sort. ``df`` is read twice, so it should be materialized first."""
    sorted_df = store(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS).alias("_part")
    n_preceding = F.sum("count").over(Window.orderBy("_part")) - col("count")
    offsets = (
        sorted_df.groupBy(partition_id)
        .count()
        .select(
            "_part",
            (n_preceding - shiftleft("_part", _ROW_OFFSET_BITS)).alias("_shift"),
        )
    )
    with_offsets = sorted_df.select("*", partition_id).join(broadcast(offsets), "_part")
    return with_offsets.withColumn(output_col, col(output_col) + col("_shift")).drop(
        "_part", "_shift"
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values per key. Nulls sort lowest; the other columns break ties."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def running_total(value_col: str, partition_by: str, order_by: str) -> Column:
    """Return the cumulative sum of ``value_col`` within each aggregated series, including the current row."""
    return F.sum(value_col).over(
        Window.partitionBy(partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def with_prefix_sum(
    df: DataFrame,
    value_col: str,
    output_col: str,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value_col`` per key, ordered by ``bucket`` then ``order_by``.

    One window runs within each bucket and another over the bucket totals, so no task receives all rows of a key.
    """
    df = df.withColumn("_bucket", bucket)
    bucket_keys = [*keys, "_bucket"]
    totals = df.groupBy(*bucket_keys).agg(F.sum(value_col).alias(output_col))
    totals = totals.withColumn(
        output_col,
        F.sum(output_col).over(Window.partitionBy(*keys).orderBy("_bucket"))
        - col(output_col),
    )
    running_sum = F.sum(value_col).over(
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(totals, bucket_keys)
        .withColumn(output_col, col(output_col) + running_sum - col(value_col))
        .drop("_bucket")
    )
