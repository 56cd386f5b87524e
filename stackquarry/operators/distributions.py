"""Exact quantiles, summaries and histograms of numeric columns. Nulls are skipped."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    least,
    lit,
    median,
    percentile,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from stackquarry.functions.numbers import clip_upper
from stackquarry.operators.frequencies import (
    ROW_COUNT_COLUMN,
    copies,
    count_rows,
    group_sizes,
    match_share_aggregates,
    count_by_columns,
)
from stackquarry.operators.joins import skew_join
from stackquarry.operators.ranking import sort_single_partition
from stackquarry.runtime.sizing import broadcast_if_small
from stackquarry.runtime.workspace import checkpoint

VALUES_PER_TASK = 500_000


def exact_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute the named quantiles of each group exactly, using linear interpolation.

    Rows are pre-aggregated into value counts (``n``), and the extra aggregates in ``also`` run over those counts.
    Spark's ``percentile`` buffers all distinct values of a group in memory. When there are too many, values are
    clamped to the range containing each quantile, which reduces cardinality without changing the result.
    """
    counts = (
        df
        if ROW_COUNT_COLUMN in df.columns
        else checkpoint(count_by_columns(df, *by, column))
    )
    counts = counts.select(*by, column, col(ROW_COUNT_COLUMN).alias("n"))
    value = col(column)
    clamped = dict.fromkeys(quantiles, value)
    if (n_ranges := counts.count() // values_per_task + 1) > 1:
        # A struct join key is null-safe and also works when there are no grouping columns.
        counts = counts.withColumn("_group", struct(lit(0), *by))
        counts = skew_join(
            counts,
            _quantile_ranges(counts, column, quantiles, n_ranges),
            "_group",
            "left",
        )
        for name in quantiles:
            low = col(name)["low"]
            high = col(name)["high"]
            clamped[name] = (
                when(value < low, low).when(value > high, high).otherwise(value)
            )
    quantile_aggs = [
        percentile(clamped[name], q, col("n")).alias(name)
        for name, q in quantiles.items()
    ]
    return counts.groupBy(*by).agg(*quantile_aggs, *also)


def _quantile_ranges(
    counts: DataFrame, column: str, quantiles: Mapping[str, float], n_ranges: int
) -> DataFrame:
    """Range-partition the values and return ``low`` and ``high`` bounds for each quantile of each group."""
    ranges = (
        counts.filter(col(column).isNotNull())
        .repartitionByRange(n_ranges, "_group", column)
        .groupBy("_group", spark_partition_id())
        .agg(
            F.min(column).alias("low"),
            F.max(column).alias("high"),
            F.sum("n").alias("n"),
        )
    )
    window = Window.partitionBy("_group")
    cumulative = ranges.withColumns(
        {
            "end": F.sum("n").over(window.orderBy("low")),
            "total": F.sum("n").over(window),
        }
    )

    def get_bounds(q: float) -> Column:
        index = (col("total") - 1) * q
        contains_quantile = (floor(index) < col("end")) & (
            ceil(index) >= col("end") - col("n")
        )
        low = F.min(when(contains_quantile, col("low")))
        high = F.max(when(contains_quantile, col("high")))
        return struct(low.alias("low"), high.alias("high"))

    return broadcast_if_small(
        cumulative.groupBy("_group").agg(
            *(get_bounds(q).alias(name) for name, q in quantiles.items())
        )
    )


def quantile(df: DataFrame, column: str, q: float) -> float | None:
    """Return the exact ``q`` quantile of a column, or ``None`` if it has no non-null values."""
    return exact_quantiles(df, column, {"quantile": q}).first()[0]


def median_count(count: Column | str) -> Column:
    """Return an aggregate expression for the exact median of a count column.

    Producing k distinct counts takes about k * k / 2 items, so a single pass with a small buffer is enough.
    """
    return median(count)


def numeric_summary(
    df: DataFrame, column: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Summarise a column as one row with ``median``, ``p99``, ``mean``, ``max`` and ``n_rows``.

    Extra aggregates in ``also`` are passed to :func:`exact_quantiles`.
    """
    value, n = col(column), col("n")
    mean = F.sum(value.cast("double") * n) / F.sum(when(value.isNotNull(), n))
    summary_aggs = [
        mean.alias("mean"),
        F.max(value).alias("max"),
        zeroifnull(F.sum(n)).alias("n_rows"),
    ]
    return exact_quantiles(
        df, column, {"median": 0.5, "p99": 0.99}, also=[*summary_aggs, *also]
    )


def group_size_counts(df: DataFrame, key: str) -> DataFrame:
    """Count the keys with each group size ``n``.

    The result is small, since producing k distinct sizes takes about k * k / 2 rows.
    """
    return count_by_columns(group_sizes(df, key), "n")


def group_size_summary(size_counts: DataFrame) -> DataFrame:
    """Summarise the output of :func:`group_size_counts` as one row.

    The columns are ``n_groups``, ``median``, ``mean``, ``max``, ``n_single`` and ``pct_single``.
    """
    return size_counts.agg(
        count_rows(size_counts).alias("n_groups"),
        percentile("n", 0.5, copies(size_counts)).alias("median"),
        (F.sum(col("n") * copies(size_counts)) / F.sum(copies(size_counts))).alias(
            "mean"
        ),
        F.max("n").alias("max"),
        *match_share_aggregates("n", 1, "single", weight=ROW_COUNT_COLUMN),
    )


def clip_at_quantile(df: DataFrame, column: str, q: float) -> DataFrame:
    """Cap a column at its ``q`` quantile without dropping any rows."""
    return df.withColumn(
        column, clip_upper(col(column).cast("double"), quantile(df, column, q))
    )


def histogram(
    df: DataFrame, column: str, bins: int, cap_quantile: float | None = None
) -> DataFrame:
    """Compute an equal-width histogram with columns ``bin``, ``lo``, ``hi`` and ``n``, including empty bins.

    Bin edges follow NumPy: all bins except the last are half-open, a constant column spans its value plus or minus
    0.5, and a column with no values spans 0 to 1. Values above the ``cap_quantile`` quantile are clipped to it.
    """
    value = col(column).cast("double")
    non_null_df = df.filter(value.isNotNull())
    if cap_quantile is None:
        low, high = non_null_df.agg(F.min(value), F.max(value)).first()
    else:
        high, low = exact_quantiles(
            non_null_df, column, {"cap": cap_quantile}, also=[F.min(value)]
        ).first()
        value = clip_upper(value, high)
    if low is None:
        low, high = 0.0, 1.0
    elif low == high:
        low, high = low - 0.5, high + 0.5

    def bin_edge(index: Column) -> Column:
        return when(index == bins, high).otherwise(index * ((high - low) / bins) + low)

    # Floating-point division can be off by one bin near an edge, so correct the estimate against the bin edges.
    estimate = least(
        floor(try_divide(value - low, lit(high - low)) * bins), lit(bins - 1)
    )
    index = (
        when(value < bin_edge(estimate), estimate - 1)
        .when(value >= bin_edge(estimate + 1), estimate + 1)
        .otherwise(estimate)
    )
    binned = non_null_df.select(
        least(index, lit(bins - 1)).alias("bin"), copies(df).alias("n")
    )
    all_bins = df.sparkSession.range(bins, numPartitions=1).select(
        col("id").alias("bin"), lit(0).alias("n")
    )
    zero_filled = (
        binned.groupBy("bin")
        .agg(F.sum("n").alias("n"))
        .unionByName(all_bins)
        .coalesce(1)
    )
    counts = sort_single_partition(
        zero_filled.groupBy("bin").agg(F.sum("n").alias("n")), "bin"
    )
    bin_col = col("bin")
    return counts.select(
        bin_col.cast("int"),
        bin_edge(bin_col).alias("lo"),
        bin_edge(bin_col + 1).alias("hi"),
        "n",
    )
