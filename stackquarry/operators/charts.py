"""Reshape aggregated rows into chart-ready series for any plotting library."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from stackquarry.operators.ranking import running_total, sort_with_position
from stackquarry.operators.reshaping import fill_missing_cells, reindex_by


def bar_series(
    bars: DataFrame, key_col: str, label: Column, largest_first: str | None = None
) -> DataFrame:
    """Add ``position`` and ``label`` to each bar, sorting by ``largest_first`` descending (if given), then by key."""
    sort_order = [desc(largest_first), key_col] if largest_first else [key_col]
    measures = [name for name in bars.columns if name != key_col]
    return sort_with_position(bars, *sort_order).select(
        key_col, "position", *measures, label.alias("label")
    )


def stacked_series(counts: DataFrame, bar_col: str, series_col: str) -> DataFrame:
    """Return one segment per bar and series, spanning ``y0`` to ``y1``, with the tallest bar at ``position`` 0."""
    bars = sort_with_position(
        counts.groupBy(bar_col).agg(F.sum("n").alias("height")), desc("height"), bar_col
    )
    segments = fill_missing_cells(counts, bar_col, series_col).withColumn(
        "y1", running_total("n", bar_col, series_col)
    )
    positioned = reindex_by(segments, bars, bar_col)
    return positioned.select(
        bar_col, series_col, "position", "n", (col("y1") - col("n")).alias("y0"), "y1"
    )
