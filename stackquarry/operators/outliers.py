"""Outlier scoring by deviation from a baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, lit

from stackquarry.operators.distributions import median_count
from stackquarry.runtime.workspace import checkpoint

# Scales a median absolute deviation (MAD) to the standard deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826


def with_robust_z_scores(
    df: DataFrame, count_cols: Sequence[str], baseline_flag: str
) -> DataFrame:
    """Add ``score``, the largest absolute robust z-score across ``count_cols``, or null if the baseline is empty.

    Uses the median and MAD, so outliers within the baseline do not inflate its spread. The MAD is floored at 1.
    """
    df = checkpoint(df)
    baseline = df.filter(col(baseline_flag))
    medians = baseline.agg(*map(median_count, count_cols)).first()
    if medians[0] is None:
        return df.withColumn("score", lit(None).cast("double"))
    deviations = [
        F.abs(col(name) - median)
        for name, median in zip(count_cols, medians, strict=True)
    ]
    mads = baseline.agg(*map(median_count, deviations)).first()
    scores = [
        deviation / (MAD_TO_SIGMA * max(mad, 1.0))
        for deviation, mad in zip(deviations, mads, strict=True)
    ]
    return df.withColumn("score", array_max(array(*scores)))
