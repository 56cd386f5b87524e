"""Change point detection that splits count series into segments with a constant share of the total.

The cost of a segment is its binomial deviance plus a penalty. The optimal segmentation is found exactly with PELT,
a dynamic program that prunes start positions that can no longer be optimal (Killick, Fearnhead and Eckley, JASA 2012).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stackquarry.runtime.sizing import collect_bounded
from stackquarry.runtime.workspace import checkpoint

MAX_PERIODS = 200_000
# Costs are fixed-point integers, so that ties are exact regardless of summation order.
_COST_SCALE = 10_000


def detect_stable_segments(
    events: DataFrame, series_col: str, period_col: str, penalty: float = 2.0
) -> DataFrame:
    """Split each series into segments wherever its share of all events changes between periods.

    Each additional segment must reduce the deviance by ``penalty`` times the log of the event count; 2 gives the
    Bayesian information criterion for two parameters (location and share). Periods with no events are skipped, and
    ties go to the earliest final change point. Returns one row per series and ``stretch`` (1-based segment number)
    with its ``first`` and ``last`` period, its event count ``n`` and the ``total`` across all series in that range.
    """
    counts = checkpoint(
        events.dropna(subset=[series_col, period_col])
        .groupBy(series_col, period_col)
        .count()
    )
    totals = sorted(
        collect_bounded(
            counts.groupBy(period_col).sum("count"),
            MAX_PERIODS,
            f"values of {period_col}",
        )
    )
    dtypes = dict(counts.dtypes)
    bounds_ddl = f"first {dtypes[period_col]}, last {dtypes[period_col]}"
    schema = f"{series_col} {dtypes[series_col]}, stretch int, {bounds_ddl}, n bigint, total bigint"
    segment_group = partial(_segment_series, dict(totals), penalty)
    return counts.groupBy(series_col).applyInArrow(
        lambda rows: segment_group(rows), schema
    )


def _segment_series(
    totals: dict[object, int], penalty: float, rows: pa.Table
) -> pa.Table:
    series_keys, periods, counts = rows.columns
    period_counts = dict(zip(periods.to_pylist(), counts.to_pylist(), strict=True))
    trials = np.array(list(totals.values()))
    hits = np.array([period_counts.get(period, 0) for period in totals])
    all_periods = pa.array(list(totals), periods.type)
    starts = np.array(
        optimal_segment_starts(hits, trials, penalty * np.log(trials.sum()))
    )
    columns = {
        rows.column_names[0]: series_keys.take(np.zeros_like(starts)),
        "stretch": np.arange(1, len(starts) + 1, dtype=np.int32),
        "first": all_periods.take(starts),
        "last": all_periods.take(np.append(starts[1:], len(hits)) - 1),
        "n": np.add.reduceat(hits, starts),
        "total": np.add.reduceat(trials, starts),
    }
    return pa.table(columns)


def optimal_segment_starts(
    hits: np.ndarray, trials: np.ndarray, penalty: float
) -> list[int]:
    """Return the start index of each segment in the minimum-cost segmentation."""
    hits, trials = (
        np.concatenate([[0], np.cumsum(values)]) for values in (hits, trials)
    )
    min_cost = np.zeros(len(hits), np.int64)
    last_start = np.zeros(len(hits), np.int64)
    starts = np.zeros(1, np.int64)
    for stop in range(1, len(hits)):
        costs = min_cost[starts] + _deviance(
            hits[stop] - hits[starts], trials[stop] - trials[starts]
        )
        min_cost[stop], last_start[stop] = (
            costs.min() + round(penalty * _COST_SCALE),
            starts[costs.argmin()],
        )
        # Pruning is safe because splitting a segment never increases its deviance, apart from rounding in three costs.
        starts = np.append(starts[costs <= min_cost[stop] + 2], stop)
    boundaries = [len(hits) - 1]
    while boundaries[-1]:
        boundaries.append(int(last_start[boundaries[-1]]))
    return boundaries[:0:-1]


def _deviance(hits: np.ndarray, trials: np.ndarray) -> np.ndarray:
    log_likelihood = sum(
        count * np.log(np.maximum(count, 1) / trials) for count in (hits, trials - hits)
    )
    return np.rint(-2 * _COST_SCALE * log_likelihood).astype(np.int64)
