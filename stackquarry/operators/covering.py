"""Greedy maximum coverage: select a limited number of sets that cover as many items as possible.

The algorithm repeatedly picks the set with the most uncovered items and achieves at least ``1 - 1/e`` of the optimal
coverage (Nemhauser, Wolsey and Fisher, 1978). Marginal gains never increase, so a full pass per pick is unnecessary:
each pass collects the top sets and keeps picking from them while they beat the last known gain of the next-best set.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, md5, struct, to_json, unhex

from stackquarry.operators.joins import skew_join, union_all
from stackquarry.runtime.workspace import checkpoint, store

ITEMS_PER_POOL = 2_000_000
_MAX_POOL_SETS = 100_000


class SetCover(NamedTuple):
    """The ordered ``picks``, each with a 1-based ``rank`` and marginal gain ``n_new``, and the ``uncovered`` items."""

    picks: DataFrame
    uncovered: DataFrame


def greedy_set_cover(
    members: DataFrame,
    key_col: str,
    max_sets: int,
    items_per_pool: int = ITEMS_PER_POOL,
) -> SetCover:
    """Select up to ``max_sets`` sets from ``key_col`` and ``item`` rows, stopping early once all items are covered.

    Ties go to the set whose key has the lowest MD5 digest, to avoid bias from key order. ``items_per_pool`` limits
    the total number of items collected to the driver at once and does not affect the result.
    """
    remaining = store(members.select(key_col, "item").dropna().distinct())
    key_hash = md5(col(key_col).cast("string")).alias("ticket")
    item_hash = unhex(md5(to_json(struct("item"))))
    schema = (
        remaining.select(key_col)
        .schema.toNullable()
        .add("rank", "integer")
        .add("n_new", "long")
    )
    picks = [members.sparkSession.createDataFrame([], schema)]
    n_picked = 0
    while n_picked < max_sets:
        gains = checkpoint(
            remaining.groupBy(key_col)
            .agg((-count("*")).alias("loss"))
            .select("loss", key_hash, key_col)
        )
        if (min_loss := gains.agg(F.min("loss")).first()[0]) is None:
            break
        pool_size = min(items_per_pool // -min_loss, _MAX_POOL_SETS)
        top_sets = gains.orderBy("loss", "ticket").take(pool_size + 1)
        pool = (
            remaining.join(gains.orderBy("loss", "ticket").limit(pool_size), key_col)
            .groupBy(key_col)
            .agg(collect_list(item_hash))
        )
        ranked_picks = zip(
            range(n_picked + 1, max_sets + 1),
            _select_greedy_sets(top_sets, dict(pool.collect())),
        )
        rows = [(set_key, rank, n_new) for rank, (set_key, n_new) in ranked_picks]
        picks.append(members.sparkSession.createDataFrame(rows, schema))
        covered = (
            skew_join(remaining, picks[-1], key_col, "left_semi")
            .select("item")
            .distinct()
        )
        remaining = store(skew_join(remaining, covered, "item", "left_anti"))
        n_picked = n_picked + len(rows)
    return SetCover(union_all(picks), remaining.select("item").distinct())


def _select_greedy_sets(
    top_sets: list[Row], pool: dict[object, list[bytes]]
) -> Iterator[tuple[object, int]]:
    """Yield lazy greedy picks from the sorted ``top_sets`` until the set outside the pool could be the best."""
    if not pool:
        yield top_sets[0][2], -top_sets[0].loss
        return
    heap, covered = list(map(tuple, top_sets)), set()
    while heap and heap[0][2] in pool:
        loss, key_hash, set_key = heapq.heappop(heap)
        new_items = set(pool[set_key]) - covered
        if len(new_items) == -loss:
            covered |= new_items
            yield set_key, len(new_items)
        elif new_items:
            heapq.heappush(heap, (-len(new_items), key_hash, set_key))
