"""Negative log-likelihood of item sets under a Chow-Liu tree (IEEE Transactions on Information Theory, 1968).

The tree conditions each item on one parent, chosen to maximize mutual information. A set therefore scores high if
it contains rare items, or an item without the one it usually co-occurs with, such as a subnet without a network.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    lit,
    try_element_at,
    when,
)

from stackquarry.functions.arrays import bind_once, nested_literal
from stackquarry.operators.cooccurrence import pair_counts
from stackquarry.runtime.sizing import collect_bounded

MAX_PAIRS = 2_000_000

_COSTS_TYPE = "map<string,struct<alone:double,parent:string,with_parent:double>>"


@dataclass(frozen=True)
class DependenceTree:
    """A Chow-Liu tree, stored as the empty set's negative log-likelihood plus per-item and item-parent terms."""

    empty_cost: float
    unseen_cost: float
    costs: dict[str, dict[str, float | str | None]]

    @classmethod
    def fit(cls, baskets: DataFrame) -> "DependenceTree | None":
        """Fit the tree, collecting only co-occurrence counts to the driver. Return ``None`` if there are no baskets."""
        pairs = collect_bounded(pair_counts(baskets), MAX_PAIRS, "pairs of items")
        if not pairs:
            return None
        n_baskets = baskets.count()
        # The root is a dummy item that appears in no basket, so every real item has a parent.
        items = [None, *sorted({pair.item_a for pair in pairs})]
        index = {item: position for position, item in enumerate(items)}
        cooccurrence = np.zeros((len(items), len(items)))
        for item_a, item_b, n in pairs:
            cooccurrence[index[item_a], index[item_b]] = cooccurrence[
                index[item_b], index[item_a]
            ] = n

        joint = _joint_probabilities(cooccurrence, n_baskets)
        independent = joint.sum(axis=0, keepdims=True) * joint.sum(
            axis=1, keepdims=True
        )
        parents = _maximum_spanning_tree(
            (joint * np.log(joint / independent)).sum(axis=(0, 1))
        )[1:]
        children = np.arange(1, len(items))
        # cost[c, p] is -log P(child = c | parent = p), where 0 means absent and 1 means present.
        cost = -np.log(joint / joint.sum(axis=0, keepdims=True))[
            :, :, children, parents
        ]
        alone = (
            cost[1, 0]
            - cost[0, 0]
            + np.bincount(parents, cost[0, 1] - cost[0, 0], len(items))[1:]
        )
        with_parent = cost[1, 1] - cost[1, 0] - cost[0, 1] + cost[0, 0]
        costs = {
            item: {
                "alone": alone[i],
                "parent": items[parents[i]],
                "with_parent": with_parent[i],
            }
            for i, item in enumerate(items[1:])
        }
        return cls(
            float(cost[0, 0].sum()),
            max(float(alone.max()), math.log(n_baskets + 2)),
            costs,
        )

    def surprise(self, items: Column) -> Column:
        """Return the negative log-likelihood of a sorted set of items, in nats."""
        costs = nested_literal(self.costs, _COSTS_TYPE)

        def item_cost(entry: Column) -> Column:
            parent_cost = when(
                array_contains(items, entry["parent"]), entry["with_parent"]
            ).otherwise(0.0)
            return coalesce(entry["alone"] + parent_cost, lit(self.unseen_cost))

        return aggregate(
            items,
            lit(self.empty_cost),
            lambda acc, item: acc + bind_once(try_element_at(costs, item), item_cost),
        )


def _joint_probabilities(cooccurrence: np.ndarray, n_baskets: int) -> np.ndarray:
    """Return ``joint[a, b, i, j]``, the probability that item ``i`` has presence ``a`` and ``j`` has presence ``b``.

    Smoothing with one pseudo-basket of independent items keeps every probability above zero.
    """
    n_i = np.diag(cooccurrence)[:, None]
    n_j = np.diag(cooccurrence)[None, :]
    counts = np.array(
        [
            [n_baskets - n_i - n_j + cooccurrence, n_j - cooccurrence],
            [n_i - cooccurrence, cooccurrence],
        ]
    )
    p_present = (np.diag(cooccurrence) + 0.5) / (n_baskets + 1)
    marginals = np.array([1 - p_present, p_present])
    return (counts + np.einsum("ai,bj->abij", marginals, marginals)) / (n_baskets + 1)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), int)
    best_weights = weights[0].copy()
    unvisited = np.arange(len(weights)) > 0
    while unvisited.any():
        node = np.where(unvisited, best_weights, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, weights[node, improved]
    return parents
