"""Test bipartite matching, set cover and change point detection against brute-force search."""

import hashlib
import math
import random
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stackquarry.operators.assignment import (
    max_weight_matching,
    solve_max_weight_matching,
)
from stackquarry.operators.change_points import (
    optimal_segment_starts,
    detect_stable_segments,
)
from stackquarry.operators.covering import greedy_set_cover
from stackquarry.plans.resources.usage import infer_type_aliases
from stackquarry.sources.snapshots import get_latest_snapshot
from tests.tables import resource, read_parquet_rows, collect_sorted_tuples


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.tuples(st.integers(0, 3), st.integers(0, 4)), st.integers(1, 9))
)
def test_matching_has_maximum_weight(weights):
    matching = solve_max_weight_matching(
        (*pair, weight) for pair, weight in weights.items()
    )
    max_weight = max(
        sum(weights.get(pair, 0) for pair in enumerate(order))
        for order in permutations(range(5), 4)
    )
    assert len(set(matching.values())) == len(matching)
    assert sum(weights[pair] for pair in matching.items()) == max_weight


def test_matching_prefers_total_weight_over_greedy_choice(spark):
    rows = [
        ("g", "a", "x", 9.0),
        ("g", "a", "y", 8.0),
        ("g", "b", "x", 7.0),
        ("h", "a", "x", 1.0),
    ]
    low_weight_rows = [("g", "b", f"z{i}", 1.0) for i in range(500)]
    pairs_df = spark.createDataFrame(
        rows + low_weight_rows, "group string, few string, many string, weight double"
    )
    assert (
        collect_sorted_tuples(
            max_weight_matching(pairs_df, "group", "few", "many", "weight", n_few=2)
        )
        == rows[1:]
    )


def test_held_out_aliases_are_recovered(spark, sample_dir, tmp_path):
    true_aliases = {
        row["resource_type"]: row["shared_type"]
        for row in read_parquet_rows(f"{sample_dir}/resource_aliases.parquet")
    }
    rows = infer_type_aliases(spark, sample_dir, str(tmp_path)).collect()
    assert all(
        (row.suggested is None) == (row.confidence is None)
        and 0 <= (row.confidence or 0) <= 1
        for row in rows
    )
    is_correct = [
        row.suggested == true_aliases[row.resource_type]
        for row in rows
        if row.held_out and row.n_resources >= 5
    ]
    assert len(is_correct) > 15 and np.mean(is_correct) >= 0.85
    metrics = {
        row["min_resources"]: row
        for row in read_parquet_rows(
            f"{get_latest_snapshot(spark, str(tmp_path))}/quality"
        )
    }
    assert (metrics[5]["n_types"], metrics[5]["n_right"]) == (
        len(is_correct),
        sum(is_correct),
    )


def test_alias_is_inferred_from_neighbors_when_type_name_is_uninformative(
    spark, make_tables
):
    def make_program_resources(
        program: str, store_type: str, worker_type: str, trigger_type: str
    ) -> list[dict]:
        dependents = [
            resource(program, "w", worker_type, ["s"]),
            resource(program, "t", trigger_type, ["w"]),
        ]
        return [resource(program, "s", store_type, versioned="yes"), *dependents]

    types_by_cloud = {
        1: ("aws_bucket", "aws_function", "aws_timer"),
        2: ("azure:Qux", "azure:Zed", "azure:Nib"),
    }
    rows = [
        row
        for cloud, names in types_by_cloud.items()
        for i in range(12)
        for row in make_program_resources(f"{cloud}/{i}", *names)
    ]
    rows += [
        resource("3/p", str(name), name)
        for name in ("AWS_BUCKET", "azurerm_qux", "Custom::Thing", "", None)
    ]
    aliases = [
        {"resource_type": name, "provider": "aws", "shared_type": name[4:]}
        for name in types_by_cloud[1]
    ]
    # This held-out alias is deliberately wrong and must not affect the suggestion.
    aliases.append(
        {"resource_type": "azure:Qux", "provider": "azure", "shared_type": "timer"}
    )
    result_df = infer_type_aliases(
        spark, make_tables(program_resources=rows * 2, resource_aliases=aliases)
    )
    assert collect_sorted_tuples(result_df.drop("confidence")) == [
        ("", 1, False, None),
        ("AWS_BUCKET", 1, False, "bucket"),
        ("Custom::Thing", 1, False, None),
        ("azure:Nib", 12, False, "timer"),
        ("azure:Qux", 12, True, "bucket"),
        ("azure:Zed", 12, False, "function"),
        ("azurerm_qux", 1, False, "bucket"),
    ]


@pytest.mark.parametrize("items_per_pool", [1, 30, 10_000])
def test_set_cover_matches_greedy_reference_and_meets_approximation_bound(
    spark, items_per_pool
):
    rng = random.Random(3)
    sets = {f"s{i}": set(rng.sample(range(40), rng.randint(1, 9))) for i in range(22)}
    covered, expected = set(), []
    for rank in range(1, 5):
        name = min(
            sets,
            key=lambda name: (
                -len(sets[name] - covered),
                hashlib.md5(name.encode()).hexdigest(),
            ),
        )
        expected.append((rank, name, len(sets[name] - covered)))
        covered |= sets[name]
    members_df = spark.createDataFrame(
        [(name, item) for name in sets for item in sets[name]] * 2,
        "name string, item int",
    )
    selected_df, uncovered_df = greedy_set_cover(members_df, "name", 4, items_per_pool)
    assert collect_sorted_tuples(selected_df, "rank", "name", "n_new") == expected
    assert {row.item for row in uncovered_df.collect()} == set.union(
        *sets.values()
    ) - covered
    assert len(covered) >= (1 - 1 / math.e) * max(
        len(set.union(*selection)) for selection in combinations(sets.values(), 4)
    )


def test_set_cover_skips_sets_with_no_marginal_gain(spark):
    members_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "a"), (3, None), (None, "c")], "name int, item string"
    )
    assert collect_sorted_tuples(greedy_set_cover(members_df, "name", 9).picks) == [
        (1, 1, 2)
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 30)), min_size=1, max_size=8),
    st.floats(0, 20),
)
def test_segmentation_has_minimum_cost(periods, penalty):
    hits = np.array([hit for hit, _ in periods])
    trials = np.array([sum(period) for period in periods])

    def compute_cost(starts: list[int]) -> float:
        sums = [
            (hits[start:stop].sum(), trials[start:stop].sum())
            for start, stop in pairwise([*starts, len(hits)])
        ]
        return sum(
            penalty
            - 2 * sum(n * math.log(n / total) for n in (n_hits, total - n_hits) if n)
            for n_hits, total in sums
        )

    segmentations = (
        [0, *change_points]
        for size in range(len(hits))
        for change_points in combinations(range(1, len(hits)), size)
    )
    assert compute_cost(optimal_segment_starts(hits, trials, penalty)) == pytest.approx(
        min(map(compute_cost, segmentations)), abs=2e-3
    )


def test_detects_shift_in_proportions_but_ignores_uniform_growth(spark):
    counts = {
        month: {"old": 6 if month < 9 else 2, "new": 0 if month < 9 else 4, "steady": 4}
        for month in range(20)
    }
    rows = [
        (kind, month)
        for month in counts
        for kind, n in counts[month].items()
        for _ in range(n * (month + 1))
    ]
    segments_df = detect_stable_segments(
        spark.createDataFrame([*rows, (None, 1)], "kind string, month int"),
        "kind",
        "month",
    )
    assert collect_sorted_tuples(segments_df) == [
        ("new", 1, 0, 8, 0, 450),
        ("new", 2, 9, 19, 660, 1_650),
        ("old", 1, 0, 8, 270, 450),
        ("old", 2, 9, 19, 330, 1_650),
        ("steady", 1, 0, 19, 840, 2_100),
    ]
