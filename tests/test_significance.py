"""Test repository-clustered significance on synthetic patterns, and FDR correction against its definition."""

import math
import random
from collections import Counter

import pytest

from stackquarry.operators import significance
from stackquarry.operators.itemsets import contrast_itemsets

BASKETS_SCHEMA = "repository int, tested boolean, items array<string>"


@pytest.fixture(scope="module")
def baskets(spark):
    """Create baskets where alarms correlate with testing overall, and one repository has many tested queue copies."""
    rng = random.Random(0)
    rows = [(0, True, ["queue"] + ["alarm"] * (i % 2)) for i in range(60)]
    for repository in range(1, 900):
        tested = repository % 2 == 0
        item_probs = {"alarm": 0.5 if tested else 0.25, "queue": 0.1, "role": 0.6}
        rows.append(
            (
                repository,
                tested,
                [item for item, prob in item_probs.items() if rng.random() < prob],
            )
        )
    return spark.createDataFrame(rows, BASKETS_SCHEMA)


def collect_single_item_patterns(df) -> dict:
    return {row.pattern[0]: row for row in df.collect() if len(row.pattern) == 1}


def test_true_effect_is_significant_but_single_repository_effect_is_not(baskets):
    comparison = significance.Comparison.of(baskets, "tested", "repository")
    sandwich = collect_single_item_patterns(
        significance.with_fdr_correction(significance.clustered_differences(comparison))
    )
    bootstrap = collect_single_item_patterns(
        significance.with_fdr_correction(significance.bootstrap_differences(comparison))
    )
    assert (
        collect_single_item_patterns(contrast_itemsets(baskets, "tested"))[
            "queue"
        ].chi_square
        > 15
    )
    for estimates in sandwich, bootstrap:
        assert (estimates["alarm"].significant, estimates["queue"].significant) == (
            True,
            False,
        )
    assert 0 < bootstrap["alarm"].low < 0.25 < bootstrap["alarm"].high
    assert bootstrap["queue"].low < 0.01
    assert all(
        bootstrap[item].std_error == pytest.approx(sandwich[item].std_error, rel=0.25)
        for item in sandwich
    )


@pytest.mark.parametrize("limits", [{}, {"kinds_per_slice": 3}])
def test_standard_errors_match_definition_on_edge_case_baskets(spark, limits):
    rng = random.Random(2)
    types = ["alarm", "bucket", "queue", "role"]
    repositories = [0] * 60 + [None] * 9 + rng.choices(range(1, 80), k=200)
    flags = rng.choices([True, False, None], [4, 8, 1], k=len(repositories))
    rows = [
        (*case, sorted(rng.sample(types, rng.randrange(5))))
        for case in zip(repositories, flags)
    ]
    rows += rows[::5]
    comparison = significance.Comparison.of(
        spark.createDataFrame(rows, BASKETS_SCHEMA), "tested", "repository"
    )
    result_rows = significance.clustered_differences(comparison, **limits).collect()
    sizes = Counter(row[1] for row in rows)
    assert len(result_rows) == 2 ** len(types) - 1
    for row in result_rows:
        # A basket with a null repository counts toward its group's size but matches no pattern.
        cases = [
            (repo, flag, repo is not None and {*row.pattern} <= {*items})
            for repo, flag, items in rows
        ]
        supports = {
            group: sum(is_match for _, flag, is_match in cases if flag == group)
            / sizes[group]
            for group in sizes
        }
        residuals = Counter()
        for repo, flag, is_match in cases:
            residuals[repo] += (
                {True: 1, False: -1, None: 0}[flag]
                * (is_match - supports[flag])
                / sizes[flag]
            )
        assert row.n_clusters == len({repo for repo, _, is_match in cases if is_match})
        assert row.difference == pytest.approx(supports[True] - supports[False])
        assert row.std_error == pytest.approx(math.hypot(*residuals.values()))


@pytest.mark.parametrize("rows", [[], [(1, True, ["role"]), (2, False, [])]])
def test_differences_are_empty_without_frequent_patterns(spark, rows):
    comparison = significance.Comparison.of(
        spark.createDataFrame(rows, BASKETS_SCHEMA), "tested", "repository"
    )
    assert significance.clustered_differences(comparison).collect() == []


def test_q_values_match_benjamini_hochberg_definition(spark):
    rng = random.Random(1)
    z_scores = [round(rng.gauss(0, 2.5), 1) for _ in range(400)] + [40.0]
    rows = [(z_score, 1.0) for z_score in z_scores] + [(1.0, 1e-10), (None, None)]
    result_rows = significance.with_fdr_correction(
        spark.createDataFrame(rows, "difference double, std_error double")
    ).collect()
    p_values = sorted(math.erfc(abs(z_score) / math.sqrt(2)) for z_score in z_scores)
    for row in result_rows:
        if row.std_error != 1:
            assert row[2:] == (None, None, False)
            continue
        p = math.erfc(abs(row.difference) / math.sqrt(2))
        q = min(
            p_value * len(p_values) / rank
            for rank, p_value in enumerate(p_values, 1)
            if p_value >= p
        )
        assert row[2:] == (
            pytest.approx(p * (p >= 1e-9)),
            pytest.approx(q * (q >= 1e-9)),
            q <= 0.05,
        )


@pytest.mark.parametrize(
    ("flags", "figures"),
    [([True] * 9, (None, None)), ([True, False, False] * 7, (0, 0))],
)
def test_not_significant_with_empty_group_or_zero_variance(spark, flags, figures):
    rows = [
        (i // 3, flag, ["role"] if i % 6 < 3 or all(flags) else [])
        for i, flag in enumerate(flags)
    ]
    rows += [
        (repository, flag, [] if items else ["role"])
        for repository, flag, items in rows
    ]
    comparison = significance.Comparison.of(
        spark.createDataFrame(rows, BASKETS_SCHEMA), "tested", "repository"
    )
    (result,) = significance.with_fdr_correction(
        significance.clustered_differences(comparison)
    ).collect()
    assert (result.difference, result.std_error) == pytest.approx(figures)
    assert (result.p_value, result.q_value, result.significant) == (None, None, False)
