"""Test pair counts, top patterns and frequent sequences against brute-force enumeration."""

import random
from collections import Counter, defaultdict
from itertools import combinations, combinations_with_replacement

import pytest

from stackquarry.operators import cooccurrence
from stackquarry.operators.itemsets import MinSupport
from stackquarry.operators.sequences import compact_event_histories, frequent_sequences


def generate_baskets(
    n_baskets: int, n_items: int, max_basket_size: int
) -> list[list[str]]:
    rng = random.Random(n_items)
    items = [f"i{i}" for i in range(n_items)]
    weights = [1 / (1 + rank) for rank in range(n_items)]
    return [
        sorted(set(rng.choices(items, weights, k=rng.randint(1, max_basket_size))))
        for _ in range(n_baskets)
    ]


@pytest.mark.parametrize(
    ("n_cases", "expected"),
    [(0, 5), (250, 5), (251, 6), (350, 7), (10**12, 2 * 10**10)],
)
def test_min_support_count_is_exact(n_cases, expected):
    assert MinSupport(percent=2, at_least=5).min_count(n_cases) == expected


def test_pairs_are_counted_across_vocabulary_blocks(spark):
    baskets = generate_baskets(300, 6 * cooccurrence.BLOCK_ITEMS, 40)
    assert (
        len({item for basket in baskets for item in basket}) > cooccurrence.BLOCK_ITEMS
    )
    df = spark.createDataFrame(
        [(basket,) for basket in [*baskets, []]], "items array<string>"
    ).coalesce(1)
    expected = Counter(
        pair for basket in baskets for pair in combinations_with_replacement(basket, 2)
    )
    assert {
        row[:2]: row.n for row in cooccurrence.pair_counts(df).collect()
    } == expected


def test_distinct_pair_count_is_exact_with_large_overlapping_baskets(spark):
    large_baskets = [
        sorted(f"i{i}" for i in range(start, start + 400)) for start in (0, 150)
    ]
    baskets = [*generate_baskets(100, 900, 12), *large_baskets]
    rows = [
        ("all", basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    df = spark.createDataFrame(rows, "scope string, basket int, item string")
    (actual,) = cooccurrence.count_distinct_pairs(
        df, "scope", words_per_slice=2
    ).collect()
    pairs = {pair for basket in baskets for pair in combinations(basket, 2)}
    assert actual == (
        "all",
        len(baskets),
        len({item for _, _, item in rows}),
        len(pairs),
    )


def test_pruning_preserves_top_patterns_with_skewed_owners(spark):
    baskets = [
        ("aws", max(0, i - 70) // 3, i, items)
        for i, items in enumerate(generate_baskets(200, 25, 9))
    ]
    owners_by_pattern = defaultdict(list)
    for _, owner, _, items in baskets:
        for pattern in (*combinations(items, 2), *combinations(items, 3)):
            owners_by_pattern[",".join(pattern)].append(owner)
    expected = sorted(
        (-len(set(owners)), -len(owners), itemset)
        for itemset, owners in owners_by_pattern.items()
    )[:12]
    df = spark.createDataFrame(
        baskets, "cloud string, owner int, member int, items array<string>"
    )
    actual = (
        cooccurrence.top_small_patterns(df, "cloud", "owner", "member", 12)
        .orderBy("rank")
        .collect()
    )
    assert [(-row.n_owners, -row.n_members, row.itemset) for row in actual] == expected


def test_event_history_compaction_preserves_sequences(spark):
    rng = random.Random(4)
    time_ranges = {
        "a": (0, 300),
        "b": (200, 900),
        "c": (500, 520),
        "d": (510, 1_000),
        "e": (999, 1_000),
    }
    events = [
        ("s", step, rng.randrange(*time_range))
        for step, time_range in time_ranges.items()
        for _ in range(400)
    ]
    times = {
        step: {time for _, event_step, time in events if event_step == step}
        for step in time_ranges
    }
    pairs = [
        (a, b)
        for a in time_ranges
        for b in time_ranges
        if min(times[a]) < max(times[b])
    ]
    triples = [
        (a, b, c)
        for a, b in pairs
        for c in time_ranges
        if any(min(times[a]) < t < max(times[c]) for t in times[b])
    ]
    events_df = spark.createDataFrame(events, "subject string, step string, time int")
    assert compact_event_histories(events_df, "subject").count() <= 2 * len(
        time_ranges
    ) * (len(time_ranges) + 1)
    actual = frequent_sequences(
        events_df, "subject", MinSupport(percent=100, at_least=1)
    ).collect()
    assert sorted(tuple(row.steps) for row in actual) == sorted(pairs + triples)
