"""Test the partition-based Jaccard similarity join against a brute-force comparison of all document pairs."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stackquarry.llm.jaccard_join import (
    Partitioning,
    select_cheapest_probes,
    drop_near_duplicates,
    find_similarity_components,
    count_similarity_links,
)
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    generate_words,
    reference_jaccard_components,
)


@pytest.mark.parametrize(("width", "min_percent"), [(5, 80), (2, 50)])
def test_components_and_link_counts_match_brute_force_reference(
    spark, width, min_percent
):
    rng, texts = random.Random(width), []
    for length in [*range(1, 60, 3), 100, 150, 230, 340, 20_000]:
        words = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, words, rng.randint(0, 1 + length // 30))
            for _ in range(3)
        ]
        texts += [words[: int(length * fraction)] for fraction in (0.67, 0.81)]
    shared_prefix = generate_words(rng, 80)
    texts += [
        shared_prefix + generate_words(rng, rng.randint(0, 60)) for _ in range(150)
    ]
    rng.shuffle(texts)

    shingle_sets = {
        doc_id: {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for doc_id, words in enumerate(texts)
    }

    def count_links(shingles: set) -> int:
        return (
            sum(
                100 * len(shingles & other) >= min_percent * len(shingles | other)
                for other in shingle_sets.values()
            )
            - 1
        )

    component_ids = reference_jaccard_components(shingle_sets, min_percent)
    expected = {
        (
            doc_id,
            len(shingles),
            component_ids[doc_id],
            count_links(shingles) if shingles else 0,
        )
        for doc_id, shingles in shingle_sets.items()
    }
    actual_df = count_similarity_links(
        make_documents_df(spark, map(" ".join, texts)),
        Partitioning(width, min_percent),
        20_000,
    )
    assert set(map(tuple, actual_df.collect())) == expected


@pytest.mark.parametrize("min_percent", [30, 80, 95, 100])
def test_worst_case_probe_allocation_finds_pair_at_threshold(min_percent):
    partitioning = Partitioning(1, min_percent)
    rng = np.random.default_rng(0)
    for n_common in range(1, 250):
        n_different = n_common * 100 // min_percent - n_common
        words = list(map(str, rng.permutation(10_000)))
        n_right_only = rng.integers(n_different // 2 + 1)
        pair = [
            words[n_right_only : n_common + n_different],
            words[: n_right_only + n_common],
        ]
        keys, ids, tags = partitioning.entries(
            pa.record_batch({"id": [0, 1], "text": list(map(" ".join, pair))}), True
        )
        segments, probe_passes = np.divmod(np.where(tags < 0, ~tags, tags), 2)
        probed_keys = set()
        for probe_pass in set(probe_passes[ids == 0]):
            mask = (ids == 0) & (probe_passes == probe_pass)
            n_spare = partitioning.spare_probes(np.array([len(pair[0])]))[0, probe_pass]
            # Give matching entries the highest cost so that the allocation avoids them wherever possible.
            selected = select_cheapest_probes(
                segments[mask],
                tags[mask] < 0,
                np.isin(keys[mask], keys[ids == 1]),
                n_spare,
            )
            probed_keys |= set(keys[mask][selected])
        assert probed_keys & set(keys[ids == 1]) & set(keys[tags >= 0])


def test_probe_allocation_skips_longest_posting_lists():
    segments = np.array([0, 1, 1, 2, 2])
    is_deletion = np.array([0, 0, 1, 0, 1], bool)
    costs = np.array([900, 1, 2, 3, 50])
    assert select_cheapest_probes(segments, is_deletion, costs, n_spare=3).tolist() == [
        False,
        True,
        True,
        True,
        False,
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None),
        (2, None),
        (3, " \n"),
        (4, "A b"),
        (5, "a\tB "),
        (None, "a b"),
        (6, "É"),
        (7, "é"),
        (7, "é"),
    ]
    documents_df = spark.createDataFrame(
        [(*row, "x") for row in rows], "doc_id bigint, text string, content string"
    )
    assert Counter(
        map(tuple, find_similarity_components(documents_df).collect())
    ) == Counter(
        [
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (None, 1, 4),
            (6, 1, 6),
            (7, 1, 7),
            (7, 1, 7),
        ]
    )
    deduplicated = sorted(map(tuple, drop_near_duplicates(documents_df).collect()))
    assert deduplicated == [
        (1, None, "x"),
        (2, None, "x"),
        (3, " \n", "x"),
        (4, "A b", "x"),
        (6, "É", "x"),
        (7, "é", "x"),
    ]


def test_empty_input_returns_no_components(spark):
    assert find_similarity_components(make_documents_df(spark, [])).collect() == []
