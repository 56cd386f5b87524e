"""Tests for index key collisions, tiled verification and union-find against reference implementations."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stackquarry.llm.collisions import Entries, find_colliding_entries
from stackquarry.llm.linking import find_verified_components
from stackquarry.llm.overlaps import iter_similar_predecessors
from stackquarry.llm.texts import (
    code_points,
    hash_shingles,
    hash_words,
    encode_shingles,
    hash_integers,
    split_words,
)
from stackquarry.llm.union_find import connected_components
from tests.llm.corpora import collect_by_id, reference_connected_components


def labels_to_groups(labels: dict) -> set[frozenset]:
    groups = defaultdict(set)
    for node, label in labels.items():
        groups[label].add(node)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aB É\t\n\0\xa0", max_size=40), min_size=1, max_size=6)
)
def test_shingle_hashes_match_iff_words_match(texts):
    expected_words = [(text or "").encode().lower().split() for text in texts]
    actual_words = split_words(pa.array(["before", *texts], pa.string())[1:])
    assert actual_words.values.to_pylist() == [
        word for words in expected_words for word in words
    ]
    shingles = [
        tuple(words[i : i + 3])
        for words in expected_words
        if words
        for i in range(max(len(words) - 2, 1))
    ]
    hashes = hash_shingles(hash_words(actual_words), 3).values.tolist()
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(
    st.lists(st.text("a\0語\U0010ffff", max_size=30), min_size=1, max_size=6),
    st.integers(1, 9),
)
def test_shingle_codes_match_iff_characters_match(texts, width):
    shingles = [
        text[i : i + width]
        for text in texts
        if text
        for i in range(max(len(text) - width + 1, 1))
    ]
    codes = encode_shingles(code_points(pa.array(texts)), width).values.tolist()
    assert (
        len(set(zip(shingles, codes, strict=True)))
        == len(set(shingles))
        == len(set(codes))
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.integers(0, 5) | st.integers(0, 80), min_size=1),
        min_size=1,
        max_size=60,
    ),
    st.integers(1, 100),
)
def test_similar_predecessors_match_pairwise_jaccard(sets, percent):
    expected = [
        sum(
            1 << i
            for i, other in enumerate(sets[:row])
            if 100 * len(current & other) >= percent * len(current | other)
        )
        for row, current in enumerate(sets)
    ]
    assert (
        list(
            iter_similar_predecessors(
                [np.array(sorted(members)) for members in sets], percent
            )
        )
        == expected
    )


def test_colliding_entries_keep_hot_keys_and_drop_keys_without_probes(spark):
    entries = {(0, i, -1 if i else 0) for i in range(500)}
    entries |= {(1, 1, 5), (1, 2, -3), (2, 1, -1), (2, 2, -1), (3, 3, 0)} | {
        (key, 4, 0) for key in range(10, 200)
    }
    entries_df = spark.createDataFrame(
        [(*entry, "") for entry in [*entries, (3, 3, 0)]],
        "key long, id long, tag int, text string",
    )

    def build_entries(batch):
        return Entries(
            hash_integers(batch["key"].to_numpy()),
            batch["id"].to_numpy(),
            batch["tag"].to_numpy(),
        )

    actual = (
        find_colliding_entries(entries_df, build_entries, len(entries))
        .distinct()
        .collect()
    )
    assert sorted((row.id, row.tag) for row in actual) == sorted(
        entry[1:] for entry in entries if entry[0] < 2
    )


def test_union_find_merges_path_and_star_graphs_across_tasks(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(-100, 100)] + [
        (1000, node) for node in range(1001, 1200)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "left bigint, right bigint"), edges_per_task=40
    )
    assert labels_to_groups(
        collect_by_id(result_df, "component", "id")
    ) == labels_to_groups(
        reference_connected_components(np.ravel(edges).tolist(), edges)
    )


def test_components_use_all_and_only_verified_candidate_pairs(spark):
    rng = random.Random(2)
    sets = [set(rng.sample("abcdefghijklmnopqr", 5)) for _ in range(250)]
    sets += [set("uvwx") | {letter} for letter in rng.choices("ABCDEFG", k=150)]
    entries = [
        (rng.randrange(60), node, rng.random() < 0.5)
        for node in range(400)
        for _ in range(2)
    ]
    entries += [(-1, node, node % 3 == 0) for node in range(100, 400)]
    expected_edges = [
        (a, b)
        for (key, a, a_probes), (other_key, b, b_probes) in combinations(entries, 2)
        if key == other_key and (a_probes or b_probes) and len(sets[a] & sets[b]) >= 4
    ]
    result_df = find_verified_components(
        spark.createDataFrame(entries, "key bigint, id bigint, probes boolean"),
        spark.createDataFrame(
            list(enumerate(map("".join, sets))), "id bigint, text string"
        ),
        lambda texts: encode_shingles(code_points(texts), 1),
        min_percent=60,
        block_bytes=600,
    )
    assert labels_to_groups(
        collect_by_id(result_df, "component", "id")
    ) == labels_to_groups(reference_connected_components(range(400), expected_edges))


def test_partition_rows_are_deduplicated_and_indexed_in_deterministic_order(spark):
    def tag_by_position(batch: pa.RecordBatch) -> Entries:
        ids = batch["id"].to_numpy()
        return Entries(
            hash_integers(np.ones_like(ids)), ids, np.arange(len(ids), dtype=np.int32)
        )

    rows = [(i % 10, f"text {i % 10}") for i in range(300)]
    for seed in range(2):
        random.Random(seed).shuffle(rows)
        texts_df = spark.createDataFrame(rows, "id bigint, text string").coalesce(1)
        actual = (
            find_colliding_entries(texts_df, tag_by_position, len(rows))
            .select("id", "tag")
            .collect()
        )
        assert sorted(map(tuple, actual)) == [(i, i) for i in range(10)]
