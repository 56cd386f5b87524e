"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stackquarry.llm import linking
from stackquarry.llm.buckets import split_buckets
from stackquarry.llm.line_dedup import MinHashConfig, deduplicate_lines
from tests.llm.corpora import (
    make_documents_df,
    collect_by_id,
    apply_random_edits,
    generate_words,
    reference_jaccard_components,
)


def test_keeps_first_line_of_each_component(spark):
    rng, lines = random.Random(0), []
    for n_copies in [1] * 60 + [2, 3, 5] * 10 + [120]:
        words = generate_words(rng, rng.randint(1, 40) if n_copies < 100 else 30)
        lines += [
            " ".join(apply_random_edits(rng, words, rng.randint(0, 4)))
            for _ in range(n_copies)
        ]
    long_line = generate_words(rng, 30_000)
    lines += [" ".join(long_line), " ".join(apply_random_edits(rng, long_line, 20))]
    rng.shuffle(lines)
    documents = [lines[start : start + 4] for start in range(0, len(lines), 4)]

    lines_by_position = {
        (doc_id, i): line
        for doc_id, document in enumerate(documents)
        for i, line in enumerate(document)
    }
    shingles = {
        position: {line[i : i + 5] for i in range(max(len(line) - 4, 1))} - {""}
        for position, line in lines_by_position.items()
    }
    components = reference_jaccard_components(shingles)
    expected = {
        doc_id: "\n".join(
            line
            for i, line in enumerate(document)
            if components[doc_id, i] == (doc_id, i)
        )
        for doc_id, document in enumerate(documents)
    }
    result_df = deduplicate_lines(
        make_documents_df(spark, map("\n".join, documents)), block_bytes=8_000
    )
    assert collect_by_id(result_df, "text") == expected


@pytest.mark.parametrize(
    "filling",
    [
        pytest.param(lambda rng: " ".join(generate_words(rng, 3)), id="common words"),
        pytest.param(
            lambda rng: rng.randbytes(rng.randint(3, 9)).hex(), id="unique numbers"
        ),
    ],
)
def test_finds_all_near_duplicates_in_templated_lines(spark, filling):
    rng = random.Random(2)
    template = " ".join(generate_words(rng, 12))
    lines = [f"{template} {filling(rng)}" for _ in range(600)]
    shingles = {
        doc_id: {line[i : i + 5] for i in range(len(line) - 4)}
        for doc_id, line in enumerate(lines)
    }
    components = reference_jaccard_components(shingles)
    result_df = deduplicate_lines(
        make_documents_df(spark, lines),
        banding=MinHashConfig(n_bands=60, band_rows=4),
        block_bytes=30_000,
    )
    assert collect_by_id(result_df, "n_removed") == {
        doc_id: int(root_id != doc_id) for doc_id, root_id in components.items()
    }
    assert 100 < len(set(components.values())) < 500


def shingles_of(line: str) -> set[str]:
    return {line[i : i + 5] for i in range(max(len(line) - 4, 1))}


def test_false_positive_band_collisions_skip_tile_verification(spark, monkeypatch):
    rng = random.Random(3)
    original_in_tiles = linking._in_tiles
    tile_input_counts = []
    vocabulary = [rng.randbytes(4).hex() for _ in range(150)]
    lines = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(400)]

    def spy_in_tiles(assignments_df, *args):
        tile_input_counts.append(assignments_df.count())
        return original_in_tiles(assignments_df, *args)

    monkeypatch.setattr(linking, "_in_tiles", spy_in_tiles)
    # Short bands make this small dataset produce as many chance collisions as a large corpus.
    result_df = deduplicate_lines(
        make_documents_df(spark, [*lines, lines[0] + " more"]),
        banding=MinHashConfig(band_rows=2),
    )
    assert collect_by_id(result_df, "n_removed") == {
        doc_id: int(doc_id == 400) for doc_id in range(401)
    }
    assert sum(tile_input_counts) <= 4


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_split_buckets_preserves_similar_pairs_and_adds_no_candidates(spark, percent):
    rng, lines = random.Random(4), ["ababab", "abababab"]
    for n_words in range(2, 120, 4):
        words = generate_words(rng, n_words)
        lines += [
            " ".join(words + generate_words(rng, rng.randint(0, n_words // 2)))
            for _ in range(8)
        ]
    entries = [
        (key, line_id)
        for line_id in range(len(lines))
        for key in (line_id // 50, 10 + line_id % 3, 20 + (line_id % 7 > 0))
    ]
    result_df = split_buckets(
        spark.createDataFrame(entries, "key bigint, id bigint"),
        spark.createDataFrame(list(enumerate(lines)), "id bigint, text string"),
        MinHashConfig().hashed_sets,
        percent,
        largest_split=100,
    )
    pairs_before, pairs_after = (
        {
            (a, b)
            for (key, a), (other_key, b) in combinations(sorted(rows), 2)
            if key == other_key
        }
        for rows in (entries, result_df.collect())
    )
    shingles = list(map(shingles_of, lines))
    similar_pairs = {
        (a, b)
        for a, b in pairs_before
        if 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    }
    assert set() < similar_pairs <= pairs_after < pairs_before


def test_large_cluster_near_threshold_has_full_recall_and_bounded_replication(spark):
    rng = random.Random(5)
    n_lines_read = spark.sparkContext.accumulator(0)
    words = [rng.randbytes(3).hex() for _ in range(24)]
    lines = sorted(
        {
            " ".join(apply_random_edits(rng, words, rng.randint(2, 5)))
            for _ in range(900)
        }
    )

    class CountingMinHashConfig(MinHashConfig):
        def shingles(self, lines):
            n_lines_read.add(len(lines))
            return MinHashConfig.shingles(self, lines)

        def hashed_sets(self, lines):
            n_lines_read.add(len(lines))
            return MinHashConfig.hashed_sets(self, lines)

    components = reference_jaccard_components(dict(enumerate(map(shingles_of, lines))))
    result_df = deduplicate_lines(
        make_documents_df(spark, lines),
        banding=CountingMinHashConfig(n_bands=60, band_rows=4),
        block_bytes=4_000,
    )
    assert collect_by_id(result_df, "n_removed") == {
        doc_id: int(root_id != doc_id) for doc_id, root_id in components.items()
    }
    assert 100 < len(set(components.values())) < 800
    assert n_lines_read.value < 20 * len(lines)


def test_lsh_recall_just_above_threshold():
    rng = random.Random(1)
    config = MinHashConfig()
    lines = []
    while len(lines) < 4000:
        words = generate_words(rng, 25)
        pair = [" ".join(words), " ".join(apply_random_edits(rng, words, 3))]
        left, right = ({line[i : i + 5] for i in range(len(line) - 4)} for line in pair)
        lines += pair if 0.8 <= len(left & right) / len(left | right) < 0.83 else []
    band_keys = config.band_entries(
        pa.record_batch({"id": np.arange(len(lines)), "text": lines})
    ).keys.reshape(-1, len(lines))
    assert (band_keys[:, ::2] == band_keys[:, 1::2]).any(axis=0).mean() > 0.995
    assert config.recall(0.8) > 0.997


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, "shared line\nonly without an id", "a", 0),
        (1, None, "b", 0),
        (2, "", None, 0),
        (3, "shared line\n\n \t\nab\nshared line\nab", "c", 0),
        (4, "twice\nab", "d", 0),
        (4, "twice\nab", "e", 0),
    ]
    documents_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, row string, n_lines int"
    )
    result_df = deduplicate_lines(documents_df)
    assert result_df.columns == ["doc_id", "text", "row", "n_lines", "n_removed"]
    assert set(map(tuple, result_df.collect())) == {
        (None, "only without an id", "a", 2, 1),
        (1, None, "b", 0, 0),
        (2, "", None, 0, 0),
        (3, "shared line\n\n \t\nab", "c", 4, 2),
        (4, "twice", "d", 2, 1),
        (4, "twice", "e", 2, 1),
    }


def test_handles_empty_input(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).collect() == []
