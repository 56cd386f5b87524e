"""Test leak detection against a brute-force comparison of every document window with every benchmark item."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stackquarry.llm import decontamination
from stackquarry.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    drop_contaminated,
    find_leaks,
    add_long_line_items,
)
from stackquarry.llm.simhash import HammingIndex
from tests.llm.corpora import make_documents_df, apply_random_edits, generate_words
from tests.tables import read_parquet_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def detect_leaks(texts: list[str], items: list[str]) -> list[list[dict]]:
    index = BenchmarkIndex(
        [(item_id, item.encode()) for item_id, item in enumerate(items)], MatchConfig()
    )
    return decontamination.make_leak_finder(index)(pa.array(texts)).to_pylist()


def similarity(left_words: list[str], right_words: list[str], width: int) -> float:
    bags = [Counter(), Counter()]
    for bag, words in zip(bags, (left_words, right_words)):
        for start in range(len(words) - width + 1):
            bag[tuple(words[start : start + width])] += len(
                "".join(words[start : start + width])
            )
    return (bags[0] & bags[1]).total() / (bags[0] | bags[1]).total()


@pytest.mark.parametrize("radius", [0, 7, 8, 12, 31, 35])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    bits = rng.random((80, 128)) < 0.5
    perturbed_bits = bits ^ (
        rng.random((80, 128)).argsort(axis=1) < np.arange(80)[:, None] // 2
    )
    fingerprints, queries = (
        np.packbits(rows, axis=1).view(np.uint16) for rows in (bits, perturbed_bits)
    )
    expected = np.nonzero((perturbed_bits[:, None] != bits).sum(axis=2) <= radius)
    assert np.array_equal(HammingIndex(fingerprints, radius).search(queries), expected)


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(part_bytes=1500), MatchConfig(5, 80, 31)]
)
def test_leaks_match_brute_force_reference(spark, matching):
    rng = random.Random(0)
    items = [generate_words(rng, length) for length in (5, 15, 40, 40, 70, 120, 200)]
    texts = [items[5][:-6], items[2] + items[1] + items[2]]
    for i in range(60):
        leak = apply_random_edits(rng, items[i % 7], i % 3) if i < 50 else []
        texts.append(
            generate_words(rng, rng.randint(0, 40)) + leak + generate_words(rng, i % 4)
        )

    expected = set()
    for doc_id, words in enumerate(texts):
        for item_id, item in enumerate(items):
            starts = range(max(len(words) - len(item), 0) + 1)
            scores = [
                similarity(words[start : start + len(item)], item, matching.width)
                for start in starts
            ]
            if 100 * max(scores) >= matching.min_percent:
                expected.add(
                    (
                        doc_id,
                        item_id,
                        scores.index(max(scores)),
                        min(len(item), len(words)),
                        max(scores),
                    )
                )
    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    leaks_df = find_leaks(
        make_documents_df(spark, map(" ".join, texts)), benchmark_df, matching
    )
    assert {
        (row.doc_id, *leak[:4]) for row in leaks_df.collect() for leak in row.leaks
    } == expected
    assert sum(leak[-1] < 1 for leak in expected) > 5


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    item = "which river is the longest in the world"
    benchmark_df = spark.createDataFrame(
        [(None, item), (1, item), (1, item), (2, None), (3, ""), (4, "the")],
        BENCHMARK_SCHEMA,
    )
    rows = [
        (None, None, "a"),
        (1, "", "b"),
        *[(2, "the end", "c")] * 2,
        (3, "x " * 300_000 + item.upper() + "?", "d"),
    ]
    documents_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, leaks string"
    )
    leaks = [
        list(map(tuple, row.leaks))
        for row in find_leaks(documents_df, benchmark_df).collect()
    ]
    assert leaks == [
        [],
        [],
        [],
        [],
        [(None, 300_000, 8, 1.0, 0, 1), (1, 300_000, 8, 1.0, 0, 1)],
    ]
    assert (
        list(map(tuple, drop_contaminated(documents_df, benchmark_df).collect()))
        == rows[:4]
    )
    assert (
        drop_contaminated(documents_df, benchmark_df.filter("item_id > 1")).count() == 5
    )
    assert drop_contaminated(documents_df, benchmark_df.limit(0)).count() == 5
    assert find_leaks(documents_df.limit(0), benchmark_df).collect() == []


def test_long_line_items_detect_single_line_leaks(spark):
    rng = random.Random(1)
    question, hint, answer = (
        " ".join(generate_words(rng, length)) for length in (15, 6, 30)
    )
    benchmark_df = spark.createDataFrame(
        [(1, f"{question}\n{hint}\n{answer}")], BENCHMARK_SCHEMA
    )
    documents_df = make_documents_df(spark, [f"well {question}", f"well {hint}"])
    assert drop_contaminated(documents_df, benchmark_df).count() == 2
    assert [
        row.doc_id
        for row in drop_contaminated(
            documents_df, add_long_line_items(benchmark_df)
        ).collect()
    ] == [1]


@pytest.mark.parametrize(
    ("item", "holder", "other"),
    [
        (
            "Name the longest river",
            "Quiz. name the longest river!",
            "Name the longest road",
        ),
        ("Paris", "PARIS.", "Paris is large"),
        (
            "世界上最长的河流是哪一条？",
            "请问世界上最长的河流是哪一条呢",
            "世界上最高的山是哪一座？",
        ),
        (
            "which café's the first",
            "He asked “which cafe\u0301’s\u00a0the ﬁr\u00adst”—twice",
            "which café's next",
        ),
    ],
)
def test_detects_short_items_cjk_text_and_unicode_variants(item, holder, other):
    contaminated_leaks, clean_leaks = detect_leaks([holder, other], [item])
    assert ([leak["similarity"] for leak in contaminated_leaks], clean_leaks) == (
        [1],
        [],
    )


def test_detects_most_single_word_edits_and_ignores_shuffled_items(sample_dir):
    rng = random.Random(2)
    items = [
        row["text"] for row in read_parquet_rows(f"{sample_dir}/benchmark.parquet")
    ]
    edited_texts, shuffled_texts = [], []
    for words in map(str.split, items):
        shuffled_texts.append(" ".join(rng.sample(words, len(words))))
        words[rng.randrange(1, len(words) - 1)] = "changed"
        edited_texts.append(
            " ".join(generate_words(rng, 30) + words + generate_words(rng, 30))
        )
    matched_ids = [
        [leak["item_id"] for leak in leaks]
        for leaks in detect_leaks(edited_texts, items)
    ]
    assert (
        np.mean(
            [
                item_ids == [expected_id]
                for expected_id, item_ids in enumerate(matched_ids)
            ]
        )
        > 0.95
    )
    assert not any(detect_leaks(shuffled_texts, items))


def test_shared_boilerplate_does_not_trigger_fingerprinting(monkeypatch):
    rng = random.Random(3)
    questions = [
        " ".join(["which of the following is", *generate_words(rng, 8 + n % 40)])
        for n in range(1_000)
    ]
    items, texts = questions[:500], questions[500:]
    leak_finder = decontamination.make_leak_finder(
        BenchmarkIndex([(None, item.encode()) for item in items], MatchConfig())
    )
    monkeypatch.delattr(decontamination, "simhashes")
    assert not any(leak_finder(pa.array(texts)).to_pylist())


def test_drops_only_documents_with_residual_leaked_lines(spark):
    rng = random.Random(4)
    clean_line, *item_lines = (" ".join(generate_words(rng, 10)) for _ in range(5))
    benchmark_df = spark.createDataFrame([(1, "\n".join(item_lines))], BENCHMARK_SCHEMA)
    original_df = make_documents_df(
        spark,
        ["\n\n".join([clean_line, *item_lines, clean_line])] * 3 + [item_lines[0]],
    )
    trimmed_df = make_documents_df(
        spark,
        [f"{clean_line}\n{item_lines[3]}", f"{clean_line}\n\n", None, item_lines[0]],
    )
    clean_df = decontamination.drop_residual_leaks(
        trimmed_df, original_df, benchmark_df
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3]
