"""Test phrase counts and collocations against an in-memory n-gram counter."""

import random
import re
import string
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from stackquarry.llm import phrase_counts
from stackquarry.llm.collocations import mine_collocations, score_collocations
from stackquarry.llm.pair_tiles import (
    PairMatrix,
    pack_rows,
    count_by_address,
    unpack_rows,
)
from stackquarry.llm.phrase_counts import PhraseCounts, TilingConfig, count_phrases
from tests.llm.corpora import generate_words
from tests.tables import collect_sorted_tuples

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_ngram_counts(rows: list[tuple], max_words: int = 4) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for clause in re.split("[.,;:!?\n-\r]", (text or "").translate(TO_LOWER)):
            words = tuple(re.findall("[^ \t]+", clause))
            spans = (
                (i, i + size)
                for size in range(1, max_words + 1)
                for i in range(len(words) - size + 1)
            )
            counts.update(
                ("und" if lang is None else lang, words[start:stop])
                for start, stop in spans
            )
    return counts


def reference_collocations(rows: list[tuple], k: int, min_count: int) -> list[tuple]:
    counts = reference_ngram_counts(rows)
    candidates = {}
    subsumed = set()
    token_totals = Counter()
    for (lang, words), count in counts.items():
        token_totals[lang] += count * (len(words) == 1)
        subphrases = {
            words[start:stop] for stop in range(len(words) + 1) for start in range(stop)
        } - {words}
        subsumed |= {
            (lang, part)
            for part in subphrases
            if count >= min_count and 100 * count >= 80 * counts[lang, part]
        }
    for (lang, words), count in counts.items():
        if len(words) > 1 and count >= min_count and (lang, words) not in subsumed:
            split_counts = [
                (counts[lang, words[:i]], counts[lang, words[i:]])
                for i in range(1, len(words))
            ]
            weakest_split = min(
                split_counts, key=lambda split: 2_000_000 * count // sum(split)
            )
            score = 2_000_000 * count // sum(weakest_split)
            candidates.setdefault(lang, []).append(
                (" ".join(words), count, *weakest_split, token_totals[lang], score)
            )
    ranked = {
        lang: sorted(lang_rows, key=lambda row: (-row[5], -row[1], row[0].encode()))
        for lang, lang_rows in candidates.items()
    }
    return sorted(
        (
            (lang, rank, *row)
            for lang in ranked
            for rank, row in enumerate(ranked[lang][:k], 1)
        ),
        key=repr,
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    words = generate_words(rng, 40) + [
        "É",
        "é",
        "New",
        "NEW york",
        "a\xa0b",
        "one two three four five",
        "😀 ｚ",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\r\n",
        "\v",
        "\f",
    ]

    def generate_text(length: int) -> str:
        sampled_words = rng.choices(
            words, [1 / (1 + rank % 12) for rank in range(len(words))], k=length
        )
        return "".join(word + rng.choice(separators) for word in sampled_words)

    random_rows = [
        (rng.choice(["en", "de x", "", "und", None]), generate_text(rng.randrange(300)))
        for _ in range(80)
    ]
    return [
        *random_rows,
        *random_rows[:3],
        ("en", None),
        ("fr", ""),
        ("la", "la " * 500),
        ("en", generate_text(20_000)),
    ]


def test_tiled_pair_counts_match_reference():
    rng = np.random.default_rng(0)
    matrix = PairMatrix(3_000_000_000, 70_000)
    left_ids, right_ids = (
        np.minimum(rng.zipf(1.2, 200_000), limit - 1)
        for limit in (matrix.n_rows, matrix.n_columns)
    )
    counts = count_by_address(matrix.addresses(left_ids, right_ids))
    expected = Counter(zip(left_ids.tolist(), right_ids.tolist()))
    assert dict(zip(zip(*matrix.pairs(counts[:, 0])), counts[:, 1])) == expected
    merged = count_by_address(
        *unpack_rows(pack_rows(np.concatenate([counts] * 9), 7)["rows"], 2).T
    )
    assert sorted(merged.tolist()) == sorted((counts * [1, 9]).tolist())


def test_pair_matrix_rejects_address_overflow():
    with pytest.raises(ValueError, match="64-bit"):
        PairMatrix(2**40, 2**23)


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(n_cached_words=9, n_cached_pairs=20, load=5_000)],
)
def test_collocations_match_reference_regardless_of_cache_size(spark, rows, tiling):
    documents_df = spark.createDataFrame(rows, "lang string, text string").selectExpr(
        "*", "1 AS n", "2 AS key", "3 AS id"
    )
    actual = collect_sorted_tuples(
        mine_collocations(documents_df, k=400, min_count=4, tiling=tiling)
    )
    assert actual == reference_collocations(rows, 400, 4)
    assert {len(row[2].split(" ")) for row in actual} == {2, 3, 4}


@pytest.mark.parametrize("max_words", [1, 5])
def test_count_phrases_respects_max_words(spark, rows, max_words):
    counts = count_phrases(
        spark.createDataFrame(rows, "lang string, text string"), 10, max_words
    )
    expected = [
        (lang, " ".join(words), n)
        for (lang, words), n in reference_ngram_counts(rows, max_words).items()
        if n >= 10
    ]
    assert collect_sorted_tuples(counts.phrases) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(n_cached_words=9, n_cached_pairs=1)]
)
def test_windows_are_pruned_at_infrequent_bigrams(spark, monkeypatch, tiling):
    # Every word is frequent, but the bigrams of "b" or "c" followed by a numbered word are below the threshold.
    rows = [(None, f"a b w{i}. a b c w{i}. w{i}") for i in range(200)] * 2
    rows += [("en", None), ("en", "")]
    frequent_pairs_spy = Mock(wraps=phrase_counts._frequent_pairs)
    monkeypatch.setattr(phrase_counts, "_frequent_pairs", frequent_pairs_spy)
    counts = count_phrases(
        spark.createDataFrame(rows, "lang string, text string"), 5, tiling=tiling
    )
    expected = [
        (lang, " ".join(words), n)
        for (lang, words), n in reference_ngram_counts(rows).items()
        if n >= 5
    ]
    assert collect_sorted_tuples(counts.phrases) == sorted(expected, key=repr)

    levels = (call.args[0] for call in frequent_pairs_spy.call_args_list[1:])
    n_trigrams, n_fourgrams = (
        sum(map(len, windows.read(windows.table.toArrow().to_batches())))
        for windows in levels
    )
    # Allow a few Bloom filter false positives in addition to the 400 "a b c" windows.
    assert 400 <= n_trigrams < 440
    assert n_fourgrams < 40


def test_scores_stay_exact_beyond_64_bits(spark):
    phrase_count = 2**62 + 1
    left_count = 2**63 - 1
    right_count = 2**62 + 7
    rows = [
        ("en", "x y", phrase_count),
        ("en", "x", left_count),
        ("en", "y", right_count),
    ]
    phrases_df = spark.createDataFrame(rows, "lang string, phrase string, n bigint")
    scored_df = score_collocations(PhraseCounts(phrases_df, phrases_df))
    assert collect_sorted_tuples(scored_df) == [
        (
            "en",
            "x y",
            phrase_count,
            left_count,
            right_count,
            2_000_000 * phrase_count // (left_count + right_count),
        )
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "..."], ["word. " * 40]])
def test_input_without_phrases_returns_no_collocations(spark, texts):
    documents_df = spark.createDataFrame(
        [(None, text) for text in texts], "lang string, text string"
    )
    assert mine_collocations(documents_df).collect() == []
