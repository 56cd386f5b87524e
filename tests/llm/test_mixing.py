"""Tests for source mixing against sequential Sainte-Lague apportionment and hand-computed targets."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from stackquarry.llm.mixing import assign_cyclic_weights, materialize_mix, plan_mix
from tests.llm.corpora import generate_words

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
SOURCE_SIZES = {"B": 3000, "a": 100, "b": 500, None: 2400}
# With weights 1, 2, 3 and 1, "a" hits the epoch cap at 300 words, then "b" at 1,500; the others split the remainder.
SOURCE_WEIGHTS = {"B": 1, "a": 2, "b": 3, None: 1}
TARGET_SIZES = {"B": 2100, "a": 300, "b": 1500, None: 2100}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng, records = random.Random(0), []
    for source, remaining_words in SOURCE_SIZES.items():
        while remaining_words:
            size = min(remaining_words, rng.choice([1, 7, 30, 400]))
            records.append(
                (len(records), " " + " \n".join(generate_words(rng, size)), source)
            )
            remaining_words -= size
    return records


@pytest.fixture(scope="module")
def mix(spark, rows):
    documents_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    return plan_mix(
        documents_df,
        assign_cyclic_weights(documents_df),
        block_words=20,
        blocks_per_shard=32,
    )


def test_quotas_match_sainte_lague_apportionment(mix):
    allocated_blocks, expected = Counter(), Counter()
    for block_index in range(300):
        eligible_sources = [
            source
            for source in (None, "B", "a", "b")
            if 20 * allocated_blocks[source] < 3 * SOURCE_SIZES[source]
        ]
        selected_source = max(
            eligible_sources,
            key=lambda source: Fraction(
                SOURCE_WEIGHTS[source], 2 * allocated_blocks[source] + 1
            ),
        )
        allocated_blocks[selected_source] += 1
        expected[block_index // 32, selected_source] += 1
    assert {
        (row.shard, row.source): row.n_blocks for row in mix.quotas.collect()
    } == expected


def test_sources_reach_targets_with_evenly_sampled_documents(mix, rows):
    sampled_words = Counter()
    for row in mix.documents.collect():
        source = rows[row.doc_id][2]
        assert (row.source_size, row.target) == (
            SOURCE_SIZES[source],
            pytest.approx(TARGET_SIZES[source]),
        )
        assert (
            row.taken == 3 * row.size if source in ("a", "b") else row.taken <= row.size
        )
        sampled_words[source] += row.taken
    assert sampled_words == TARGET_SIZES


def test_spans_fill_fixed_size_blocks_and_cover_document_text(spark, mix, rows):
    mixed_df = materialize_mix(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), mix)
    assert not {"Python", "Arrow", "Pandas"} & set(
        re.findall("[A-Z][a-z]+", mixed_df._jdf.queryExecution().toString())
    )
    words_per_block = Counter()
    chars_by_doc_epoch = defaultdict(list)
    for span in mixed_df.orderBy("seat", "offset").collect():
        assert (
            span.offset == words_per_block[span.seat]
            and span.text in rows[span.doc_id][1]
        )
        words_per_block[span.seat] += len(span.text.split())
        chars_by_doc_epoch[span.doc_id, span.epoch] += span.text
    assert words_per_block == dict.fromkeys(range(300), 20)
    assert all(
        sorted(chars_by_doc_epoch[doc_id, 2]) == sorted(text)
        for doc_id, text, source in rows
        if source == "b"
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, mix, rows):
    documents_df = spark.createDataFrame(rows[::-1], DOCUMENTS_SCHEMA).repartition(3)
    same_seed_mix, other_seed_mix = (
        plan_mix(
            documents_df, assign_cyclic_weights(documents_df), block_words=20, seed=seed
        )
        for seed in (0, 1)
    )
    assert (
        sorted(mix.documents.collect())
        == sorted(same_seed_mix.documents.collect())
        != sorted(other_seed_mix.documents.collect())
    )


def test_tiny_weight_does_not_fragment_blocks_of_other_sources(spark, rows):
    weights_df = spark.createDataFrame(
        [("B", 1.0), ("a", 0.001), ("b", 9.0), (None, 1.0)],
        "source string, weight double",
    )
    mix = plan_mix(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), weights_df)
    block_sizes = defaultdict(list)
    for source, _, n_words in (
        mix.spans.groupBy("origin.source", "seat")
        .sum("n_words")
        .orderBy("seat")
        .collect()
    ):
        block_sizes[source].append(n_words)
    assert block_sizes == {"B": [2048, 201], "a": [2], "b": [1500], None: [2048, 201]}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a b", "x"),
        (1, None, "x"),
        (2, " ", "y"),
        (3, "c", "x"),
        (3, "c", "x"),
        (4, "d e f g", "unweighted"),
    ]
    documents_df = spark.createDataFrame(
        [(*row, "clash", 1) for row in rows],
        f"{DOCUMENTS_SCHEMA}, size string, seat int",
    )
    weights_df = spark.createDataFrame(
        [("x", 1), ("x", None), ("y", 5)], "source string, weight int"
    )
    mix = plan_mix(documents_df, weights_df, block_words=1)
    assert Counter(map(tuple, mix.documents.collect())) == Counter(
        [
            (None, 2, 4, 8, 4),
            (1, 0, 4, 8, 0),
            (2, 0, 0, 0, 0),
            (3, 1, 4, 8, 2),
            (3, 1, 4, 8, 2),
            (4, 4, 4, 0, 0),
        ]
    )
    assert sorted(
        (span.seat, span.size) for span in materialize_mix(documents_df, mix).collect()
    ) == [(n, "clash") for n in range(8)]


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    assert plan_mix(empty_df, assign_cyclic_weights(empty_df)).documents.collect() == []
