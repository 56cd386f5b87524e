"""Tests for the queries and pipeline on the sample tables, and for the pipeline on synthetic cases."""

import base64
import hashlib
import html
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stackquarry.llm import queries
from stackquarry.llm.tables import SCHEMAS, read_corpus_table
from stackquarry.registry import load_equivalent_sql
from stackquarry.sources.snapshots import get_latest_snapshot
from tests.comparison import assert_same_rows
from tests.llm.corpora import generate_words
from tests.tables import read_parquet_rows, collect_sorted_tuples


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


@pytest.mark.parametrize(
    "query",
    [
        queries.jaccard_components,
        queries.nearest_embeddings,
        queries.phrase_collocations,
    ],
)
def test_query_matches_equivalent_sql(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir).toArrow(),
        run_sql(load_equivalent_sql(query), sample_dir),
    )


def compute_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(b"%d" % doc_id) % n_folds


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(f"{sample_dir}/documents.parquet")
    }


def test_line_dedup_removes_duplicate_lines(spark, sample_dir, texts):
    rows = queries.line_dedup(spark, sample_dir).collect()
    retained_lines = [
        line for row in rows for line in row.text.split("\n") if line.strip()
    ]
    assert (
        len(set(retained_lines))
        == len(retained_lines)
        == sum(row.n_lines - row.n_removed for row in rows)
    )
    expected_line_counts = {
        doc_id: len(re.findall(r"\S.*", text)) for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.n_lines for row in rows} == expected_line_counts


def test_flags_documents_containing_benchmark_items_as_contaminated(
    spark, sample_dir, texts
):
    benchmark_items = {
        row["item_id"]: " ".join(row["text"].split())
        for row in read_parquet_rows(f"{sample_dir}/benchmark.parquet")
    }
    rows = queries.benchmark_leaks(spark, sample_dir).collect()
    for row in rows:
        text = " ".join(texts[row.doc_id].split())
        assert {
            item_id for item_id, item in benchmark_items.items() if item in text
        } <= set(row.item_ids)
        assert row.contaminated == bool(row.item_ids) == (row.similarity >= 0.7)
    assert (
        len(rows) == len(texts)
        and 0 < np.mean([row.contaminated for row in rows]) < 0.05
    )


def test_source_mix_reaches_target_for_every_source(spark, sample_dir, texts):
    rows = queries.source_mix(spark, sample_dir).collect()
    sampled_words = Counter()
    for row in rows:
        assert (
            row.size == len(texts[row.doc_id].encode().split())
            and 0 <= row.taken <= 3 * row.size
        )
        sampled_words[row.source_size, row.target] += row.taken
    assert all(
        abs(n_words - target) <= 0.5 for (_, target), n_words in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row.size for row in rows)
    )


def test_token_counts_flag_documents_over_1024_tokens(spark, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": [" a" * 1024, " a" * 1025]}),
        tmp_path / "documents.parquet",
    )
    assert collect_sorted_tuples(queries.token_counts(spark, str(tmp_path))) == [
        (1, 2048, 1024, False),
        (2, 2050, 1025, True),
    ]


def test_toxicity_is_accurate_on_held_out_labels(spark, sample_dir, texts):
    scores = queries.toxicity_scores(spark, sample_dir).filter("held_out").toArrow()
    assert set(scores["doc_id"].to_pylist()) == {
        doc_id for doc_id in texts if compute_fold(doc_id, 5) == 0
    }
    labelled_scores = scores.join(
        pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id", join_type="inner"
    )
    assert (
        np.mean(
            labelled_scores["predicted"].to_numpy()
            == labelled_scores["toxic"].to_numpy()
        )
        > 0.96
    )


def test_language_detection_is_accurate_on_held_out_documents(spark, sample_dir):
    result_df = queries.document_languages(spark, sample_dir)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("lang_pred", "string"),
        ("score", "double"),
    ]
    rows = result_df.join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "right"
    ).collect()
    assert all(
        row.held_out == (compute_fold(row.doc_id, 3) == 1) and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.95


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    scores = queries.language_model_scores(spark, sample_dir).toArrow()
    held_out_scores = scores.filter(scores["held_out"])
    held_out_ids = {doc_id for doc_id in texts if compute_fold(doc_id, 7) == 2}
    assert set(held_out_scores["doc_id"].to_pylist()) == held_out_ids
    n_train_tokens = sum(
        len(texts[doc_id].encode().split()) + 1
        for doc_id in texts.keys() - held_out_ids
    )
    assert scores["train_tokens"].to_pylist() == [n_train_tokens] * len(texts)
    assert (
        np.mean(
            held_out_scores["score"].to_numpy()
            > held_out_scores["base_score"].to_numpy()
        )
        > 0.9
    )


def test_main_texts_match_article_elements(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        expected[page["page_id"]] = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
    assert {
        row.page_id: row.text for row in queries.main_texts(spark, sample_dir).collect()
    } == expected


def test_warc_revisit_records_refer_to_first_identical_page(spark, sample_dir):
    expected_sql = """SELECT page_id, strlen(html) AS payload_bytes,
                  nullif(min(page_id) OVER (PARTITION BY html), page_id) AS refers_to FROM pages"""
    actual = queries.warc_round_trip(spark, sample_dir).toArrow()
    assert_same_rows(
        actual.select(["page_id", "payload_bytes", "refers_to"]),
        run_sql(expected_sql, sample_dir),
    )
    payloads = {
        page["page_id"]: page["html"].encode()
        for page in read_parquet_rows(f"{sample_dir}/pages.parquet")
    }
    for row in actual.to_pylist():
        assert (
            base64.b32decode(row["payload_digest"])
            == hashlib.sha1(payloads[row["page_id"]]).digest()
        )
        assert row["record_type"] == (
            "response" if row["refers_to"] is None else "revisit"
        )


def write_corpus(spark, output_dir: Path, **tables: list[tuple]) -> str:
    for name in ("documents", "labels", "benchmark"):
        df = spark.createDataFrame(tables.get(name, []), SCHEMAS[name])
        df.selectExpr("*", "'clash' AS row", "0 AS n_removed").write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [
        " ".join(generate_words(rng, length)) for length in (80, 80, 80, 30, 40_000)
    ]
    texts = {
        1: f"{clean_texts[0]}\nAll rights reserved.",
        2: f"{clean_texts[1]}\nAll rights reserved!",
        3: "You stup1d idiot",  # Synthetic toxic example
        4: clean_texts[0],
        5: re.sub(r"((?:\S+ ){9}\S+) ", r"\1\n", clean_texts[1]),
        6: f"{clean_texts[2]} {clean_texts[3]}",
        7: None,
        8: "",
        None: clean_texts[4],
    }
    documents = [
        (doc_id, text, None, "web" if doc_id else None, None)
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[*documents, documents[0]],
        benchmark=[(1, clean_texts[3])],
    )
    mixed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(get_latest_snapshot(spark, f"{tmp_path}/out/{name}"))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        stage_df.dtypes == read_corpus_table(spark, data_dir, "documents").dtypes
        for stage_df in stage_dfs[:-1]
    )
    assert [
        sorted(row.doc_id or 0 for row in stage_df.collect())
        for stage_df in stage_dfs[:-1]
    ] == [
        [0, 1, 1, 2, 4, 5, 6, 7, 8],
        [0, 1, 1, 2, 5, 6, 7, 8],
        [0, 1, 2, 6, 7, 8],
        [0, 1, 2, 7, 8],
    ]
    assert stage_dfs[1].filter("doc_id = 2").select("text", "n_chars").first() == (
        clean_texts[1],
        len(clean_texts[1]),
    )
    assert {row.doc_id for row in mixed_df.select("doc_id").distinct().collect()} == {
        None,
        1,
        2,
    }
    assert (
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).inputFiles()
        == mixed_df.inputFiles()
    )


def test_pipeline_drops_dedup_fragments_partial_leaks_and_learned_toxic_terms(
    spark, tmp_path
):
    rng = random.Random(1)

    def generate_lines(n: int) -> list[str]:
        return [" ".join(generate_words(rng, 10)) for _ in range(n)]

    benchmark_item = generate_lines(4)
    article = generate_lines(12)
    overlapping_docs = [
        [*generate_lines(3), benchmark_item[1]],
        [*generate_lines(3), *benchmark_item],
        article,
        [*article, "posted by guest"],
    ]
    # The toxic term is synthetic, so it can only be learned from the labels.
    toxicity_docs = [
        [*generate_lines(2), *["grrx"] * (i % 4 == 0), *generate_lines(2)]
        for i in range(60)
    ]
    documents = [
        (doc_id, "\n".join(lines), None, "web", None)
        for doc_id, lines in enumerate(overlapping_docs + toxicity_docs)
    ]
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(4, 56)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=documents,
        labels=labels,
        benchmark=[(1, "\n".join(benchmark_item))],
    )
    mixed_ids = {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()}
    assert mixed_ids == {0, 2} | {doc_id for doc_id in range(4, 64) if doc_id % 4}


def test_null_typed_column_is_read_with_declared_schema(spark, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1], "text": [None]}), tmp_path / "documents.parquet"
    )
    assert list(map(tuple, queries.token_counts(spark, str(tmp_path)).collect())) == [
        (1, 0, 0, False)
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
