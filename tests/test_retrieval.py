"""Test pruned BM25 retrieval against exhaustive scoring, along with the jobs that use it."""

import hashlib
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, sort_array

from stackquarry.functions.text import words
from stackquarry.operators.retrieval import (
    BM25,
    retrieve_top_passages,
    build_index,
    search_index,
)
from stackquarry.plans.corpus.finetuning import build_finetuning_corpus
from stackquarry.plans.corpus.tracing import trace_findings_to_source
from stackquarry.plans.semantics.descriptions import describe_programs
from stackquarry.sources.snapshots import get_latest_snapshot
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.tables import (
    resource,
    make_source_file,
    read_parquet_rows,
    collect_sorted_tuples,
)

VOCABULARY = [f"w{i}" for i in range(40)]
LOOKUP_TABLES = {
    name: EDGE_CASE_TABLES[name] for name in ("resource_aliases", "scan_rules")
}


@pytest.fixture(scope="module")
def library(spark):
    rng = random.Random(0)

    def sample_terms(n: int) -> list[str]:
        return rng.choices(VOCABULARY, [1 / (rank + 1) for rank in range(40)], k=n)

    passage_rows = [
        (min(i % 9, 2), i, " ".join(sample_terms(rng.randrange(12))))
        for i in range(1_500)
    ]
    query_rows = [
        (i % 4, i, sample_terms(rng.randrange(6)) + ["absent"]) for i in range(120)
    ]
    passages_df = spark.createDataFrame(
        passage_rows, "scope int, number int, text string"
    )
    return (
        passage_rows,
        query_rows,
        passages_df,
        spark.createDataFrame(query_rows, "scope int, query int, terms array<string>"),
    )


@pytest.mark.parametrize("k", [1, 4])
def test_top_passages_match_exhaustive_scoring(library, k):
    passage_rows, query_rows, passages_df, queries_df = library
    docs = [text.split() for *_, text in passage_rows]
    doc_freqs = Counter(term for doc in docs for term in set(doc))
    avg_doc_length = sum(map(len, docs)) / len(docs)

    def bm25_score(terms: list[str], doc: list[str]) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / avg_doc_length)
        term_freqs = {term: doc.count(term) for term in terms}
        return sum(
            math.log(1_501 / (doc_freqs[term] + 0.5)) * tf * 2.2 / (tf + length_norm)
            for term, tf in term_freqs.items()
        )

    expected = []
    for scope, query, terms in query_rows:
        ranked = sorted(
            (-round(bm25_score(terms, docs[doc_id]), 9), doc_id)
            for doc_scope, doc_id, _ in passage_rows
            if doc_scope == scope
        )
        expected += [
            (query, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        ]
    result_df = retrieve_top_passages(queries_df, passages_df, "scope", ["number"], k)
    assert collect_sorted_tuples(
        result_df.select("query", "rank", "number", F.round("score", 9))
    ) == sorted(expected, key=repr)


def test_search_prunes_most_postings(library):
    *_, passages_df, queries_df = library
    distinct_queries_df = queries_df.select(
        "scope", sort_array(array_distinct("terms")).alias("terms")
    ).distinct()
    tokenized_df = passages_df.withColumns(
        {"_tokens": words("text"), "passage": col("number")}
    )
    postings_df = build_index(tokenized_df, distinct_queries_df, "scope", 1, BM25())
    n_matching = (
        distinct_queries_df.withColumn("term", explode("terms"))
        .join(postings_df, ["scope", "term"])
        .count()
    )
    assert (
        search_index(distinct_queries_df, postings_df, "scope", 1).count()
        < n_matching / 3
    )


def test_describe_programs_returns_expected_rows(spark, make_tables):
    readme = "# Bucket role\n\nHello there.\n#x\n  A BUCKET\r\nwith a role \n \n...\n\nA bucket with a role"
    descriptions = {
        "1/own": "It says enough",
        "1/short": "Two words",
        "1/bare": None,
        "2/alone": "NA",
    }
    data_dir = make_tables(
        programs=[
            {"id": id_, "repository": int(id_[0]), "description": text}
            for id_, text in descriptions.items()
        ]
        * 2,
        source_files=[
            make_source_file("1/README.md", readme),
            make_source_file("2/node_modules/README.md", "bucket role"),
        ],
        program_resources=[
            resource(id_, type_name, f"cdk:aws:{type_name}")
            for id_ in ("1/short", "2/alone")
            for type_name in ("role", "bucket", "key")
        ],
        **LOOKUP_TABLES,
    )
    score = 2 * math.log(2) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 5 / 3))
    request = "Set up bucket, key and role resources."
    assert collect_sorted_tuples(describe_programs(spark, data_dir)) == [
        ("1/bare", None, None, None, None, None),
        ("1/own", "own", "It says enough", None, None, None),
        (
            "1/short",
            "readme",
            "A BUCKET with a role",
            "1/README.md",
            pytest.approx(score),
            request,
        ),
        ("2/alone", None, None, None, None, request),
    ]


SAFE = 'new s3.Bucket(this, "logs", {public: false});'
UNSAFE = 'new s3.Bucket(this, "logs", {public: true});'


@pytest.fixture(scope="module")
def sources_dir(make_tables):
    directories = [
        "1/kept",
        "1/archived",
        "1/insecure",
        "1/undescribed",
        "1/empty",
        "2/unlicensed",
    ]
    programs = [
        {"id": f"{directory}/cdk.json", "directory": directory, "solution": "AWS CDK"}
        for directory in directories
    ]
    programs[0] |= {"description": "Keeps the logs", "testing": "['awscdk']"}
    code_by_path = {
        "1/kept/b.ts": SAFE,
        "1/kept/a.ts": SAFE * 2,
        "1/kept/c.ts": "// none",
        "1/undescribed/a.ts": SAFE,
    }
    code_by_path |= {
        "1/insecure/a.ts": SAFE,
        "1/insecure/b.ts": SAFE + UNSAFE,
        "2/unlicensed/a.ts": UNSAFE,
    }
    public_buckets = [
        ("1/kept", "other"),
        ("1/archived", "logs"),
        ("1/insecure", "logs"),
        ("1/empty", "logs"),
    ]
    return make_tables(
        programs=programs,
        repositories=[
            {"id": 1, "redistributable": True},
            {"id": 2, "redistributable": True},
            {"id": 2},
        ],
        source_files=[make_source_file(*file) for file in code_by_path.items()],
        archived_files=[
            make_source_file("1/archived/a.ts", SAFE),
            make_source_file("1/kept/old.ts", UNSAFE),
        ],
        program_resources=[
            resource(f"{directory}/cdk.json", name, "cdk:aws:bucket", public="true")
            for directory, name in public_buckets
        ],
        **LOOKUP_TABLES,
    )


def test_build_finetuning_corpus_writes_expected_outputs(spark, sources_dir, tmp_path):
    def sha256_hex(code: str) -> str:
        return hashlib.sha256(code.encode()).hexdigest()

    def read_output(name: str) -> list[tuple]:
        return sorted(
            tuple(row.values())
            for row in read_parquet_rows(
                get_latest_snapshot(spark, f"{tmp_path}/{name}")
            )
        )

    corpus_df = build_finetuning_corpus(spark, sources_dir, str(tmp_path))
    kept_code = f"{SAFE * 2}\n{SAFE}"
    assert collect_sorted_tuples(corpus_df) == [
        ("1/archived/cdk.json", "kept", 1, 1, sha256_hex(SAFE), 1, False),
        ("1/empty/cdk.json", "no_resources", 0, 0, None, 0, False),
        (
            "1/insecure/cdk.json",
            "insecure",
            2,
            3,
            sha256_hex(f"{SAFE}\n{SAFE}{UNSAFE}"),
            0,
            False,
        ),
        ("1/kept/cdk.json", "kept", 2, 3, sha256_hex(kept_code), 2, True),
        ("1/undescribed/cdk.json", "undescribed", 1, 1, sha256_hex(SAFE), 0, False),
        ("2/unlicensed/cdk.json", "unlicensed", 1, 1, sha256_hex(UNSAFE), 0, False),
    ]
    assert read_output("pairs") == [
        ("1/archived/cdk.json", "Set up bucket resources.", "synthetic", SAFE, False),
        ("1/kept/cdk.json", "Keeps the logs", "own", kept_code, True),
        ("1/kept/cdk.json", "Set up bucket resources.", "synthetic", kept_code, True),
    ]
    assert read_output("rejected") == collect_sorted_tuples(
        corpus_df.filter("status != 'kept'"), "program", "status"
    )
    assert ("AWS CDK", None, "kept", 2, 3) in read_output("report")
    assert (
        build_finetuning_corpus(spark, sources_dir, str(tmp_path)).inputFiles()
        == corpus_df.inputFiles()
    )


def test_trace_findings_to_source_returns_expected_rows(spark, sources_dir, tmp_path):
    traced_df = trace_findings_to_source(spark, sources_dir, str(tmp_path))
    assert collect_sorted_tuples(
        traced_df.select("finding", "solution").distinct()
    ) == [("public", "AWS CDK")]
    assert collect_sorted_tuples(traced_df.drop("finding", "solution")) == [
        ("1/archived/cdk.json", "logs", "unwritten", True, "1/archived/a.ts", 1),
        ("1/empty/cdk.json", "logs", "no_source", True, None, None),
        ("1/insecure/cdk.json", "logs", "written", True, "1/insecure/b.ts", 2),
        ("1/kept/cdk.json", "logs", "written", False, "1/kept/old.ts", 1),
        ("1/kept/cdk.json", "other", "undeclared", True, None, None),
        ("2/unlicensed/cdk.json", "logs", "written", False, "2/unlicensed/a.ts", 1),
    ]
    counts = read_parquet_rows(f"{get_latest_snapshot(spark, str(tmp_path))}/counts")
    assert {row["origin"]: row["n_findings"] for row in counts}["written"] == 3
