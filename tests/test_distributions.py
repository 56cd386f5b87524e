"""Test quantiles and histograms against NumPy, and sketches against exact counts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from stackquarry.operators.distributions import (
    clip_at_quantile,
    exact_quantiles,
    histogram,
)
from stackquarry.operators.terms import heavy_hitters
from stackquarry.plans.corpus.source_code import (
    approx_size_quantiles,
    approx_top_code_tokens,
    read_code_files,
)
from stackquarry.plans.resources.usage import approx_type_reach
from tests.comparison import run_sql
from tests.tables import read_parquet_rows


@pytest.mark.parametrize("by", [(), ("group",)])
def test_quantiles_are_exact_when_values_exceed_task_limit(spark, by):
    rng = np.random.default_rng(3)
    groups = [
        rng.normal(size=4_000),
        rng.zipf(1.5, 3_001).astype(float),
        rng.random(51),
        np.array([1.0, 4.0]),
    ]
    data = {
        "group": np.repeat(range(4), [len(group) for group in groups]),
        "value": np.concatenate(groups),
    }
    df = (
        spark.createDataFrame(pa.table(data))
        .union(spark.sql("SELECT 0, NULL"))
        .repartition(5)
    )
    quantiles = {"least": 0.0, "median": 0.5, "tail": 0.99, "most": 1.0}
    actual = sorted(
        exact_quantiles(df, "value", quantiles, by, values_per_task=100).collect()
    )
    for row, values in zip(actual, groups if by else [data["value"]], strict=True):
        assert [row[name] for name in quantiles] == pytest.approx(
            np.quantile(values, list(quantiles.values())), rel=1e-12
        )


@pytest.mark.parametrize("values_per_task", [2, 100])
def test_all_null_group_has_null_quantile(spark, values_per_task):
    df = spark.range(12).selectExpr(
        "id < 3 AS is_empty", "if(id < 3, NULL, id) AS value"
    )
    medians_df = exact_quantiles(
        df, "value", {"median": 0.5}, ["is_empty"], values_per_task=values_per_task
    )
    assert dict(medians_df.collect()) == {True: None, False: 7.0}


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.integers(-1_000, 1_000), min_size=30), st.integers(1, 60))
@example([], 4)
@example([3, 3], 5)
@example(list(range(15)), 50)
def test_histogram_matches_numpy(spark, values, bins):
    actual = histogram(
        spark.createDataFrame([(value,) for value in [*values, None]], "x long"),
        "x",
        bins,
    ).collect()
    counts, edges = np.histogram(values, bins)
    assert [row[1:] for row in actual] == list(
        zip(edges[:-1], edges[1:], counts, strict=True)
    )


def test_capped_histogram_matches_histogram_of_clipped_values(spark):
    df = spark.createDataFrame([(value,) for value in (0, 1, 2, 100, None)], "x long")
    clipped_df = clip_at_quantile(df, "x", 0.5)
    assert [row.x for row in clipped_df.collect()] == [0, 1, 1.5, 1.5, None]
    assert (
        histogram(df, "x", 3, cap_quantile=0.5).collect()
        == histogram(clipped_df, "x", 3).collect()
    )


def test_approx_size_quantiles_are_within_rank_error(spark, sample_dir):
    sizes_by_extension = defaultdict(list)
    for file in read_parquet_rows(f"{sample_dir}/source_files.parquet"):
        _, dot, extension = file["path"].rpartition("/")[2].rpartition(".")
        sizes_by_extension[extension.lower() if dot else ""].append(file["size"])
    actual = approx_size_quantiles(spark, sample_dir).collect()
    assert {row.extension: row.n_files for row in actual} == {
        extension: len(sizes) for extension, sizes in sizes_by_extension.items()
    }
    for row in actual:
        sizes = np.array(sizes_by_extension[row.extension])
        for q, size in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert size in sizes
            assert (sizes < size).mean() <= q + 0.002 and (
                sizes <= size
            ).mean() >= q - 0.002


def test_approx_type_reach_is_close_to_exact_counts(spark, sample_dir):
    exact_counts = run_sql(
        """SELECT coalesce(provider, 'ALL'), coalesce(shared_type, 'ALL'),
                  count(DISTINCT program), count(DISTINCT repository)
           FROM program_resources JOIN resource_aliases USING (resource_type) GROUP BY CUBE (provider, shared_type)""",
        sample_dir,
    )
    expected_rows = [tuple(row.values()) for row in exact_counts.to_pylist()]
    actual = {
        row[:2]: row[2:] for row in approx_type_reach(spark, sample_dir).collect()
    }
    assert actual == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in expected_rows
    }


def assert_heavy_hitters(actual, exact_counts, min_share, max_error):
    total = exact_counts.total()
    assert {row.total_tokens for row in actual} == {total}
    assert {row.token for row in actual} >= {
        token for token, n in exact_counts.items() if n >= min_share * total
    }
    for row in actual:
        assert exact_counts[row.token] >= (min_share - max_error) * total
        assert 0 <= exact_counts[row.token] - row.approx_count <= max_error * total


def test_heavy_hitters_are_within_error_bounds_on_long_tailed_data(spark):
    tokens = np.random.default_rng(1).zipf(1.2, (600, 100)).astype(str).tolist()
    df = spark.createDataFrame(
        [("k", text) for text in [*map("é(".join, tokens), "", None]],
        "key string, code string",
    )
    actual = heavy_hitters(df.repartition(3), "key", "code", 0.02, 0.01).collect()
    exact_counts = Counter(token for row in tokens for token in row)
    assert_heavy_hitters(actual, exact_counts, 0.02, 0.01)
    assert any(row.approx_count < exact_counts[row.token] for row in actual)


def test_approx_top_code_tokens_are_within_error_bounds(spark, sample_dir):
    counts_by_language = defaultdict(Counter)
    for file in read_code_files(spark, sample_dir).collect():
        counts_by_language[file.language].update(
            re.findall(r"[A-Za-z0-9_]+", file.content)
        )
    actual = approx_top_code_tokens(spark, sample_dir).collect()
    for language, token_counts in counts_by_language.items():
        assert_heavy_hitters(
            [row for row in actual if row.language == language],
            token_counts,
            0.002,
            0.001,
        )
