"""Test the physical plan properties that determine whether a job scales on a large cluster."""

import re
from collections.abc import Callable
from types import ModuleType
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stackquarry.operators import significance
from stackquarry.operators.graphs import subgraphs
from stackquarry.operators.joins import skew_join
from stackquarry.operators.ranking import top_per_group
from stackquarry.operators.reshaping import crosstab_density
from stackquarry.plans.catalog import exploration
from stackquarry.plans.corpus.analysis import assign_files_to_programs
from stackquarry.plans.corpus.source_code import approx_size_quantiles
from stackquarry.runtime.sizing import broadcast_if_small
from stackquarry.runtime.workspace import checkpoint, keep_summary, store


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffles_of(plan_of, monkeypatch):
    """Run a job and return the columns of each shuffle in its result and in the DataFrames a module materializes."""

    def run(module: ModuleType, job: Callable[[], DataFrame]) -> list[set[str]]:
        spies = {func.__name__: Mock(wraps=func) for func in (checkpoint, store)}
        shuffles = []
        for name, spy in spies.items():
            monkeypatch.setattr(module, name, spy, raising=False)
        for df in job(), *(
            call.args[0] for spy in spies.values() for call in spy.call_args_list
        ):
            df.collect()
            plan = plan_of(df)
            final_plan = plan.partition("== Initial Plan ==")[0]
            exchanges = re.findall(r"(\(\d+\)) Exchange\nInput.*?: (.*)", plan)
            shuffles += [
                set(re.findall(r"(\w+)#", columns))
                for node_id, columns in exchanges
                if node_id in final_plan
            ]
        return shuffles

    return run


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = session.range(90_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "xxhash64(id) AS x"
    )
    totals_df = df.groupBy("key").agg(count("*").alias("n"))
    joined_dfs = df.join(totals_df, "key"), skew_join(df, totals_df, "key")
    plain_join_df, skew_join_df = (
        joined_df.groupBy("key").agg(F.max("x"), F.sum("n")) for joined_df in joined_dfs
    )
    assert sorted(skew_join_df.collect()) == sorted(plain_join_df.collect())
    assert "skew=true" in plan_of(skew_join_df)
    assert "skew=true" not in plan_of(plain_join_df)


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (11, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, plan_of, n_rows, is_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = skew_join(
        session.range(100), broadcast_if_small(session.range(n_rows), max_rows=10), "id"
    )
    assert ("BroadcastHashJoin" in plan_of(joined_df), joined_df.count()) == (
        is_broadcast,
        n_rows,
    )


def test_pattern_matches_of_small_clusters_are_not_shuffled(spark, shuffles_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    items_expr = "array('a' || id % 2, 'b' || id % 3, 'c' || id % 5) AS items"
    baskets_df = session.range(300).selectExpr(
        "id div 4 AS repository", "id % 7 = 0 AS tested", items_expr
    )
    comparison = significance.Comparison.of(baskets_df, "tested", "repository")
    shuffles = shuffles_of(
        significance, lambda: significance.clustered_differences(comparison)
    )
    pattern_shuffles = [columns for columns in shuffles if "pattern" in columns]
    assert pattern_shuffles
    assert not any(
        columns & {"cluster", "size_with", "items"} for columns in pattern_shuffles
    )


def test_edges_of_small_programs_are_shuffled_only_as_whole_graphs(spark, shuffles_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    groups_df = session.range(20).selectExpr("'p' || id AS program", "'cdk' AS group")
    edges_expr = "stack(1, 'worker', 'access', 'function', 'role') AS (source, target, source_type, target_type)"
    shuffles = shuffles_of(
        subgraphs,
        lambda: subgraphs.mine_subgraphs(
            groups_df.selectExpr("program", edges_expr), groups_df
        ),
    )
    assert not any(columns & {"source", "source_type"} for columns in shuffles)
    assert [columns for columns in shuffles if "ends" in columns] == [
        {"group", "types", "ends", "count"}
    ]


def test_top_per_group_applies_limit_before_shuffle(spark, plan_of):
    top_df = top_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 3
    )
    assert "row_number(), 3, Partial" in plan_of(top_df)


def test_crosstab_density_of_summary_requires_no_shuffle(spark, plan_of):
    pairs_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 2), ("b", 3), ("c", None)],
        "tool string, version int",
    )
    density_df = crosstab_density(keep_summary(pairs_df), "tool", "version")
    assert density_df.collect() == [(3, 6, 50.0)]
    assert "Exchange" not in plan_of(density_df)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (exploration.testing_adoption, {"solution", "testing"}),
        (exploration.fork_summary, {"forks"}),
        (exploration.dataset_overview, set()),
        (approx_size_quantiles, {"path", "size"}),
        (assign_files_to_programs, {"path", "id", "directory"}),
    ],
)
def test_scans_prune_unused_columns(
    spark, sample_dir, plan_of, monkeypatch, job, columns
):
    # Checkpointing truncates the lineage, which would hide upstream scans from the plan.
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    plan = plan_of(job(spark, sample_dir))
    assert (
        set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))
        == columns
    )
    assert not re.search("Cartesian|NestedLoop|Python", plan)
