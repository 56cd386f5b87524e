"""Tests that streaming jobs match batch results regardless of input order, batch boundaries or failures."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from stackquarry.registry import load_equivalent_sql
from stackquarry.runtime.session import CLUSTER_DEFAULTS
from stackquarry.streaming import downloads, keyed_table, resources, search
from stackquarry.streaming.keyed_table import KeyedTable, get_batch_snapshot
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.comparison import assert_same_rows, run_sql
from tests.tables import append_rows, read_parquet_rows, collect_sorted_tuples


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (search.stream_discovered_repositories, "search_hits"),
        (search.stream_search_progress, "search_hits"),
        (downloads.stream_testing_adoption, "programs"),
        (downloads.stream_source_inventory, "source_files"),
        (resources.stream_resource_state, "resource_changes"),
    ],
)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    spark, sample_dir, make_tables, tmp_path, monkeypatch, job, table
):
    rows = read_parquet_rows(f"{sample_dir}/{table}.parquet")
    random.Random(1).shuffle(rows)
    data_dir = make_tables(
        repositories=read_parquet_rows(f"{sample_dir}/repositories.parquet"),
        **{table: rows[0::3]},
    )
    job(spark, data_dir, str(tmp_path))

    original_apply = KeyedTable.apply

    def apply_then_crash(*args, **kwargs):
        original_apply(*args, **kwargs)
        raise RuntimeError("stopped before the batch was committed")

    append_rows(data_dir, table, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(KeyedTable, "apply", apply_then_crash)
        job(spark, data_dir, str(tmp_path))

    append_rows(data_dir, table, rows[2::3])
    assert_same_rows(
        job(spark, data_dir, str(tmp_path)).toArrow(),
        run_sql(load_equivalent_sql(job), data_dir),
    )


def test_running_stream_is_readable_and_ingests_new_files(spark, make_tables, tmp_path):
    program = {
        "id": "1/cdk.json",
        "solution": "AWS CDK",
        "language": "go",
        "testing": "[]",
    }
    data_dir = make_tables(programs=[program])
    table_dir = str(tmp_path / "table")

    def wait_for_counts(batch_id: int) -> list[tuple]:
        deadline = time.monotonic() + 120
        while (
            not get_batch_snapshot(spark, table_dir, batch_id)
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        return collect_sorted_tuples(
            KeyedTable.open(spark, table_dir).read(), "tested", "total"
        )

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            downloads.stream_testing_adoption,
            spark,
            data_dir,
            str(tmp_path),
            every="1 second",
        )
        try:
            assert wait_for_counts(0) == [(0, 1)]
            append_rows(data_dir, "programs", [program | {"testing": "['awscdk']"}])
            assert wait_for_counts(1) == [(1, 1)]
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 1


def test_stream_resumes_with_cluster_state_store_config(spark, make_tables, tmp_path):
    session = spark.newSession()
    for key, value in CLUSTER_DEFAULTS.items():
        if "stateStore" in key:
            session.conf.set(key, value)
    changes = EDGE_CASE_TABLES["resource_changes"]
    job = resources.stream_resource_state
    data_dir = make_tables(resource_changes=changes[:100])
    job(session, data_dir, str(tmp_path))
    append_rows(data_dir, "resource_changes", changes[100:])
    assert_same_rows(
        job(session, data_dir, str(tmp_path)).toArrow(),
        run_sql(load_equivalent_sql(job), data_dir),
    )


def test_invalid_changes_are_quarantined_exactly_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        resources.stream_resource_state(spark, awkward_dir, str(tmp_path))
    changes = EDGE_CASE_TABLES["resource_changes"]
    invalid_ids = [
        row["change_id"]
        for row in changes
        if row["committed_at"] is None or row["change_type"] == "Add"
    ]
    assert sorted(
        row["change_id"] for row in read_parquet_rows(Path(tmp_path, "invalid_changes"))
    ) == sorted(invalid_ids)


def test_keyed_table_matches_dict_across_compactions_and_replays(spark, tmp_path):
    def make_batch_df(changes: dict):
        return spark.createDataFrame(
            list(changes.items()), "key int, value string"
        ).coalesce(1)

    table = KeyedTable(
        spark, str(tmp_path), make_batch_df({}).schema, ["key"], batches_per_merge=2
    )
    assert table.read().isEmpty()
    expected = {}
    batches = [
        {1: "a", 2: "b", 5: "e"},
        {1: None, 3: "c"},
        {2: None, 4: None},
        {1: "again"},
        {3: None},
        {6: "f"},
    ]
    for batch_id, changes in enumerate(batches):
        table.apply(make_batch_df(changes), batch_id, deleted=col("value").isNull())
        table.apply(make_batch_df({9: "replayed"}), batch_id)
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert dict(collect_sorted_tuples(table.read())) == expected
    assert collect_sorted_tuples(
        table.read(before_batch=2, matching=make_batch_df({2: "", 1: ""}).select("key"))
    ) == [(2, "b")]
    assert 5 not in [
        row["key"]
        for row in read_parquet_rows(get_batch_snapshot(spark, str(tmp_path), 4))
    ]


def test_keyed_table_avoids_full_listing_and_detects_missing_batch(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark, str(tmp_path), spark.range(1).schema, ["id"], batches_per_merge=2
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            keyed_table,
            "list_names",
            lambda *_: pytest.fail("The whole table was listed."),
        )
        for batch_id in range(3):
            table.apply(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert table.read(before_batch=3).count() == 3
    with pytest.raises(FileNotFoundError, match="batch 3 is missing"):
        table.apply(spark.range(1), 4)


def test_readers_skip_uncommitted_batch(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), spark.range(1).schema, ["id"]).apply(
        spark.range(2), 0
    )
    (tmp_path / "batch-000000001" / "v000001-0a").mkdir(parents=True)
    assert KeyedTable.open(spark, str(tmp_path)).read().count() == 2
