"""Tests for CSV I/O, source file parsing, snapshots and the checkpoint directory."""

import hashlib
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, udf
from stackquarry.plans.catalog.loading import load_catalog_csv
from stackquarry.plans.corpus.analysis import analyze_programs
from stackquarry.runtime.filesystem import to_arrow_uri
from stackquarry.runtime.sizing import collect_bounded
from stackquarry.runtime.workspace import new_scratch_path, get_checkpoint_dir
from stackquarry.sources.csv_files import read_cells, read_csv, write_csv
from stackquarry.sources.sinks import write_report
from stackquarry.sources.snapshots import get_latest_snapshot, publish
from stackquarry.sources.stages import StagedRun
from stackquarry.sources.tables import read_table
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.tables import make_source_file, read_parquet_rows, collect_sorted_tuples

CELL_STRATEGY = st.none() | st.text(" ,\"\\\n\r\t\x00#'aé\ufeff")


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(CELL_STRATEGY, CELL_STRATEGY), min_size=100))
@example([(text, text) for text in EDGE_CASE_TEXTS])
def test_csv_round_trip_preserves_arbitrary_text(spark, rows):
    csv_dir = new_scratch_path(spark, "csv")
    write_csv(spark.createDataFrame(rows, "a string, b string"), csv_dir)
    assert collect_sorted_tuples(
        read_cells(spark, csv_dir, {"a": "string", "b": "string"})
    ) == sorted(rows, key=repr)


def test_preserves_embedded_newlines_in_crlf_file(spark, tmp_path):
    (tmp_path / "table.csv").write_bytes(b'a,b\r\n"x\r\ny\nz",1\r\n')
    assert collect_sorted_tuples(read_cells(spark, str(tmp_path / "table.csv"))) == [
        ("x\r\ny\nz", "1")
    ]


def test_detects_line_endings_per_file(spark, tmp_path):
    (tmp_path / "a [1]%.csv").write_bytes(b'a,b\r\n"x\r\ny",1\r\n')
    (tmp_path / "b.csv").write_bytes(b'a,b\n"x\r\ny",2\n')
    for path in (str(tmp_path), [f"{tmp_path}/a*", f"{tmp_path}/b.csv"]):
        assert collect_sorted_tuples(
            read_cells(spark, path, {"a": "string", "b": "string"})
        ) == [("x\r\ny", "1"), ("x\r\ny", "2")]


def test_ragged_rows_are_loaded_and_reported(spark, tmp_path):
    lines = [
        "file,language,techniques,keywords,program",
        "long,go,[],[],p,extra",
        "right,go,[],[],p",
        "short,go",
    ]
    (tmp_path / "table.csv").write_text("\n".join(lines))
    loaded_df = load_catalog_csv(
        spark, str(tmp_path / "table.csv"), "testing_files", str(tmp_path / "out")
    )
    assert collect_sorted_tuples(loaded_df, "file", "n_unreadable") == [
        ("long", 1),
        ("right", 0),
        ("short", 1),
    ]
    malformed_rows = read_parquet_rows(
        f"{get_latest_snapshot(spark, str(tmp_path / 'out'))}/unreadable_cells"
    )
    assert sorted(row["raw_text"].strip() for row in malformed_rows) == lines[1::2]


@pytest.mark.parametrize(
    ("address", "uri"),
    [
        ("s3a://bucket/a b%", "s3://bucket/a%20b%25"),
        ("hdfs://name:8020/a", "hdfs://name:8020/a"),
        ("wasbs://box@account.example/a", "abfss://box@account.example/a"),
        ("file:/a", "file:///a"),
    ],
)
def test_converts_hadoop_paths_to_arrow_uris(address, uri):
    assert to_arrow_uri(address) == uri


def test_project_file_must_be_single_json_object(spark, make_tables, tmp_path):
    # All but the last text are intentionally malformed.
    valid = '{"name":"a","app":"node x"}'
    texts = [
        valid + ',"context":{}',
        valid + "," + valid,
        valid + "]",
        valid + " x",
        valid[:-1],
        f"[{valid}]",
        valid,
    ]
    files = [make_source_file(f"{i}/cdk.json", text) for i, text in enumerate(texts)]
    programs_df = analyze_programs(
        spark, make_tables(source_files=files), str(tmp_path)
    )
    assert [name for _, name in collect_sorted_tuples(programs_df, "id", "name")] == [
        None
    ] * 6 + ["a"]
    assert (
        len(
            read_parquet_rows(
                f"{get_latest_snapshot(spark, str(tmp_path))}/unreadable_project_files"
            )
        )
        == 6
    )


def test_schema_inference_ignores_null_markers(spark, tmp_path):
    lines = [
        "whole,mixed,huge,flag,day,none,spaced",
        f"+1,1,{2**63},TRUE,2020-01-01,NA, 1",
        "None,.5e1,1,false,,,2",
    ]
    (tmp_path / "table.csv").write_bytes("\r\n".join(lines).encode())
    df = read_csv(spark, str(tmp_path / "table.csv"))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "boolean",
        "string",
        "double",
        "string",
    ]
    assert collect_sorted_tuples(df) == [
        (1, 1.0, 2.0**63, True, "2020-01-01", None, " 1"),
        (None, 5.0, 1.0, False, None, None, "2"),
    ]


def test_failed_publish_keeps_previous_snapshot_as_latest(spark, tmp_path):
    with publish(spark, str(tmp_path)) as first_snapshot:
        write_report(spark.range(1), first_snapshot)
    with pytest.raises(ValueError, match="Unknown format"), publish(
        spark, str(tmp_path)
    ) as failed_snapshot:
        write_report(spark.range(2), f"{failed_snapshot}/done")
        write_report(spark.range(2), f"{failed_snapshot}/failed", "xml")
    assert get_latest_snapshot(spark, str(tmp_path)) == first_snapshot
    with publish(spark, str(tmp_path)) as next_snapshot:
        write_report(spark.range(3), next_snapshot)
    assert get_latest_snapshot(spark, str(tmp_path)) == next_snapshot


def test_checkpoint_dir_comes_from_session_config(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_collect_bounded_enforces_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "rules")) == 3
    with pytest.raises(ValueError, match="at most 2 rules"):
        collect_bounded(spark.range(3), 2, "rules")


@pytest.mark.parametrize(
    ("file_format", "n_rows"), [("csv", 5), ("csv", 0), ("json", 5), ("parquet", 5)]
)
def test_stage_records_row_count_without_recomputation(
    spark, tmp_path, file_format, n_rows
):
    n_udf_calls = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_calls(value):
        n_udf_calls.add(1)
        return value

    grouped_df = (
        spark.range(9, numPartitions=2)
        .groupBy("id")
        .count()
        .filter(col("count") * col("id") < n_rows)
    )
    output_df = grouped_df.orderBy("id").select(count_calls("id").alias("id"))
    stage_dir = StagedRun(spark, str(tmp_path), {}).export(
        "numbers", lambda: output_df, file_format
    )
    assert (
        json.loads(Path(stage_dir, "_stage.json").read_text())["rows"]
        == n_udf_calls.value
        == n_rows
    )
