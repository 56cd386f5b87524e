"""Tests for the output and rerun behavior of the dataset build and maintenance jobs."""

import json
from pathlib import Path

import pytest

from stackquarry.cli import main
from stackquarry.plans.catalog import integrity, maintenance
from stackquarry.plans.catalog.exploration import (
    solution_language_matrix,
    testing_adoption,
)
from stackquarry.plans.catalog.loading import load_catalog_csv
from stackquarry.plans.corpus import analysis, dataset
from stackquarry.plans.resources.dependencies import dependency_edges
from stackquarry.plans.resources.usage import normalize_resources
from stackquarry.registry import load_equivalent_sql
from stackquarry.sources.csv_files import read_cells
from stackquarry.sources.schemas import CATALOG_SCHEMAS, CATALOG_FILES
from stackquarry.sources.snapshots import get_latest_snapshot
from stackquarry.sources.tables import read_table
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.comparison import assert_same_rows, run_sql
from tests.tables import make_source_file, collect_sorted_tuples


@pytest.fixture
def written(spark, tmp_path):
    """Return a function that reads a table from the latest snapshot under ``tmp_path``."""
    return lambda name: spark.read.parquet(
        f"{get_latest_snapshot(spark, str(tmp_path))}/{name}"
    )


def test_interrupted_build_resumes_and_writes_loadable_catalog(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dataset, "package_files", raise_interrupted)
        dataset.build_dataset(spark, awkward_dir, str(tmp_path))
    for completed_stage in (
        "merge_listings",
        "program_metadata",
        "testing_files",
        "classify_licenses",
    ):
        monkeypatch.setattr(dataset, completed_stage, raise_interrupted)
    result_df = dataset.build_dataset(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        result_df.toArrow(),
        run_sql(load_equivalent_sql(dataset.build_dataset), awkward_dir),
    )

    snapshot_dirs = {
        name: get_latest_snapshot(spark, str(tmp_path / file))
        for name, file in CATALOG_FILES.items()
    }
    catalog = {
        name: load_catalog_csv(spark, snapshot_dir, name)
        for name, snapshot_dir in snapshot_dirs.items()
    }
    for name, table_df in catalog.items():
        stage_metadata = json.loads(
            Path(snapshot_dirs[name], "_stage.json").read_text()
        )
        assert collect_sorted_tuples(table_df.groupBy("n_unreadable").count()) == [
            (0, stage_metadata["rows"])
        ]
        assert stage_metadata["arguments"]["data_dir"].endswith(awkward_dir)
    assert collect_sorted_tuples(
        catalog["programs"].filter("repository = 1"), "id", "testing", "tests"
    ) == [
        ("1/api/Pulumi.yaml", ["awscdk_assert"], ["1/api/__tests__/b.ts"]),
        ("1/api/cdk.json", [], []),
        ("1/cdk.json", ["awscdk"], ["1/apix/a.test.ts"]),
    ]
    adoption_df = testing_adoption(spark, str(tmp_path))
    assert collect_sorted_tuples(adoption_df, "solution", "tested", "total") == [
        ("AWS CDK", 1, 4),
        ("CDKTF", 1, 1),
        ("Pulumi", 1, 1),
    ]


def test_resuming_build_with_different_input_raises(
    spark, awkward_dir, empty_dir, tmp_path
):
    dataset.build_dataset(spark, empty_dir, str(tmp_path))
    with pytest.raises(ValueError, match="another output folder"):
        dataset.build_dataset(spark, awkward_dir, str(tmp_path))


def test_search_respects_size_bounds(spark, make_tables, tmp_path):
    files = [
        make_source_file(f"{size}/main.{extension}", "x" * size)
        for size in (1, 2, 3, 4)
        for extension in ("tf", "hcl", "TF")
    ]
    main(
        [
            "search",
            make_tables(source_files=files),
            str(tmp_path),
            "found.csv",
            "main",
            "tf,hcl",
            "2",
            "3",
        ]
    )
    listing_df = read_cells(
        spark, f"{get_latest_snapshot(spark, str(tmp_path))}/found.csv"
    )
    assert collect_sorted_tuples(listing_df) == [
        ("main", "2", "2", "4", "2/main.hcl"),
        ("main", "3", "2", "6", "3/main.hcl"),
    ]


def test_program_metadata_is_parsed_only_from_valid_json(
    spark, make_tables, tmp_path, written
):
    # Synthetic project files; all but the first are intentionally malformed.
    contents = [
        '{"name": "first", "x": {"a": 1, "a": 2}, "name": "last"}\n',
        '{"name": "a"} junk',
        '{"name": "a"}}',
        '{"name": "a"',
        '{"name": "a",}',
        "{'name': 'a'}",
        '[{"name": "a"}]',
        " \n",
        None,
    ]
    files = [
        make_source_file(f"{repository_id}/cdk.json", content)
        for repository_id, content in enumerate(contents)
    ]
    programs_df = analysis.analyze_programs(
        spark, make_tables(source_files=files), str(tmp_path)
    )
    assert [name for _, name in collect_sorted_tuples(programs_df, "id", "name")] == [
        "last"
    ] + [None] * 8
    problems = [
        problem
        for _, problem in collect_sorted_tuples(
            written("unreadable_project_files"), "id", "problem"
        )
    ]
    assert problems == ["invalid"] * 6 + ["empty", "not_text"]


def test_packaging_is_idempotent_and_preserves_files(
    spark, awkward_dir, tmp_path, written
):
    for _ in range(2):
        analysis.package_redistributable(spark, awkward_dir, str(tmp_path))
    expected = [
        tuple(file.values())
        for file in EDGE_CASE_TABLES["source_files"]
        if file["repository"] in (1, 2)
        and not {"node_modules", ".git"} & set(file["path"].split("/")[:-1])
    ]
    assert collect_sorted_tuples(written("package")) == sorted(expected, key=repr)


def test_repository_upsert_is_idempotent(spark, awkward_dir, tmp_path, written):
    maintenance.upsert_repositories(spark, awkward_dir, str(tmp_path))
    first_run_df = written("repositories")
    assert first_run_df.columns == list(CATALOG_SCHEMAS["repositories"])
    assert collect_sorted_tuples(
        first_run_df.filter("id = 1"), "url", "forks", "fork", "licenses"
    ) == [(None, None, False, r"['it\'s']")]
    assert written("rows_without_id").count() == 2
    rerun_df = maintenance.upsert_repositories(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_tuples(rerun_df.select("outcome").distinct()) == [("kept",)]
    assert collect_sorted_tuples(written("repositories")) == collect_sorted_tuples(
        first_run_df
    )


def test_program_catalog_sync_is_idempotent(spark, awkward_dir, tmp_path, written):
    statuses = dict(
        collect_sorted_tuples(
            maintenance.sync_program_catalog(spark, awkward_dir, str(tmp_path)),
            "id",
            "status",
        )
    )
    first_run_df = written("programs")
    input_rows = collect_sorted_tuples(read_table(spark, awkward_dir, "programs"))
    added_ids = sorted(id_ for id_, status in statuses.items() if status == "added")
    assert [
        row for row in collect_sorted_tuples(first_run_df) if row[0] not in added_ids
    ] == [row for row in input_rows if statuses.get(row[0]) != "removed"]
    assert (
        sorted(row.id for row in first_run_df.collect() if row.id in added_ids)
        == added_ids
    )
    assert collect_sorted_tuples(
        first_run_df.filter("id = '4/Pulumi.yml'"), "solution", "language", "testing"
    ) == [("Pulumi", "go", None)]
    rerun_df = maintenance.sync_program_catalog(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_tuples(rerun_df.select("status").distinct()) == [
        ("kept",),
        ("unchecked",),
    ]
    assert collect_sorted_tuples(written("programs")) == collect_sorted_tuples(
        first_run_df
    )


def test_rollup_writes_program_list_for_every_repository(
    spark, awkward_dir, tmp_path, written
):
    integrity.roll_up_repository_programs(spark, awkward_dir, str(tmp_path))
    programs_by_repository = dict(
        collect_sorted_tuples(written("repository_programs"), "repository", "rebuilt")
    )
    assert set(programs_by_repository) == {
        row.get("id") for row in EDGE_CASE_TABLES["repositories"]
    } - {None}
    assert programs_by_repository[20] == []


def test_pivoted_matrix_has_column_per_distinct_language_value(
    spark, awkward_dir, tmp_path, written
):
    solution_language_matrix(spark, awkward_dir, str(tmp_path))
    matrix_df = written("matrix")
    assert matrix_df.columns == [
        "solution",
        "Python",
        "a.b`c",
        "go",
        "python (2)",
        "python ",
        "solution (2)",
        "typescript",
        "yaml",
    ]
    assert [row[0] for row in matrix_df.collect()] == [
        "AWS CDK",
        "CDKTF",
        "Pulumi",
        "aws cdk",
        "ｚ",
        "🚀",
    ]


def test_unknown_references_and_unmapped_types_are_written_to_separate_tables(
    spark, awkward_dir, tmp_path, written
):
    dependency_edges(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_tuples(written("unknown_references")) == [
        ("1/cdk.json", "a", "B"),
        ("1/cdk.json", "a", "gone"),
        ("2/cdk.json", "a", "c"),
    ]
    assert written("nodes").count() == len(EDGE_CASE_TABLES["program_resources"]) - 1
    normalize_resources(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_tuples(written("unmapped_types")) == [
        ("CDK:AWS:ROLE", 1),
        ("custom", 1),
    ]
