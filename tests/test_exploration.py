"""Test the catalog exploration reports on CSV input against hand-computed values and pandas."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from stackquarry.cli import main
from stackquarry.plans.catalog import exploration
from stackquarry.plans.catalog.loading import load_catalog_csv
from stackquarry.plans.catalog.report_run import explore_catalog, infer_catalog_types
from stackquarry.sources.schemas import CATALOG_FILES
from stackquarry.sources.snapshots import get_latest_snapshot
from tests.tables import read_parquet_rows, collect_sorted_tuples

# Synthetic catalog that deliberately includes one truncated list and one malformed timestamp.
CSV_FILES = {
    "repositories.csv": """\
ID,url,downloaded,name,description,licenses,redistributable,created,updated,pushed,fork,forks,archive,programs
1,u/a,True,a,"First line, with ""quotes""
second line",['MIT'],True,2020-01-15T10:00:00Z,2022-08-01,2022-07-01,False,0.0,False,"['1/api/cdk.json', '1/cdk.json']"
2,u/b,True,b,,[],False,2020-03-31T23:59:59Z,2022-08-01,2022-07-01,False,0.0,False,['2/cdk.json']
3,u/c,True,c,N/A,"['Apache-2.0', 'MIT']",True,2020-10-01T00:00:00Z,2022-08-01,2022-07-01,False,1.0,True,['3/Pul
4,u/d,True,d,demo,[],False,not-a-date,2022-08-01,2022-07-01,True,2.0,False,['4/cdktf.json']
5,u/e,True,e,popular,['MIT'],True,2021-01-01T00:00:00Z,2022-08-01,2022-07-01,False,100.0,False,['5/cdk.json']
6,u/f,False,f,,['MIT'],True,,,,False,,False,[]
""",
    "programs.csv": """\
ID,repository,directory,solution,language,name,description,runtime,testing,tests
1/cdk.json,1,1,AWS CDK,typescript,,,npx ts-node app.ts,"['awscdk', 'awscdk_assert']",['1/apix/a.test.ts']
1/api/cdk.json,1,1/api,AWS CDK,typescript,,,npx ts-node api.ts,['awscdk'],['1/api/__tests__/b.ts']
1/ops/Pulumi.yaml,1,1/ops,Pulumi,python,ops,Operations,python,[],[]
2/cdk.json,2,2,AWS CDK,python,,,python3 app.py,[],[]
3/Pulumi.yml,3,3,Pulumi,typescript,web,"Web, static",nodejs,['pulumi_unit'],['3/c.spec.ts']
3/net/Pulumi.yaml,3,3/net,Pulumi,go,net,null,go,,
4/cdktf.json,4,4,CDKTF,typescript,,,npx ts-node main.ts,[],[]
5/cdk.json,5,5,AWS CDK,,,,./run.sh,[],[]
""",
    "testing-files.csv": """\
file,language,techniques,keywords,program
1/apix/a.test.ts,typescript,"['awscdk', 'awscdk_assert']","['@aws-cdk', 'test(']",1/cdk.json
9/Orphan.cs,csharp,['pulumi_unit'],"['Pulumi', '[Fact]']",9/Pulumi.yaml
""",
}


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("csv")
    for name, text in CSV_FILES.items():
        (directory / name).write_text(text)
    return str(directory)


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("reports"))


@pytest.fixture(scope="module")
def report(spark, csv_dir, output_dir):
    """Write the reports and return a function that reads selected columns from a named report."""
    explore_catalog(spark, csv_dir, output_dir)
    snapshot_dir = get_latest_snapshot(spark, output_dir)
    return lambda name, *columns: [
        tuple(row[column] for column in columns)
        for row in read_parquet_rows(f"{snapshot_dir}/{name}")
    ]


def test_overview_missing_value_and_preview_reports(report):
    assert dict(report("dataset_overview", "table_name", "label")) == {
        "programs": "8 rows, 10 columns",
        "repositories": "6 rows, 14 columns",
        "testing_files": "2 rows, 5 columns",
    }
    missing_counts = report("missing_values", "table_name", "column_name", "n_missing")
    assert {
        column: n for table, column, n in missing_counts if n and table == "programs"
    } == {
        "language": 1,
        "name": 5,
        "description": 6,
        "testing": 1,
        "tests": 1,
    }
    assert report("preview_programs", "id") == [
        ("1/api/cdk.json",),
        ("1/cdk.json",),
        ("1/ops/Pulumi.yaml",),
    ]


def test_solution_and_language_reports(report):
    assert report("solution_distribution", "solution", "label") == [
        ("AWS CDK", "4\n(50.0%)"),
        ("Pulumi", "3\n(37.5%)"),
        ("CDKTF", "1\n(12.5%)"),
    ]
    assert report("testing_adoption", "tested", "total", "pct_tested") == [
        (2, 4, 50.0),
        (0, 1, 0.0),
        (1, 3, 33.3),
    ]
    assert report("language_by_solution", "language", "aws_cdk", "cdktf", "pulumi") == [
        ("typescript", 2, 1, 1),
        ("python", 1, 0, 1),
        ("go", 0, 0, 1),
    ]
    assert report("solution_language_matrix", "go", "python", "typescript") == [
        (0, 1, 2),
        (0, 0, 1),
        (1, 1, 1),
    ]
    assert report("solution_language_density", "label") == [("6/9 (67%)",)]


def test_distribution_reports(report):
    assert report(
        "fork_summary", "median_forks", "mean_forks", "p99_forks", "pct_zero"
    ) == [pytest.approx((1, 20.6, 96.08, 100 / 3))]
    assert {index: n for index, n in report("fork_histogram", "bin", "n") if n} == {
        0: 3,
        1: 1,
        49: 1,
    }
    bin_counts = report("programs_per_repository_histogram", "bin", "n")
    assert {index: n for index, n in bin_counts if n} == {0: 3, 10: 1, 19: 1}
    assert report("repositories_per_quarter", "period", "n") == [
        ("2020Q1", 2),
        ("2020Q4", 1),
        ("2021Q1", 1),
    ]


def test_headline_figures(report):
    assert dict(report("headline_figures", "metric", "value")) == {
        "programs_rows": 8,
        "repositories_rows": 6,
        "testing_files_rows": 2,
        "programs_missing_cells": 14,
        "repositories_missing_cells": 7,
        "tested_programs": 3,
        "forks_median": 1,
        "forks_mean": 20.6,
        "zero_fork_repositories": 2,
        "programs_per_repository_median": 1,
        "programs_per_repository_mean": 1.6,
        "programs_per_repository_max": 3,
        "single_program_repositories": 3,
        "nonzero_cells": 6,
        "total_cells": 9,
    }


@pytest.mark.usefixtures("report")
def test_rerun_replaces_reports(spark, csv_dir, output_dir):
    main(
        [
            "explore_catalog",
            csv_dir,
            "--output-dir",
            output_dir,
            "--file-format",
            "json",
        ]
    )
    (part_file,) = Path(
        get_latest_snapshot(spark, output_dir), "solution_language_density"
    ).glob("part-*")
    assert json.loads(part_file.read_text())["label"] == "6/9 (67%)"


def test_infers_column_types_from_values(spark, csv_dir):
    types = {
        (row.table_name, row.column_name): row[3:]
        for row in infer_catalog_types(spark, csv_dir).collect()
    }
    assert len(types) == 24
    assert types["repositories", "ID"] == ("bigint", False)
    assert types["repositories", "forks"] == ("double", True)
    assert types["repositories", "fork"] == ("boolean", False)
    assert types["repositories", "updated"] == ("string", True)


def test_load_parses_cells_and_quarantines_malformed_values(spark, csv_dir, tmp_path):
    loaded_df = load_catalog_csv(
        spark, f"{csv_dir}/repositories.csv", "repositories", str(tmp_path)
    )
    assert collect_sorted_tuples(
        loaded_df.where("id IN (1, 3, 6)"),
        "description",
        "licenses",
        "forks",
        "programs",
        "n_unreadable",
    ) == [
        (
            'First line, with "quotes"\nsecond line',
            ["MIT"],
            0,
            ["1/api/cdk.json", "1/cdk.json"],
            0,
        ),
        (None, ["Apache-2.0", "MIT"], 1, None, 1),
        (None, ["MIT"], None, [], 0),
    ]
    assert read_parquet_rows(
        f"{get_latest_snapshot(spark, str(tmp_path))}/unreadable_cells"
    ) == [
        {"id": 3, "column_name": "programs", "raw_text": "['3/Pul"},
        {"id": 4, "column_name": "created", "raw_text": "not-a-date"},
    ]


def test_load_flags_programs_with_tests(spark, csv_dir):
    loaded_df = load_catalog_csv(spark, f"{csv_dir}/programs.csv", "programs")
    assert collect_sorted_tuples(loaded_df.groupBy("has_tests").count()) == [
        (False, 5),
        (True, 3),
    ]


def test_load_fails_on_header_mismatch_without_publishing_snapshot(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text(
        "language,file,techniques,keywords,program\ngo,a.go,[],[],p\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        load_catalog_csv(
            spark, str(tmp_path / "swapped.csv"), "testing_files", str(tmp_path / "out")
        )
    assert get_latest_snapshot(spark, str(tmp_path / "out")) is None


def test_reports_match_pandas_on_csv_written_by_pandas(spark, sample_dir, tmp_path):
    pandas_dfs = {}
    for name in ("programs", "repositories"):
        pd.read_parquet(f"{sample_dir}/{name}.parquet").to_csv(
            tmp_path / CATALOG_FILES[name], index=False
        )
        pandas_dfs[name] = pd.read_csv(tmp_path / CATALOG_FILES[name])
    missing_df = exploration.missing_values(spark, str(tmp_path))
    assert {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            missing_df, "table_name", "column_name", "n_missing"
        )
    } == {
        (name, column): len(pdf) - pdf[column].count()
        for name, pdf in pandas_dfs.items()
        for column in pdf
    }
    forks = pandas_dfs["repositories"].forks.dropna().to_numpy()
    counts, edges = np.histogram(np.minimum(forks, np.percentile(forks, 99)), 50)
    bins = exploration.fork_histogram(spark, str(tmp_path)).collect()
    assert [row.n for row in bins] == counts.tolist()
    assert [row.lo for row in bins] == pytest.approx(edges[:-1])


def test_cli_passes_options_and_saves_results(spark, csv_dir, tmp_path):
    main(["preview_programs", csv_dir, "--n", "5", "--save", str(tmp_path / "sample")])
    assert [row["position"] for row in read_parquet_rows(tmp_path / "sample")] == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_crosstabs_are_complete_when_languages_exceed_pivot_limit(
    spark, make_tables, tmp_path
):
    programs = [
        {"solution": "a" if i else "b", "language": str(i)} for i in range(10_001)
    ]
    data_dir = make_tables(programs=programs)
    matrix_df = exploration.solution_language_matrix(spark, data_dir, str(tmp_path))
    for crosstab_df in (
        matrix_df,
        exploration.language_stacked_series(spark, data_dir),
    ):
        assert dict(crosstab_df.groupBy("n").count().collect()) == {
            0: 10_001,
            1: 10_001,
        }
    wide_rows = read_parquet_rows(f"{get_latest_snapshot(spark, str(tmp_path))}/matrix")
    assert [(row["solution"], len(row["cells"])) for row in wide_rows] == [
        ("a", 10_001),
        ("b", 10_001),
    ]
