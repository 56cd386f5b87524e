"""End-to-end job that reads the three catalog CSV files and publishes all exploration reports."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, when

from stackquarry.operators import distributions, profile, reshaping
from stackquarry.operators.catalog import is_tested
from stackquarry.operators.frequencies import count_rows, count_by_columns
from stackquarry.operators.joins import union_all, union_with_label
from stackquarry.plans.catalog import reports
from stackquarry.runtime.workspace import keep_summary, run_concurrently, store
from stackquarry.sources.csv_files import (
    MALFORMED_ROW_COLUMN,
    build_decode_expressions,
    read_cells,
)
from stackquarry.sources.schemas import CATALOG_SCHEMAS
from stackquarry.sources.sinks import publish_tables
from stackquarry.sources.tables import resolve_catalog_csv_path

PROFILED_TABLES = ("programs", "repositories")


def infer_catalog_types(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Infer the column types of the programs and repositories files from all values, without a declared schema."""
    paths = [resolve_catalog_csv_path(spark, csv_dir, name) for name in PROFILED_TABLES]
    raw_tables = map(
        profile.null_missing,
        run_concurrently(spark, *(partial(read_cells, spark, path) for path in paths)),
    )
    return reports.per_table(
        dict(zip(PROFILED_TABLES, raw_tables, strict=True)), profile.infer_column_types
    )


def explore_catalog(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish every report for the CSV files in ``csv_dir`` and return the headline metrics.

    Each file is parsed once and staged in a columnar format. Four small aggregates are computed from the staged
    tables and feed all reports except the preview, the quarterly counts and ``ragged_rows``.
    """

    def stage_csv(name: str) -> DataFrame:
        path = resolve_catalog_csv_path(spark, csv_dir, name)
        return store(
            profile.null_missing(
                read_cells(spark, path, CATALOG_SCHEMAS[name], mark_ragged=True)
            )
        )

    staged = dict(
        zip(
            CATALOG_SCHEMAS,
            run_concurrently(
                spark, *(partial(stage_csv, name) for name in CATALOG_SCHEMAS)
            ),
            strict=True,
        )
    )
    raw_tables = {name: df.drop(MALFORMED_ROW_COLUMN) for name, df in staged.items()}
    programs, repositories = (
        raw_tables[name].withColumns(build_decode_expressions(CATALOG_SCHEMAS[name]))
        for name in PROFILED_TABLES
    )
    profiles = {
        name: profile.column_profile(raw_tables[name]) for name in PROFILED_TABLES
    }
    summaries = (
        union_with_label(
            "table_name",
            profiles
            | {"testing_files": profile.table_shape(raw_tables["testing_files"])},
        ),
        count_by_columns(
            programs, "solution", "language", when(is_tested(), "some").alias("testing")
        ),
        count_by_columns(repositories, "forks"),
        distributions.group_size_counts(programs, "repository"),
    )
    column_stats, program_counts, fork_counts, size_counts = run_concurrently(
        spark, *(partial(keep_summary, df) for df in summaries)
    )
    n_cols = coalesce(F.max("n_cols"), count("*").cast("int")).alias("n_cols")
    shapes = column_stats.groupBy("table_name", "n_rows").agg(n_cols)
    column_stats = column_stats.filter(isnull("n_cols")).drop("n_cols")
    builders = {
        "dataset_overview": partial(reports.with_shape_labels, shapes),
        "schema_report": partial(column_stats.drop, "n_missing", "n_rows"),
        "missing_values": partial(column_stats.drop, "data_type", "has_missing"),
        "ragged_rows": partial(
            reports.per_table,
            staged,
            lambda df: df.select(MALFORMED_ROW_COLUMN).toDF("raw_text").dropna(),
        ),
        "preview_programs": partial(profile.preview, programs),
        "solution_distribution": partial(reports.solution_distribution, program_counts),
        "language_by_solution": partial(reports.language_by_solution, program_counts),
        "language_stacked_series": partial(
            reports.language_stacked_series, program_counts
        ),
        "testing_adoption": partial(reports.testing_adoption, program_counts),
        "fork_histogram": partial(reports.fork_histogram, fork_counts),
        "fork_summary": partial(reports.fork_summary, fork_counts),
        "repositories_per_quarter": partial(
            reports.repositories_per_quarter, repositories
        ),
        "programs_per_repository": partial(
            reports.programs_per_repository, size_counts
        ),
        "programs_per_repository_histogram": partial(
            reports.programs_per_repository_histogram, size_counts
        ),
        "solution_language_matrix": partial(
            reshaping.crosstab, program_counts, "solution", "language"
        ),
        "solution_language_density": partial(
            reports.solution_language_density, program_counts
        ),
    }
    report_dfs = dict(
        zip(builders, run_concurrently(spark, *builders.values()), strict=True)
    )
    headline = headline_figures(report_dfs, program_counts)
    publish_tables(
        {"headline_figures": headline, **report_dfs}, output_dir, file_format
    )
    return headline


def headline_figures(
    report_dfs: Mapping[str, DataFrame], programs: DataFrame
) -> DataFrame:
    """Return the key metrics from the reports as ``metric`` and ``value`` rows."""

    def sum_per_table(
        report_name: str, value_col: str, tables: Iterable[str], suffix: str
    ) -> DataFrame:
        sums = {
            table: F.sum(when(col("table_name") == table, col(value_col)))
            for table in tables
        }
        return report_dfs[report_name].agg(
            *(total.alias(f"{table}_{suffix}") for table, total in sums.items())
        )

    summaries = [
        sum_per_table("dataset_overview", "n_rows", CATALOG_SCHEMAS, "rows"),
        sum_per_table("missing_values", "n_missing", PROFILED_TABLES, "missing_cells"),
        programs.agg(count_rows(programs, is_tested()).alias("tested_programs")),
        report_dfs["fork_summary"].select(
            col("median_forks").alias("forks_median"),
            col("mean_forks").alias("forks_mean"),
            col("n_zero").alias("zero_fork_repositories"),
        ),
        report_dfs["programs_per_repository"].select(
            *(
                col(f"{name}_programs").alias(f"programs_per_repository_{name}")
                for name in ("median", "mean", "max")
            ),
            col("n_single").alias("single_program_repositories"),
        ),
        report_dfs["solution_language_density"].select(
            col("nonzero").alias("nonzero_cells"), col("cells").alias("total_cells")
        ),
    ]
    return union_all(
        summary.select([col(name).cast("double") for name in summary.columns]).unpivot(
            [], None, "metric", "value"
        )
        for summary in summaries
    )
