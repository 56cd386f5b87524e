"""Standalone queries that each run one exploration report on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stackquarry.operators import distributions, frequencies, profile, reshaping
from stackquarry.plans.catalog import reports
from stackquarry.registry import query
from stackquarry.runtime.workspace import keep_summary
from stackquarry.sources.schemas import CATALOG_SCHEMAS
from stackquarry.sources.sinks import publish_tables
from stackquarry.sources.tables import read_catalog


@query
def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the three catalog tables."""
    tables = {name: read_catalog(spark, data_dir, name) for name in CATALOG_SCHEMAS}
    return reports.with_shape_labels(reports.per_table(tables, profile.table_shape))


@query
def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values per column in the programs and repositories tables."""
    tables = {
        name: read_catalog(spark, data_dir, name)
        for name in ("programs", "repositories")
    }
    return reports.per_table(tables, profile.null_counts)


@query
def preview_programs(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the first ``n`` programs by id as a deterministic sample."""
    return profile.preview(read_catalog(spark, data_dir, "programs"), n)


@query
def solution_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank solutions by program count. Shares are relative to all programs, including those with no solution."""
    return reports.solution_distribution(read_catalog(spark, data_dir, "programs"))


@query
def language_by_solution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank languages by program count, with one count column per solution."""
    return reports.language_by_solution(read_catalog(spark, data_dir, "programs"))


@query
def language_stacked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stacked bar chart data with one bar per language and one segment per solution."""
    counts = frequencies.count_by_columns(
        read_catalog(spark, data_dir, "programs"), "solution", "language"
    )
    return reports.language_stacked_series(keep_summary(counts))


@query
def testing_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of programs with tests for each solution."""
    return reports.testing_adoption(read_catalog(spark, data_dir, "programs"))


@query
def fork_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of fork counts, capped at the 99th percentile."""
    fork_counts = frequencies.count_by_columns(
        read_catalog(spark, data_dir, "repositories"), "forks"
    )
    return reports.fork_histogram(keep_summary(fork_counts))


@query
def fork_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for fork counts, including the number of repositories with no forks."""
    return reports.fork_summary(read_catalog(spark, data_dir, "repositories"))


@query
def repositories_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repositories created per UTC quarter, excluding unparseable timestamps."""
    return reports.repositories_per_quarter(
        read_catalog(spark, data_dir, "repositories")
    )


@query
def programs_per_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for programs per repository, excluding repositories with no programs."""
    return reports.programs_per_repository(_repository_sizes(spark, data_dir))


@query
def programs_per_repository_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram of programs per repository, capped at 20 programs."""
    return reports.programs_per_repository_histogram(
        keep_summary(_repository_sizes(spark, data_dir))
    )


def _repository_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.group_size_counts(
        read_catalog(spark, data_dir, "programs"), "repository"
    )


@query
def solution_language_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate programs by solution and language. Writes the pivoted table and returns one row per cell."""
    counts = keep_summary(
        frequencies.group_sizes(
            read_catalog(spark, data_dir, "programs"), "solution", "language"
        )
    )
    publish_tables(
        {"matrix": reshaping.pivot_counts(counts, "solution", "language")}, output_dir
    )
    return reshaping.fill_missing_cells(counts, "solution", "language")


@query
def solution_language_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the possible solution-language combinations occur in the catalog."""
    return reports.solution_language_density(read_catalog(spark, data_dir, "programs"))
