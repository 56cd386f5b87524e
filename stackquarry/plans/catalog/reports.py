"""Build exploration reports from catalog tables (with missing values as nulls) or their pre-aggregated counts.

The data is reported as is: duplicate rows are all counted, and misspelt values are treated as distinct values.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, desc, format_string, lit, when

from stackquarry.functions.cells import parse_timestamp
from stackquarry.functions.numbers import clip_upper, format_count, format_percent
from stackquarry.operators import charts, distributions, frequencies, reshaping
from stackquarry.operators.catalog import is_tested
from stackquarry.operators.joins import union_with_label
from stackquarry.operators.ranking import sort_with_position
from stackquarry.sources.schemas import SOLUTIONS

FORK_BINS = 50
FORK_CAP_QUANTILE = 0.99
PROGRAM_HISTOGRAM_BINS = 20
PROGRAM_COUNT_CAP = 20


def per_table(
    tables: Mapping[str, DataFrame], report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``report`` to each table and union the results, labelled by ``table_name``."""
    return union_with_label(
        "table_name", {name: report(table) for name, table in tables.items()}
    )


def with_shape_labels(shapes: DataFrame) -> DataFrame:
    """Add a ``label`` column with each table's formatted row and column counts."""
    return shapes.withColumn(
        "label", format_string("%s rows, %d columns", format_count("n_rows"), "n_cols")
    )


def solution_distribution(programs: DataFrame) -> DataFrame:
    """Build bar chart data for the number of programs per solution."""
    label = concat(format_count("n"), lit("\n("), format_percent("pct"), lit(")"))
    return charts.bar_series(
        frequencies.value_shares(programs, "solution"),
        "solution",
        label,
        largest_first="n",
    )


def language_by_solution(programs: DataFrame) -> DataFrame:
    """Pivot program counts per language into one fixed column per known solution and ``other`` for the rest."""
    solution_cols = {
        solution: solution.lower().replace(" ", "_") for solution in SOLUTIONS
    }
    pivot_key = coalesce(
        *(
            when(col("solution") == solution, name)
            for solution, name in solution_cols.items()
        ),
        lit("other"),
    )
    counts = frequencies.group_sizes(programs, "language", "solution").withColumn(
        "solution", pivot_key
    )
    count_cols = [*solution_cols.values(), "other"]
    pivoted = reshaping.unstack(counts, "language", "solution", count_cols).withColumn(
        "total", reshaping.row_totals(count_cols)
    )
    return sort_with_position(pivoted, desc("total"), "language").select(
        "language", "position", *count_cols, "total"
    )


def language_stacked_series(programs: DataFrame) -> DataFrame:
    """Build bar chart data for programs per language, stacked by solution."""
    return charts.stacked_series(
        frequencies.group_sizes(programs, "language", "solution"),
        "language",
        "solution",
    )


def testing_adoption(programs: DataFrame) -> DataFrame:
    """Build bar chart data for the share of tested programs per solution."""
    rates = frequencies.flag_rate(programs, "solution", is_tested(), digits=1)
    renamed = rates.toDF("solution", "tested", "total", "pct_tested")
    return charts.bar_series(renamed, "solution", format_percent("pct_tested"))


def fork_histogram(repositories: DataFrame) -> DataFrame:
    """Build a histogram of fork counts, clipping the long tail into the last bin."""
    return distributions.histogram(repositories, "forks", FORK_BINS, FORK_CAP_QUANTILE)


def fork_summary(repositories: DataFrame) -> DataFrame:
    """Return one row of summary statistics for fork counts."""
    zero_fork_aggs = frequencies.match_share_aggregates("forks", 0, "zero", weight="n")
    summary = distributions.numeric_summary(repositories, "forks", zero_fork_aggs)
    stat_cols = (col(name).alias(f"{name}_forks") for name in ("median", "mean", "p99"))
    return summary.select("n_rows", *stat_cols, "n_zero", "pct_zero")


def repositories_per_quarter(repositories: DataFrame) -> DataFrame:
    """Build line chart data for the number of repositories created per quarter."""
    return frequencies.period_counts(repositories, parse_timestamp(col("created")))


def programs_per_repository(sizes: DataFrame) -> DataFrame:
    """Return one row of summary statistics for programs per repository, given repository counts by size."""
    summary = distributions.group_size_summary(sizes)
    return summary.toDF(
        "n_repositories",
        "median_programs",
        "mean_programs",
        "max_programs",
        "n_single",
        "pct_single",
    )


def programs_per_repository_histogram(sizes: DataFrame) -> DataFrame:
    """Build a histogram from repository counts by size, clipping sizes above the cap into the last bin."""
    return distributions.histogram(
        sizes.withColumn("n", clip_upper(col("n"), PROGRAM_COUNT_CAP)),
        "n",
        PROGRAM_HISTOGRAM_BINS,
    )


def solution_language_density(programs: DataFrame) -> DataFrame:
    """Compute the share of non-zero cells in the solution-by-language crosstab."""
    label = format_string(
        "%d/%d (%s)", "nonzero", "cells", format_percent("pct", digits=0)
    )
    density = reshaping.crosstab_density(programs, "solution", "language")
    return density.withColumn("label", when(col("cells") > 0, label))
