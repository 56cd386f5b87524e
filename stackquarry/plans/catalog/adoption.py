"""Adoption metrics for testing, licensing and IaC solutions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from stackquarry.functions.cells import decode_list, has_items, parse_timestamp
from stackquarry.functions.numbers import percent
from stackquarry.functions.periods import quarter_name, quarter_start
from stackquarry.operators.catalog import is_tested, redistributable_repositories
from stackquarry.operators.frequencies import condition_shares, item_frequencies
from stackquarry.operators.joins import flag_matches, skew_join, union_with_label
from stackquarry.operators.ranking import running_total
from stackquarry.registry import query
from stackquarry.runtime.workspace import checkpoint
from stackquarry.sources.tables import read_catalog

COUNTED_LIST_COLUMNS = (
    ("repositories", "licenses"),
    ("programs", "testing"),
    ("testing_files", "techniques"),
    ("testing_files", "keywords"),
)
# Maps each popularity band to its exclusive upper bound on the fork count.
FORK_BANDS = {"0": 1, "1-9": 10, "10-99": 100, "100+": float("inf")}


def _with_redistributable_flag(
    programs: DataFrame, repositories: DataFrame
) -> DataFrame:
    return flag_matches(
        programs,
        redistributable_repositories(repositories),
        "repository",
        "redistributable",
    )


@query
def list_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that list each license, technique and keyword, and their share of the parseable lists."""
    counts = {
        f"{table}.{column}": item_frequencies(
            read_catalog(spark, data_dir, table), decode_list(col(column))
        )
        for table, column in COUNTED_LIST_COLUMNS
    }
    return union_with_label("list_name", counts)


@query
def coverage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalog's coverage rates for licenses, redistributability, tests and descriptions."""
    repositories = read_catalog(spark, data_dir, "repositories")
    repository_rates = condition_shares(
        repositories,
        unlicensed_repositories=~has_items(col("licenses")),
        redistributable_repositories=col("redistributable"),
        undescribed_repositories=col("description").isNull(),
    )
    program_rates = condition_shares(
        _with_redistributable_flag(
            read_catalog(spark, data_dir, "programs"), repositories
        ),
        tested_programs=is_tested(),
        undescribed_programs=col("description").isNull(),
        redistributable_programs=col("redistributable"),
    )
    return repository_rates.unionByName(program_rates)


@query
def technique_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the tested programs of each solution and language by testing technique."""
    group_cols = ["solution", "language"]
    programs = read_catalog(spark, data_dir, "programs").dropna(
        subset=["id", *group_cols]
    )
    exploded = programs.select(
        *group_cols, "id", explode_outer(decode_list(col("testing"))).alias("technique")
    ).distinct()
    totals = (
        exploded.groupBy(*group_cols, "id")
        .agg(count("technique").alias("n_techniques"))
        .groupBy(*group_cols)
        .agg(
            count_if(col("n_techniques") > 0).alias("n_tested"),
            count("*").alias("total"),
        )
    )
    counts = (
        exploded.groupBy(*group_cols, "technique")
        .agg(count("technique").alias("n_programs"))
        .filter("n_programs > 0")
    )
    return counts.join(totals, group_cols).withColumn(
        "pct_of_tested", percent("n_programs", "n_tested")
    )


@query
def testing_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare testing rates across repository fork-count bands for each solution."""
    forks = read_catalog(spark, data_dir, "repositories").groupBy(
        col("id").alias("repository")
    )
    forks = forks.agg(F.max("forks").alias("forks"))
    band = coalesce(
        *(when(col("forks") < upper, name) for name, upper in FORK_BANDS.items()),
        lit("unknown"),
    )
    programs = read_catalog(spark, data_dir, "programs").dropna(
        subset=["id", "repository", "solution"]
    )
    units = posexplode(array("id", col("repository").cast("string"))).alias(
        "level", "unit"
    )
    tested_flags = (
        skew_join(programs, forks, "repository", "left")
        .select("solution", band.alias("fork_band"), "testing", units)
        .groupBy("solution", "fork_band", "level", "unit")
        .agg(bool_or(is_tested()).alias("tested"))
    )
    is_program = col("level") == 0
    counts = tested_flags.groupBy("solution", "fork_band").agg(
        count_if(is_program).alias("n_programs"),
        count_if(~is_program).alias("n_repositories"),
        count_if(is_program & col("tested")).alias("tested_programs"),
        count_if(~is_program & col("tested")).alias("tested_repositories"),
    )
    return counts.withColumn("pct_tested", percent("tested_programs", "n_programs"))


@query
def solution_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and cumulative repositories per solution and quarter, including empty quarters."""
    creation_quarters = read_catalog(spark, data_dir, "repositories").groupBy(
        col("id").alias("repository")
    )
    creation_quarters = creation_quarters.agg(
        quarter_start(F.min(parse_timestamp(col("created")))).alias("quarter")
    ).dropna()
    repository_solutions = (
        read_catalog(spark, data_dir, "programs")
        .select("repository", "solution")
        .dropna()
        .distinct()
    )
    counts = checkpoint(
        repository_solutions.join(creation_quarters, "repository")
        .groupingSets([["quarter", "solution"], ["quarter"]], "quarter", "solution")
        .agg(count_distinct("repository").alias("n"))
    )
    totals = counts.filter(col("solution").isNull()).select(
        "quarter", col("n").alias("total")
    )
    date_spine = counts.agg(
        sequence(F.min("quarter"), F.max("quarter"), expr("INTERVAL 3 MONTHS"))
    ).scalar()
    grid = (
        counts.select("solution").dropna().distinct().withColumn("quarters", date_spine)
    )
    grid = grid.select("solution", explode("quarters").alias("quarter"))
    series = (
        grid.join(counts, ["solution", "quarter"], "left")
        .fillna(0, ["n"])
        .join(totals, "quarter", "left")
    )
    return series.select(
        "solution",
        quarter_name("quarter").alias("period"),
        "n",
        running_total("n", "solution", "quarter").alias("cumulative"),
        percent("n", "total").alias("pct"),
    )


@query
def redistribution_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how over- or under-represented each solution and language is among redistributable programs."""
    programs = read_catalog(spark, data_dir, "programs").select(
        "id", "repository", "solution", "language"
    )
    counts = (
        _with_redistributable_flag(
            programs.dropna().distinct(), read_catalog(spark, data_dir, "repositories")
        )
        .groupBy("solution", "language")
        .agg(
            count("*").alias("n_all"),
            count_if("redistributable").alias("n_redistributable"),
        )
    )

    def share_of_total(count_col: str) -> Column:
        return try_divide(count_col, F.sum(count_col).over(Window.partitionBy()))

    shares = counts.withColumns(
        {
            "share_all": share_of_total("n_all"),
            "share_redistributable": share_of_total("n_redistributable"),
        }
    )
    return shares.withColumn("ratio", col("share_redistributable") / col("share_all"))
