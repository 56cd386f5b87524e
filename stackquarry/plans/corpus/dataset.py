"""Build the full dataset (catalog files and source package) from search results and downloaded repositories."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, size, when

from stackquarry.functions.arrays import coalesce_to_empty
from stackquarry.functions.paths import is_license_file, is_project_file
from stackquarry.operators.corpus import filter_by_repositories, package_files
from stackquarry.operators.frequencies import group_sizes
from stackquarry.operators.joins import union_all
from stackquarry.operators.licenses import classify_licenses
from stackquarry.operators.listings import mark_downloaded, merge_listings
from stackquarry.operators.ownership import checkout_roots
from stackquarry.operators.projects import program_metadata
from stackquarry.operators.rollups import roll_up_children
from stackquarry.operators.techniques import testing_files, with_techniques
from stackquarry.registry import query
from stackquarry.runtime.filesystem import qualify_path
from stackquarry.runtime.workspace import new_scratch_path, run_concurrently
from stackquarry.sources.rules import RuleBook, read_rules
from stackquarry.sources.schemas import CATALOG_SCHEMAS, CATALOG_FILES
from stackquarry.sources.stages import StagedRun
from stackquarry.sources.tables import read_table


@query
def build_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the listings, analyze the downloads, package redistributable sources and write the three catalog files.

    Only repositories in the search results are included, and the result has one row per repository. Rerunning
    with the same ``output_dir`` resumes an interrupted run.
    """
    run = StagedRun(
        spark,
        output_dir or new_scratch_path(spark, "dataset"),
        {"data_dir": qualify_path(spark, data_dir)},
    )
    hits, files = (
        read_table(spark, data_dir, name) for name in ("search_hits", "source_files")
    )
    rules = read_rules(spark, data_dir)

    listing = run.table("listing", lambda: mark_downloaded(merge_listings(hits), files))
    analysis_files = run.table(
        "evidence", lambda: _select_analysis_files(files, listing, rules)
    )
    programs, tests, licenses = run_concurrently(
        spark,
        partial(run.table, "programs", lambda: program_metadata(analysis_files, rules)),
        partial(
            run.table,
            "testing_files",
            lambda: testing_files(analysis_files, checkout_roots(analysis_files)),
        ),
        partial(
            run.table, "licenses", lambda: classify_licenses(analysis_files, rules)
        ),
    )
    repositories = run.table(
        "repositories", lambda: _build_repositories_table(listing, licenses, programs)
    )

    redistributable = repositories.filter(
        col("redistributable") & (size("programs") > 0)
    )
    package_task = partial(
        run.table,
        "package",
        lambda: package_files(
            files, redistributable.withColumnRenamed("id", "repository")
        ),
    )
    catalog = {
        "repositories": repositories,
        "programs": _join_test_columns(programs, tests),
        "testing_files": tests,
    }
    export_tasks = [
        partial(
            run.export,
            CATALOG_FILES[name],
            partial(table.select, *CATALOG_SCHEMAS[name]),
            "csv",
        )
        for name, table in catalog.items()
    ]
    package, *_ = run_concurrently(spark, package_task, *export_tasks)
    return _build_summary(repositories, tests, package)


def _select_analysis_files(
    files: DataFrame, listing: DataFrame, rules: RuleBook
) -> DataFrame:
    """Select the project, license and testing files of the listed repositories, so all analyses share one scan."""
    is_metadata_file = is_project_file(col("path")) | is_license_file(col("path"))
    listed_files = filter_by_repositories(
        files, listing.select(col("id").alias("repository"))
    )
    relevant_files = with_techniques(listed_files, rules).filter(
        is_metadata_file | (size("techniques") > 0)
    )
    return relevant_files.withColumn("content", when(is_metadata_file, col("content")))


def _build_repositories_table(
    listing: DataFrame, licenses: DataFrame, programs: DataFrame
) -> DataFrame:
    programs_by_repo = roll_up_children(
        programs, "repository", {"programs": array("id")}
    )
    repo_metadata = licenses.join(
        programs_by_repo, "repository", "left"
    ).withColumnRenamed("repository", "id")
    repositories = listing.join(repo_metadata, "id", "left").fillna(
        False, ["redistributable"]
    )
    return repositories.withColumns(
        {name: coalesce_to_empty(name) for name in ("licenses", "programs")}
    )


def _join_test_columns(programs: DataFrame, tests: DataFrame) -> DataFrame:
    tests_by_program = roll_up_children(
        tests, "program", {"testing": col("techniques"), "tests": array("file")}
    )
    joined = programs.join(
        tests_by_program.withColumnRenamed("program", "id"), "id", "left"
    )
    return joined.withColumns(
        {name: coalesce_to_empty(name) for name in ("testing", "tests")}
    )


def _build_summary(
    repositories: DataFrame, tests: DataFrame, package: DataFrame
) -> DataFrame:
    test_counts = group_sizes(tests, "repository", "program").withColumnRenamed(
        "n", "n_tests"
    )
    counts = (
        union_all(
            [test_counts, package.select("repository", lit(True).alias("is_packaged"))]
        )
        .groupBy(col("repository").alias("id"))
        .agg(
            F.sum("n_tests").alias("n_testing_files"),
            count("n_tests").alias("n_tested_programs"),
            count("is_packaged").alias("n_packaged_files"),
        )
    )
    repo_metadata = repositories.select(
        "id", "downloaded", "licenses", "redistributable", "programs"
    )
    return repo_metadata.join(counts, "id", "left").fillna(0)
