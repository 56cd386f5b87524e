"""Analyze downloaded repositories for programs, tests and licenses, and package the redistributable ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    left,
    length,
    lit,
    substr,
)

from stackquarry.functions.paths import is_inside
from stackquarry.operators import ownership
from stackquarry.operators.catalog import redistributable_with_programs
from stackquarry.operators.corpus import (
    select_code_files,
    exclude_directories,
    package_files,
)
from stackquarry.operators.joins import union_all
from stackquarry.operators.licenses import classify_licenses
from stackquarry.operators.projects import program_metadata
from stackquarry.operators.techniques import testing_files, with_techniques
from stackquarry.registry import query
from stackquarry.runtime.workspace import checkpoint
from stackquarry.sources.rules import read_rules
from stackquarry.sources.sinks import publish_result
from stackquarry.sources.tables import read_catalog, read_table


@query
def analyze_programs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract program metadata from each project file in the checkout, and report unreadable project files."""
    programs = checkpoint(
        program_metadata(
            read_table(spark, data_dir, "source_files"), read_rules(spark, data_dir)
        )
    )
    unreadable = programs.filter(col("problem").isNotNull()).select(
        "id", "repository", "problem"
    )
    return publish_result(
        "programs",
        programs.drop("problem"),
        output_dir,
        unreadable_project_files=unreadable,
    )


@query
def analyze_testing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find code files that match testing technique keywords, and assign each to its nearest enclosing program."""
    files = read_table(spark, data_dir, "source_files")
    scanned = with_techniques(select_code_files(files), read_rules(spark, data_dir))
    tests = testing_files(scanned, ownership.checkout_roots(files))
    return publish_result("testing_files", tests.drop("repository"), output_dir)


@query
def analyze_licenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each repository's license files, and flag whether all of them permit redistribution."""
    licenses = classify_licenses(
        read_table(spark, data_dir, "source_files"), read_rules(spark, data_dir)
    )
    return publish_result("licenses", licenses, output_dir)


@query
def assign_files_to_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file to its catalog program and its path relative to the program root."""
    files = exclude_directories(read_table(spark, data_dir, "source_files")).select(
        "path"
    )
    owners = ownership.folder_owners(
        files, ownership.catalog_roots(read_catalog(spark, data_dir, "programs"))
    )
    return ownership.assign_to_program(files, owners, "left").select(
        "path",
        "program",
        left("root", length("root") - 1).alias("directory"),
        substr("path", length("root") + 1).alias("relative_path"),
    )


@query
def package_redistributable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Package the first-party files of redistributable repositories that have a program, and return a manifest."""
    repositories, programs = (
        read_catalog(spark, data_dir, name) for name in ("repositories", "programs")
    )
    selected_repos = checkpoint(redistributable_with_programs(repositories, programs))
    files = read_table(spark, data_dir, "source_files")
    package = publish_result(
        "package", package_files(files, selected_repos), output_dir
    )
    manifest_inputs = [
        selected_repos.withColumn("is_chosen", lit(True)),
        package.select("repository", "size"),
        files.filter(is_inside(col("path"))).select(
            "repository", lit(True).alias("is_excluded")
        ),
    ]
    manifest = (
        union_all(manifest_inputs)
        .groupBy("repository")
        .agg(
            bool_or("is_chosen").alias("is_chosen"),
            count("size").alias("n_files"),
            coalesce(F.sum("size"), lit(0)).alias("total_size"),
            count("is_excluded").alias("n_excluded"),
        )
    )
    return manifest.filter("is_chosen").drop("is_chosen")
