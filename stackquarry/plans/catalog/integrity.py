"""Domain, uniqueness and referential integrity checks. The published catalog files enforce no constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, col, inline, lit, size

from stackquarry.functions.cells import decode_list
from stackquarry.operators import joins, profile
from stackquarry.operators.catalog import is_tested
from stackquarry.operators.frequencies import group_sizes
from stackquarry.operators.projects import program_metadata
from stackquarry.operators.rollups import compare_roll_up
from stackquarry.registry import query
from stackquarry.sources import schemas
from stackquarry.sources.rules import read_rules
from stackquarry.sources.sinks import publish_result
from stackquarry.sources.tables import read_catalog, read_table


@query
def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog's solutions, languages, techniques and keywords that are not among the allowed values."""
    domains = {
        "programs": (
            {"solution": schemas.SOLUTIONS, "language": schemas.LANGUAGES},
            {"testing": schemas.TECHNIQUES},
        ),
        "testing_files": (
            {"language": schemas.TEST_LANGUAGES},
            {
                "techniques": schemas.TECHNIQUES,
                "keywords": read_rules(spark, data_dir).labels("keyword"),
            },
        ),
    }
    violations = {
        name: profile.find_domain_violations(
            read_catalog(spark, data_dir, name), *allowed_values
        )
        for name, allowed_values in domains.items()
    }
    return joins.union_with_label("table_name", violations)


@query
def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys, which would cause join fan-out, and the columns on which their rows conflict."""
    duplicates = {
        name: profile.find_duplicate_keys(read_catalog(spark, data_dir, name), key)
        for name, key in schemas.CATALOG_KEYS.items()
    }
    return joins.union_with_label("table_name", duplicates)


@query
def link_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise the catalog by joining programs to their repository and testing files, keeping every program."""

    def read_distinct(table: str, **columns: str) -> DataFrame:
        return (
            read_catalog(spark, data_dir, table)
            .select(*columns.values())
            .toDF(*columns)
            .distinct()
        )

    programs = read_distinct(
        "programs",
        program="id",
        repository="repository",
        solution="solution",
        program_language="language",
    )
    repositories = read_distinct(
        "repositories", repository="id", repository_name="name", forks="forks"
    )
    tests = read_distinct(
        "testing_files", program="program", test_file="file", test_language="language"
    )
    # A left join can only split skewed partitions on its left side, but tests and repository versions may also be
    # skewed on a single id. Use inner joins instead and union the unmatched rows back in.
    untested = joins.find_orphans(programs, "program", tests, "program")
    with_tests = joins.union_all(
        [joins.skew_join(programs, tests, "program"), untested]
    )
    matched = joins.skew_join(
        with_tests, repositories.withColumn("matched", lit(True)), "repository"
    )
    joined = joins.union_all(
        [
            matched,
            joins.find_orphans(with_tests, "repository", repositories, "repository"),
        ]
    )
    return joined.select(
        *programs.columns,
        "repository_name",
        "forks",
        "test_file",
        "test_language",
        col("matched").isNotNull().alias("has_repository"),
    )


@query
def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned child rows and parent rows that are missing their expected children."""
    programs, repositories, tests = (
        read_catalog(spark, data_dir, name)
        for name in ("programs", "repositories", "testing_files")
    )

    def find_unmatched(
        df: DataFrame, item_col: str, key: str, reference: DataFrame, reference_key: str
    ) -> DataFrame:
        items = df.select(col(item_col).cast("string").alias("item"), key)
        return joins.find_orphans(items, key, reference, reference_key).select("item")

    violations = {
        "program_without_repository": find_unmatched(
            programs, "id", "repository", repositories, "id"
        ),
        "test_without_program": find_unmatched(
            tests, "file", "program", programs, "id"
        ),
        "repository_without_program": find_unmatched(
            repositories, "id", "id", programs, "repository"
        ),
        "tested_program_without_test": find_unmatched(
            programs.filter(is_tested()), "id", "id", tests, "program"
        ),
    }
    return group_sizes(
        joins.union_with_label("problem", violations), "problem", "item"
    ).withColumnRenamed("n", "n_rows")


def _has_mismatch(comparison_col: str) -> Column:
    return (
        size(f"{comparison_col}.not_listed") + size(f"{comparison_col}.not_found") > 0
    )


@query
def roll_up_repository_programs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each repository's program list, rebuilt from the programs table; return those whose stored list differs."""
    compared = compare_roll_up(
        parents=read_catalog(spark, data_dir, "repositories"),
        key="id",
        stored={"programs": decode_list(col("programs"))},
        children=read_catalog(spark, data_dir, "programs"),
        foreign_key="repository",
        rebuilt={"programs": array("id")},
    )
    rollup = compared.select(
        col("parent").alias("repository"),
        "programs.*",
        _has_mismatch("programs").alias("differs"),
    )
    return (
        publish_result("repository_programs", rollup, output_dir)
        .filter("differs")
        .drop("differs")
    )


@query
def roll_up_program_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each program's tests and techniques, rebuilt from its testing files; return the mismatched programs."""
    compared = compare_roll_up(
        parents=read_catalog(spark, data_dir, "programs"),
        key="id",
        stored={
            "tests": decode_list(col("tests")),
            "testing": decode_list(col("testing")),
        },
        children=read_catalog(spark, data_dir, "testing_files"),
        foreign_key="program",
        rebuilt={"tests": array("file"), "testing": decode_list(col("techniques"))},
    )
    rollup = compared.select(
        col("parent").alias("program"),
        col("tests.rebuilt").alias("tests"),
        col("testing.rebuilt").alias("testing"),
        _has_mismatch("tests").alias("tests_differ"),
        _has_mismatch("testing").alias("testing_differs"),
    )
    return publish_result("program_tests", rollup, output_dir).filter(
        "tests_differ OR testing_differs"
    )


@query
def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List program fields whose value in the later checkout's project file is missing or different in the catalog."""
    fields = ["directory", "solution", "language", "name", "description", "runtime"]

    def pack_fields(programs: DataFrame, output_col: str) -> DataFrame:
        return programs.select(
            col("id").alias("program"), array(*fields).alias(output_col)
        )

    stored = pack_fields(read_catalog(spark, data_dir, "programs"), "stored")
    checkout_metadata = program_metadata(
        read_table(spark, data_dir, "source_files"), read_rules(spark, data_dir)
    )
    compared = (
        joins.skew_join(stored, pack_fields(checkout_metadata, "found"), "program")
        .withColumn("column_name", lit(fields))
        .select("program", inline(arrays_zip("column_name", "stored", "found")))
    )
    return compared.filter(
        col("found").isNotNull() & ~col("found").eqNullSafe(col("stored"))
    ).distinct()
