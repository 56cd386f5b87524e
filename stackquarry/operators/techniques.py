"""Detect test files and their testing techniques by keyword matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    size,
    sort_array,
    when,
)

from stackquarry.functions.matching import find_keywords
from stackquarry.functions.paths import detect_code_language
from stackquarry.operators.corpus import exclude_directories
from stackquarry.operators.ownership import assign_to_program, folder_owners
from stackquarry.runtime.workspace import checkpoint
from stackquarry.sources.rules import RuleBook


def classify_techniques(keywords: Column, rules: RuleBook) -> Column:
    """Return the sorted, distinct techniques with at least one rule whose terms all appear in ``keywords``."""
    return sort_array(array_distinct(rules.matching_items("technique", keywords).label))


def with_techniques(files: DataFrame, rules: RuleBook) -> DataFrame:
    """Drop vendored files and add ``language``, ``keywords`` and ``techniques``. Only source code is scanned."""
    first_party_files = exclude_directories(files).withColumn(
        "language", detect_code_language(col("path"))
    )
    code = when(col("language").isNotNull(), col("content"))
    scanned_files = first_party_files.withColumn(
        "keywords", find_keywords(code, rules.labels("keyword"))
    )
    techniques = when(
        code.isNotNull(), classify_techniques(col("keywords"), rules)
    ).otherwise(array())
    # The explode blocks predicate pushdown, which would make a downstream filter scan each file's content again.
    return scanned_files.withColumn("techniques", explode(array(techniques)))


def testing_files(scanned_files: DataFrame, program_roots: DataFrame) -> DataFrame:
    """Build the testing files table, plus ``repository``, from :func:`with_techniques` rows that have a technique."""
    test_files = checkpoint(
        scanned_files.filter(size("techniques") > 0).drop("content")
    )
    with_program = assign_to_program(
        test_files, folder_owners(test_files, program_roots), "left"
    )
    return with_program.select(
        col("path").alias("file"),
        "language",
        "techniques",
        "keywords",
        "program",
        "repository",
    )
