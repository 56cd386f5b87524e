"""Catalog lookups shared across analyses, each deduplicated to one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, regexp_count, when

from stackquarry.functions.cells import has_items
from stackquarry.operators.joins import skew_join


def is_tested() -> Column:
    """Return whether a row of ``programs`` lists any testing technique."""
    return has_items(col("testing"))


def min_informative_description(min_words: int = 3) -> Column:
    """Aggregate to the minimum ``description`` with at least ``min_words`` words, or null if there is none."""
    return F.min(
        when(regexp_count("description", lit(r"\S+")) >= min_words, col("description"))
    )


def program_test_status(programs: DataFrame) -> DataFrame:
    """Return each ``program`` with a ``tested`` flag that is true if any of its rows lists a testing technique."""
    valid_programs = programs.filter(col("id").isNotNull())
    return valid_programs.groupBy(col("id").alias("program")).agg(
        bool_or(is_tested()).alias("tested")
    )


def program_solutions(programs: DataFrame) -> DataFrame:
    """Return each ``program`` that has a ``solution``, taking the minimum if its rows conflict."""
    valid_programs = programs.filter(
        col("id").isNotNull() & col("solution").isNotNull()
    )
    return valid_programs.groupBy(col("id").alias("program")).agg(
        F.min("solution").alias("solution")
    )


def redistributable_repositories(repositories: DataFrame) -> DataFrame:
    """Return each ``repository`` whose rows all permit redistribution. A null flag is treated as false."""
    permissions = repositories.groupBy(col("id").alias("repository")).agg(
        bool_and(col("redistributable").eqNullSafe(True)).alias("permitted")
    )
    return permissions.filter(col("permitted") & col("repository").isNotNull()).select(
        "repository"
    )


def redistributable_with_programs(
    repositories: DataFrame, programs: DataFrame
) -> DataFrame:
    """Return each redistributable ``repository`` that has at least one program."""
    program_repositories = programs.select("repository").distinct()
    return redistributable_repositories(repositories).join(
        program_repositories, "repository"
    )


def filter_redistributable(df: DataFrame, repositories: DataFrame) -> DataFrame:
    """Keep the rows whose ``repository`` is redistributable."""
    return skew_join(df, redistributable_repositories(repositories), "repository")
