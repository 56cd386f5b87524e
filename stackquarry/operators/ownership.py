"""Assign each file to the program whose root folder is the longest prefix of its path.

Joining on ``startswith`` would require a nested-loop join. Instead, each distinct folder is exploded into its few
ancestor prefixes, which are matched with an equi-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, struct

from stackquarry.functions.paths import (
    enclosing_prefixes,
    folder_prefix,
    is_project_file,
)
from stackquarry.operators.joins import skew_join


def catalog_roots(programs: DataFrame) -> DataFrame:
    """Return the ``root`` folder, with a trailing slash, of each ``program`` in the catalog."""
    valid_programs = programs.filter(
        col("id").isNotNull() & col("directory").isNotNull()
    )
    return valid_programs.select(
        concat("directory", lit("/")).alias("root"), col("id").alias("program")
    )


def checkout_roots(files: DataFrame) -> DataFrame:
    """Return the ``root`` folder of each project file in a file table, using the file's path as ``program``."""
    path = col("path")
    return files.filter(is_project_file(path)).select(
        folder_prefix(path).alias("root"), path.alias("program")
    )


def folder_owners(files: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nearest ``root`` and its ``program`` for each ``folder`` of ``files`` under a root. Reads only paths.

    If several programs share a root, the one with the smallest id owns it.
    """
    owners = roots.groupBy("root").agg(F.min("program").alias("program"))
    folders = files.select(folder_prefix(col("path")).alias("folder")).distinct()
    candidates = folders.withColumn("root", explode(enclosing_prefixes(col("folder"))))
    # A folder's candidate roots are prefixes of each other, so the lexicographic maximum is the nearest.
    nearest = F.max(struct("root", "program")).alias("nearest")
    return (
        skew_join(candidates, owners, "root")
        .groupBy("folder")
        .agg(nearest)
        .select("folder", "nearest.*")
    )


def assign_to_program(
    df: DataFrame, owners: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``root`` and ``program`` from :func:`folder_owners` to rows with a ``path``.

    The join may shuffle ``df``, so reduce file contents to what is needed first.
    """
    return skew_join(
        df.withColumn("folder", folder_prefix(col("path"))), owners, "folder", how
    ).drop("folder")
