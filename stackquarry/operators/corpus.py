"""Filter and package the files of downloaded repositories."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stackquarry.functions.paths import (
    VENDORED_FOLDERS,
    detect_code_language,
    is_inside,
)
from stackquarry.operators.joins import skew_join
from stackquarry.runtime.sizing import broadcast_if_small

MAX_BROADCAST_REPOSITORIES = 5_000_000


def exclude_directories(
    files: DataFrame, directory_names: Iterable[str] = VENDORED_FOLDERS
) -> DataFrame:
    """Drop files under any of the named directories, by default ``node_modules`` and ``.git``."""
    return files.filter(~is_inside(col("path"), directory_names))


def select_code_files(files: DataFrame) -> DataFrame:
    """Return the non-vendored code files with their detected ``language``."""
    non_vendored = exclude_directories(files).withColumn(
        "language", detect_code_language(col("path"))
    )
    return non_vendored.filter(col("language").isNotNull())


def filter_by_repositories(files: DataFrame, repositories: DataFrame) -> DataFrame:
    """Keep the files of the given distinct repositories. Avoids shuffling content unless there are millions of IDs."""
    repository_ids = broadcast_if_small(
        repositories.select("repository"), MAX_BROADCAST_REPOSITORIES
    )
    return skew_join(files, repository_ids, "repository")


def package_files(files: DataFrame, repositories: DataFrame) -> DataFrame:
    """Return the non-vendored files of the given distinct repositories, partitioned and sorted for writing.

    Files are clustered by repository and sorted by path, so readers can skip to one repository using Parquet
    statistics. Rebalancing coalesces small repositories and splits a very large one across several output files.
    """
    selected_files = filter_by_repositories(exclude_directories(files), repositories)
    return selected_files.hint("rebalance", "repository").sortWithinPartitions(
        "repository", "path"
    )
