"""Search a file table for project files and merge the results of multiple searches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from stackquarry.functions.arrays import collect_sorted_set
from stackquarry.functions.paths import file_name
from stackquarry.operators.joins import flag_matches

# Repository metadata fields returned by a search.
REPORTED_FIELDS = (
    "url",
    "name",
    "description",
    "created",
    "updated",
    "pushed",
    "fork",
    "forks",
    "archive",
)


@dataclass(frozen=True)
class Search:
    """A case-sensitive search for files named ``stem.extension`` within the given size bounds."""

    stem: str
    extensions: tuple[str, ...]
    min_size: int = 0
    max_size: int | None = None
    output_name: str | None = None

    @classmethod
    def from_arguments(
        cls, output_name: str, stem: str, extensions: str, min_size: str, max_size: str
    ) -> "Search":
        """Parse a search from strings. Extensions are comma-separated, and a ``max_size`` of ``*`` means no limit."""
        size_limit = None if max_size == "*" else int(max_size)
        return cls(
            stem, tuple(extensions.split(",")), int(min_size), size_limit, output_name
        )

    @property
    def listing_name(self) -> str:
        """The output name of this search's listing."""
        return self.output_name or f"{self.stem}.csv"

    def matches(self) -> Column:
        """Return a predicate for the file table rows that match this search."""
        name_matches = file_name(col("path")).isin(
            [f"{self.stem}.{extension}" for extension in self.extensions]
        )
        within_max_size = (
            lit(True) if self.max_size is None else col("size") <= self.max_size
        )
        return name_matches & (col("size") >= self.min_size) & within_max_size


PROJECT_SEARCHES = (
    Search("Pulumi", ("yml", "yaml")),
    Search("cdk", ("json",)),
    Search("cdktf", ("json",)),
)


def search_files(files: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Run all searches in one pass over names and sizes, returning one row per search and matching repository."""

    def tag_match(search: Search) -> Column:
        tag = struct(
            lit(search.listing_name).alias("output"), lit(search.stem).alias("listing")
        )
        return when(search.matches(), tag)

    matches = files.select(
        "repository",
        "path",
        "size",
        inline(array_compact(array(*map(tag_match, searches)))),
    )
    return matches.groupBy("output", "listing", "repository").agg(
        count("*").alias("n_files"),
        F.sum("size").alias("total_size"),
        F.min("path").alias("first_path"),
    )


def latest_hit(*fields: str) -> Column:
    """Aggregate to a struct with ``fields`` from the most recently fetched hit, regardless of arrival order."""
    return F.max(struct("fetched_at", "hit_id", *fields))


def merge_listings(hits: DataFrame) -> DataFrame:
    """Deduplicate hits to one row per repository ``id``, with its latest metadata, ``listings`` and ``n_hits``."""
    merged = (
        hits.distinct()
        .groupBy(col("repository").alias("id"))
        .agg(
            latest_hit(*REPORTED_FIELDS).alias("latest"),
            collect_sorted_set("listing").alias("listings"),
            count("*").alias("n_hits"),
        )
    )
    return merged.select(
        "id", *(f"latest.{field}" for field in REPORTED_FIELDS), "listings", "n_hits"
    )


def mark_downloaded(repositories: DataFrame, files: DataFrame) -> DataFrame:
    """Add a ``downloaded`` flag that is true if the file table contains any file for the repository ``id``."""
    return flag_matches(
        repositories, files.select(col("repository").alias("id")), "id", "downloaded"
    )
