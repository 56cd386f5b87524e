"""Readers for the resource DataFrames that several jobs use as input."""

from pyspark.sql import DataFrame, SparkSession

from stackquarry.operators.catalog import program_test_status
from stackquarry.operators.graphs.edges import resolve_references
from stackquarry.operators.resources import type_baskets, with_aliases
from stackquarry.sources.tables import read_catalog, read_table


def read_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw resources as reported by their tools. Rows with the same program and name are duplicates."""
    return read_table(spark, data_dir, "program_resources")


def read_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mapping from tool-specific type names to shared types."""
    return read_table(spark, data_dir, "resource_aliases")


def read_known_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the resources of a known type, with their tool, provider and shared type."""
    return with_aliases(read_resources(spark, data_dir), read_aliases(spark, data_dir))


def read_resources_with_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all resources with their tool, provider and shared type, which are null for unknown types."""
    return with_aliases(
        read_resources(spark, data_dir), read_aliases(spark, data_dir), "left"
    )


def read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each program's shared types as an ``items`` array."""
    return type_baskets(read_resources(spark, data_dir), read_aliases(spark, data_dir))


def read_typed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dependency edges whose source and target both have a known type."""
    return resolve_references(read_known_resources(spark, data_dir)).filter("resolved")


def read_test_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``tested`` flag for each catalog program."""
    return program_test_status(read_catalog(spark, data_dir, "programs"))
