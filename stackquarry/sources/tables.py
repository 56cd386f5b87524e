"""Batch and streaming readers for the input tables in a data directory.

Each table is a Parquet file or directory named ``<table_name>.parquet``. Schemas are explicit, so opening a table
does not trigger a Spark job.
"""

from pyspark.sql import DataFrame, SparkSession

from stackquarry.operators.profile import null_missing
from stackquarry.runtime.filesystem import exists
from stackquarry.sources.csv_files import read_csv
from stackquarry.sources.schemas import (
    CATALOG_SCHEMAS,
    CATALOG_FILES,
    TABLE_SCHEMAS,
    to_ddl,
)
from stackquarry.sources.snapshots import get_latest_snapshot


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the table exists as Parquet in the data directory."""
    return exists(spark, f"{data_dir}/{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table as stored, without any cleaning."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_catalog(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a catalog table, normalizing missing values to null and leaving lists and timestamps as strings."""
    return null_missing(read_raw_catalog(spark, data_dir, table_name))


def read_raw_catalog(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a catalog table from Parquet if available, falling back to its published CSV file."""
    if has_table(spark, data_dir, table_name):
        return read_table(spark, data_dir, table_name)
    return read_csv(
        spark,
        resolve_catalog_csv_path(spark, data_dir, table_name),
        CATALOG_SCHEMAS[table_name],
    )


def resolve_catalog_csv_path(spark: SparkSession, csv_dir: str, table_name: str) -> str:
    """Return a catalog table's CSV path: a file, a directory of part files, or a build's latest snapshot."""
    path = f"{csv_dir}/{CATALOG_FILES[table_name]}"
    return get_latest_snapshot(spark, path) or path


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_batch_bytes: int = 256 << 30,
) -> DataFrame:
    """Read a table as a stream that ingests each new file once and splits a backlog into bounded micro-batches."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name])).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # Copied files keep their original modification times, and by default Spark skips files older than a week.
    reader = reader.option("maxFileAge", "36500d")
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
