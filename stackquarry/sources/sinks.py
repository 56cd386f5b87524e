"""Writers for result tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from stackquarry.runtime.workspace import run_concurrently
from stackquarry.sources.csv_files import write_csv
from stackquarry.sources.snapshots import publish

FORMATS = ("parquet", "csv", "json")


def write_report(rows: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write a DataFrame to a new directory as Parquet, CSV with a header, or JSON Lines."""
    if file_format == "parquet":
        rows.write.parquet(path)
    elif file_format == "csv":
        write_csv(rows, path)
    elif file_format == "json":
        rows.write.option("timeZone", "UTC").json(path, ignoreNullFields=False)
    else:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(FORMATS)}."
        )


def publish_tables(
    tables: Mapping[str, DataFrame],
    output_dir: str | None,
    file_format: str = "parquet",
) -> str:
    """Write the tables concurrently to one snapshot, each in a subdirectory named after it, and return its path."""
    spark = next(iter(tables.values())).sparkSession
    with publish(spark, output_dir) as snapshot_dir:
        write_tasks = [
            partial(write_report, df, f"{snapshot_dir}/{name}", file_format)
            for name, df in tables.items()
        ]
        run_concurrently(spark, *write_tasks)
    return snapshot_dir


def publish_result(
    name: str, rows: DataFrame, output_dir: str | None, **side_outputs: DataFrame
) -> DataFrame:
    """Publish a job's result and side outputs, then read the result back to avoid recomputing it."""
    snapshot_dir = publish_tables({name: rows, **side_outputs}, output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{snapshot_dir}/{name}")
