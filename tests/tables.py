"""Helpers for writing and reading small test tables without Spark."""

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stackquarry.sources.schemas import TABLE_SCHEMAS, to_ddl


def append_rows(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append rows to a table as one Parquet file. Missing columns are filled with nulls."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[name])))
    # Write under a temporary name and rename, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_incomplete")
    (table_dir / "_incomplete").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table with the given rows. Tables not listed are written empty."""
    for name in TABLE_SCHEMAS:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_parquet_rows(path: Path | str) -> list[dict]:
    """Read a Parquet file or directory as a list of dicts."""
    return pq.read_table(path).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def make_source_file(
    path: str, content: str | None = "", repository: int | None = None
) -> dict:
    """Build a ``source_files`` row. The repository ID defaults to the first path segment."""
    repository = int(path.split("/")[0]) if repository is None else repository
    return {
        "path": path,
        "repository": repository,
        "size": len((content or "").encode()),
        "content": content,
    }


def resource(
    program: str,
    name: str,
    resource_type: str | None = None,
    refs: list | None = None,
    **settings,
) -> dict:
    """Build a ``program_resources`` row. The repository ID is the first path segment of ``program``."""
    return {
        "program": program,
        "repository": int(program.split("/")[0]),
        "name": name,
        "resource_type": resource_type,
        "refs": refs,
        "settings": [{"prop": prop, "val": val} for prop, val in settings.items()],
    }
