"""Helpers for comparing Spark query results with DuckDB results on the same tables."""

import datetime
import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from stackquarry.sources.schemas import TABLE_SCHEMAS


def prefetch_query_results(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    queries: Mapping[str, Callable[..., DataFrame]],
) -> Iterator[dict[tuple[str, str], Future[pa.Table]]]:
    """Run the queries of a module's selected tests in a thread pool and yield futures keyed by ``(name, folder)``.

    Queries run concurrently because a single query on tables this small leaves most cores idle.
    """

    def run_query(name: str, data_dir: str) -> pa.Table:
        return queries[name](spark, data_dir).toArrow()

    module_tests = [
        item for item in request.session.items if item.parent is request.node
    ]
    cases = [
        test.callspec.params for test in module_tests if "folder" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(found: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and with a float tolerance of 1e-9."""
    assert _get_column_types(found) == _get_column_types(expected)
    assert found.num_rows == expected.num_rows
    for found_row, expected_row in zip(
        _sorted_rows(found), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_equal, found_row, expected_row)
        ), f"{found_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list of {format_type(dtype.value_type)}"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        values = [
            value.timestamp() if isinstance(value, datetime.datetime) else value
            for value in row
        ]
        return [
            repr(value)
            for value, raw in zip(values, row, strict=True)
            if not isinstance(raw, float)
        ], repr(values)

    return sorted((tuple(row.values()) for row in table.to_pylist()), key=sort_key)


def _values_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
