"""Test each query against its equivalent SQL on the sample, edge-case and empty tables."""

import pytest

from stackquarry.registry import get_all_queries, load_equivalent_sql
from tests.comparison import assert_same_rows, prefetch_query_results, run_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_equivalent_sql(query)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark):
    yield from prefetch_query_results(request, spark, QUERIES)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(request, results, name, folder):
    expected = run_sql(
        load_equivalent_sql(QUERIES[name]), request.getfixturevalue(folder)
    )
    assert expected.num_rows or folder == "empty_dir"
    assert_same_rows(results[name, folder].result(), expected)


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_rows_iff_input_is_nonempty(results, name, folder):
    assert (results[name, folder].result().num_rows > 0) == (folder == "awkward_dir")
