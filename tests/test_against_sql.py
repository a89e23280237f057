"""Test every batch query against its reference SQL on edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from grantbook.catalogue import batch_queries
from grantbook.crosscheck import duckdb_sql, has_duckdb_sql
from tests.support import assert_same_rows, connect_duckdb, expected_rows

QUERIES = batch_queries()


def run_selected_queries(request, spark, data_dir):
    """Return a ``(columns, rows)`` future for each query whose selected test uses this fixture.

    A query on small input uses only about one core, so queries run concurrently.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_duckdb_sql(name)])
def test_edge_case_input(awkward_results, awkward_dir, name):
    columns, rows = awkward_results[name].result()
    with connect_duckdb(awkward_dir) as connection:
        expected = connection.execute(duckdb_sql(name)).fetchall()
        assert columns == [column[0] for column in connection.description]
    assert expected
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input(empty_results, empty_dir, name):
    fallback_rows = [(None, None, 0, 0)] if name == "approx_country_year_counts" else []
    expected = expected_rows(empty_dir, name) if has_duckdb_sql(name) else fallback_rows
    _, rows = empty_results[name].result()
    assert_same_rows(rows, expected)
