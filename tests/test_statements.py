"""Parity tests for every query with DuckDB reference SQL, run on sample, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from millwright.queries.catalogue import discover_queries
from tests.comparison import assert_same_rows, run_duckdb

QUERIES = discover_queries()


def statement(query_name):
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, data_dir):
    """Yield a future per selected query. Small Spark jobs mostly wait, so the queries run concurrently."""
    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = dict.fromkeys(params["name"] for params in test_params)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if statement(name)])
def test_query_matches_duckdb_reference(results, data_dir, name):
    assert_same_rows(results[name].result(), run_duckdb(data_dir, statement(name)))
