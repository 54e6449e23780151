"""Compare each query that has reference SQL with DuckDB, on sample feeds with edge-case rows."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, create_duckdb_with_feeds
from wardcast.plans.privacy import ENCRYPTION_KEY_VARIABLE, PSEUDONYM_KEY_VARIABLE

QUERY_MODULES = (
    "loads",
    "quality",
    "dimensions",
    "governance",
    "marts",
    "dashboards",
    "series",
    "forecasts",
    "streams",
)


def iter_queries_with_sql():
    for module_name in QUERY_MODULES:
        query_module = importlib.import_module(f"wardcast.queries.{module_name}")
        statements = vars(
            importlib.import_module(f"wardcast.queries.{module_name}_sql")
        )
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            full_sql = statements.get(name.upper())
            content_sql = statements.get(f"{name.upper()}_CONTENT")
            if full_sql or content_sql:
                yield pytest.param(
                    query, full_sql or content_sql, full_sql is not None, id=name
                )


@pytest.fixture(scope="module")
def database(odd_dir):
    return create_duckdb_with_feeds(odd_dir)


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Submit the selected queries concurrently, since a single query uses only a few cores."""
    tests = [test for test in request.session.items if test.module is request.module]
    queries = [test.callspec.params["query"] for test in tests]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        # Dummy keys for testing only.
        patch.setenv(PSEUDONYM_KEY_VARIABLE, "test-key")
        patch.setenv(ENCRYPTION_KEY_VARIABLE, "another-test-key")
        yield {query: pool.submit(query, spark, odd_dir) for query in queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "sql", "states_all_columns"), list(iter_queries_with_sql())
)
def test_query_matches_sql(results, database, query, sql, states_all_columns):
    result_df = results[query].result()
    if states_all_columns:
        assert result_df.columns == database.sql(sql).columns
    assert_matches_sql(result_df, database, sql)
