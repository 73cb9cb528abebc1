"""Tests that every query matches its reference SQL definition on realistic, edge-case and empty tables.

Queries that cannot be expressed in SQL are smoke-tested on all three; other test modules check their values.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from funnelworks.registry import all_queries
from funnelworks.sql_definitions import build_definition_sql, has_definition
from tests.comparison import assert_same_table, run_sql

QUERIES = all_queries()
FOLDERS = ("messy_dir", "sample_dir", "empty_dir")


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected queries, run concurrently because planning one query leaves most cores idle."""

    def run_query(name, folder):
        return QUERIES[name](spark, folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", FOLDERS)
def test_query_matches_sql_definition(request, results, name, folder):
    actual = results[name, folder].result()
    if has_definition(name):
        assert_same_table(
            actual, run_sql(request.getfixturevalue(folder), build_definition_sql(name))
        )
    if folder != "empty_dir":
        assert actual.num_rows > 0
