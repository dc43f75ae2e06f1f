"""Tests that catalog queries match their reference SQL and run on empty tables."""

import functools
from concurrent.futures import ThreadPoolExecutor

import pytest

from pricepanel.queries.catalog import QUERIES, equivalent_sql
from tests.helpers import assert_same_table, run_sql

# Expected row counts for panel-level summary queries, which return rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "panel_coverage": 1,
    "distinct_periods": 1,
    "analysis_report": 2,
    "storage_report_job": 3,
    "asset_from_filename": 1,
    "source_load_audit": 1,
    "strict_file_check": 1,
}


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Prefetch a folder's query results concurrently, as one small query leaves most cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    pool = ThreadPoolExecutor(4)

    def run_query(name, folder):
        return QUERIES[name](spark, folder).toArrow()

    @functools.cache
    def submit_queries(folder):
        return {name: pool.submit(run_query, name, folder) for name in query_names}

    yield lambda name, folder: submit_queries(folder)[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_rows_and_matches_reference_sql(result_of, data_dir, name):
    result = result_of(name, data_dir)
    assert len(result) > 0
    if equivalent_sql(name):
        assert_same_table(result, run_sql(data_dir, equivalent_sql(name)))


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(result_of, empty_dir, name):
    assert len(result_of(name, empty_dir)) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
