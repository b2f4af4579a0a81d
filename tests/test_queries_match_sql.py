"""Verify that each query with a reference SQL definition returns the same results as that SQL."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from platebook.queries import streams
from platebook.queries.catalog import all_queries
from platebook.queries.ingest import REQUESTS
from platebook.queries.sql_parts import loaded_facts_sql
from tests.support import assert_matches_sql


def get_sql_test_cases() -> list:
    return [
        pytest.param(query, sql, id=name)
        for name, query in all_queries().items()
        if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
    ]


@pytest.fixture(scope="module")
def running(request, spark, odd_snapshot):
    """Run the selected queries on edge-case data concurrently, since each mostly waits on small Spark jobs."""
    selected_tests = [
        item for item in request.session.items if item.function is test_on_odd_rows
    ]
    queries = [item.callspec.params["query"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(query, spark, odd_snapshot) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), get_sql_test_cases())
def test_on_odd_rows(running, odd_snapshot, query, sql):
    assert_matches_sql(running[query].result(), sql, odd_snapshot)


@pytest.mark.slow
@pytest.mark.parametrize(("query", "sql"), get_sql_test_cases())
def test_query_matches_sql_on_sample_data(spark, data_root, query, sql):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_streaming_requests_match_batch_except_for_ids(spark, odd_snapshot):
    log_df = streams.stream_ingest_captures(spark, odd_snapshot)
    sql = f"WITH {REQUESTS} SELECT capture_id, plate, location, area, created_at FROM requests"
    assert_matches_sql(log_df.drop("id"), sql, odd_snapshot)
    assert log_df.select("id").distinct().count() == log_df.count()


def test_streaming_facts_match_batch_except_for_surrogate_keys(spark, odd_snapshot):
    facts_df = streams.stream_star_load(spark, odd_snapshot)
    sql = f"SELECT * EXCLUDE (plate_key, location_key) FROM ({loaded_facts_sql('raw_logs')})"
    assert_matches_sql(facts_df.drop("plate_key", "location_key"), sql, odd_snapshot)
