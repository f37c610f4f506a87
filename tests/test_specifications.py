"""Check that each named query with a SQL specification matches its columns, types and rows."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from phrasecast.plans import named_queries
from phrasecast.scaling.scratch import scratch_scope
from tests.support import LARGE_INPUT_CONF, assert_matches_sql, sample_dir

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in named_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark_session, odd_dir):
    """Yield futures for the selected comparisons, run concurrently as each uses only one core."""
    scenarios = {
        "sample": (sample_dir(), {}),
        "odd_rows_with_hot_keys": (odd_dir, LARGE_INPUT_CONF),
    }

    def compare(name, data):
        (query, sql), (data_dir, conf) = QUERIES_WITH_SQL[name], scenarios[data]
        session = spark_session.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        with scratch_scope(session):
            assert_matches_sql(query(session, data_dir), data_dir, sql)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [test.callspec.params for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(compare, **case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "odd_rows_with_hot_keys"])
def test_query_matches_sql_specification(comparisons, name, data):
    comparisons[name, data].result()
