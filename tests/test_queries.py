"""Tests that compare catalog queries with their reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetgauge.queries.catalog import QUERIES, get_reference_sql
from tests.comparing import assert_same_table, run_sql

WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.fixture(scope="module")
def folders(fleet_dir, awkward_dir, empty_dir):
    return {"fleet": fleet_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Run the selected test cases concurrently, since one small query leaves most cores idle."""

    def run_query(name: str, tables: str):
        return QUERIES[name](spark.newSession(), folders[tables]).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["fleet", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, tables):
    assert_same_table(
        results[name, tables].result(),
        run_sql(get_reference_sql(name), folders[tables]),
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    results, name, tables
):
    assert results[name, tables].result().num_rows == 0
