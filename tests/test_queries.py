"""Test every query against its reference SQL on sample data, edge-case data and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    UNSCALABLE_OPERATORS,
    all_queries,
    assert_matches_sql,
    write_tables,
)

SQL_BY_QUERY = dict(all_queries())


@pytest.fixture(scope="module")
def folders(samples, tmp_path_factory):
    return {
        "sample": f"{samples}/sf0.01",
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected test cases concurrently, since planning dominates the runtime of small queries."""

    def run_query(query, data):
        df = query(spark, folders[data])
        return df.toArrow(), df._jdf.queryExecution().executedPlan().toString()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query(results, folders, query, data):
    result, plan = results[query, data].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if data == "sample":
        assert result.num_rows > 0
    if SQL_BY_QUERY[query]:
        assert_matches_sql(result, folders[data], SQL_BY_QUERY[query])
