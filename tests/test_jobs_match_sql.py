"""Every deterministic catalog job matches its reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_table, physical_plan, run_sql
from tillhouse.queries.catalog import JOBS, get_job_sql

JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected test cases. Small jobs mostly wait on Spark, so they run concurrently."""
    # Disable automatic broadcast joins for the edge-case tables to exercise shuffle joins.
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_job(name, session, input_dir):
        result_df = JOBS[name](session, input_dir)
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython", physical_plan(result_df)
        )
        return result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job,
            case["name"],
            no_broadcast_session if case["tables"] == "odd_tables" else spark,
            request.getfixturevalue(case["tables"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_job_matches_reference_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), get_job_sql(name))
    assert_same_table(results.pop((name, tables)).result(), expected)
