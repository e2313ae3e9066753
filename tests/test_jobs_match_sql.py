"""Check each job with an exact result against its reference SQL and the physical plan rules."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from stallbook.registry import get_all_jobs
from stallbook.sql import load_job_statement
from tests.support import TINY_DATA_DIR, assert_matches_sql, large_table_settings

JOBS = {name: job for name, job in get_all_jobs().items() if load_job_statement(job)}

# Matches cross joins, operators that serialize rows through Python, and unpartitioned windows
# (whose spec starts with a sort order or a frame).
FORBIDDEN_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|ExistingRDD"
    r"|windowspecdefinition\(([^,]* (ASC|DESC) |specifiedwindowframe)"
)


def check(job, spark, folder):
    result_df = job(spark, folder)
    assert not FORBIDDEN_PLAN_PATTERN.search(
        result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_matches_sql(result_df, load_job_statement(job), folder)


@pytest.fixture(
    scope="module", params=["exports", "awkward", "awkward_large_plan", "empty"]
)
def runs(request, spark, awkward_dir, empty_dir):
    """Check the selected jobs concurrently on one dataset and yield futures keyed by job name."""
    session = spark.newSession()
    export_dir = {"exports": TINY_DATA_DIR, "empty": empty_dir}.get(
        request.param, awkward_dir
    )
    if request.param == "awkward_large_plan":
        for conf_key, value in large_table_settings(16).items():
            session.conf.set(conf_key, value)

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["runs"] == request.param
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(check, JOBS[name], session, export_dir)
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(runs, name):
    runs[name].result()
