"""Test that each job with a reference SQL query returns the same rows and column types as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from weekledger.jobs import JOBS
from weekledger.sql_text import has_sql, load_sql

# Spark session config overrides, keyed by dataset fixture name.
SETTINGS = {
    "small_tables": {},
    "awkward_tables": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    },
    "empty_tables": {},
}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark):
    """Yield a comparison future per selected job. Query planning dominates on small data, so jobs run concurrently."""
    folder = request.getfixturevalue(request.param)
    session = spark.newSession()
    for name, value in SETTINGS[request.param].items():
        session.conf.set(name, value)

    def compare(job) -> None:
        assert_matches_sql(job(session, folder), load_sql(job), folder)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    jobs = [
        case["job"] for case in selected_cases if case["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(compare, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [job for job in JOBS if has_sql(job)])
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
