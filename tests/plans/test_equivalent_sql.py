"""Test that every job with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from loadwright.plans import all_jobs, get_all_jobs
from tests.support import assert_equals_sql

JOBS_WITH_SQL = {name: job for name, job in all_jobs().items() if get_all_jobs(job)}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, sample, name):
    job = JOBS_WITH_SQL[name]
    assert_equals_sql(job(spark, sample.path), sample, get_all_jobs(job))
