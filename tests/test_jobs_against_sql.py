"""Every job that has check SQL returns the same rows as DuckDB over the same tables.

Runs on the regular sf0.01 tables and on the small odd copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from conftest import assert_close_rows, assert_same_rows

from tallyspark.jobs import JOBS

CHECKED = sorted(name for name, (_, sql) in JOBS.items() if sql)

# Iterative jobs that stop at a convergence tolerance: float columns are compared relatively.
TOLERANCES = {"actor_pagerank": 1e-5}


def _check(job, spark, source, name, sql):
    if name in TOLERANCES:
        assert_close_rows(job(spark, source), source, sql, TOLERANCES[name])
    else:
        assert_same_rows(job(spark, source), source, sql)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql_sf001(spark, sf001, name):
    job, sql = JOBS[name]
    _check(job, spark, sf001, name, sql)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql_odd(spark, odd, name):
    job, sql = JOBS[name]
    _check(job, spark, odd, name, sql)
