"""Every job with expected-rows SQL returns the same rows as DuckDB on the sf0.01 tables."""

import os

import pytest

import sqlcheck
from lorekeep.plans import jobs, queries
from lorekeep.plans.expected_sql import EXPECTED_SQL
from lorekeep.streaming import jobs as stream_jobs


def job(name):
    for module in (queries, jobs, stream_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


# The sf0.01 tables, and a small copy with nulls, repeated rows and repeated keys
# where the data folder has one.
@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def connections():
    return {}


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_matches_expected_sql(spark, folder, connections, name):
    con = connections.setdefault(folder, sqlcheck.duck(folder))
    got = sqlcheck.spark_rows(job(name)(spark, folder))
    expected = sqlcheck.duck_rows(con, EXPECTED_SQL[name])
    problem = sqlcheck.diff(got, expected)
    assert problem is None, problem
