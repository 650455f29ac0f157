"""Each job with reference SQL returns exactly the rows the SQL returns."""

from __future__ import annotations

import pytest

from patentlens.plans import jobs
from patentlens.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duckdb_connection, normalised_rows


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_connection(sf001)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    got = df.collect()
    want = duck.execute(REFERENCE_SQL[name]).fetchall()
    cols = [d[0] for d in duck.description]
    assert df.columns == cols
    assert normalised_rows(got) == normalised_rows(want), diff(got, want)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duckdb_connection(odd)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, name):
    duck = duck_odd
    got = getattr(jobs, name)(spark, odd).collect()
    want = duck.execute(REFERENCE_SQL[name]).fetchall()
    assert normalised_rows(got) == normalised_rows(want), diff(got, want)
