"""Each job with a reference SQL file returns the same rows as DuckDB over the raw tables."""

from __future__ import annotations

import pytest

from keelson.plans import sql as reference_sql
from keelson.plans.catalog import JOBS
from tests.conftest import duck_for
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_reference_sql(spark, mid_dir, name):
    actual = JOBS[name](spark, mid_dir).toPandas()
    expected = duck_for(mid_dir).execute(reference_sql.load(name)).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_reference_sql_on_dirty_tables(spark, odd_dir, name):
    """The same on tables with extra NULLs, repeated rows and repeated keys."""
    actual = JOBS[name](spark, odd_dir).toPandas()
    expected = duck_for(odd_dir).execute(reference_sql.load(name)).df()
    assert_same_rows(actual, expected)
