"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from wxverify import jobs
from wxverify.reference_sql import reference_sql

from .conftest import assert_same_rows, data_dir, duck_rows, duck_views, spark_rows

ORDERED = {"preview_head", "preview_tail", "sort_observations"}
SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, duck, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    want, columns = duck_rows(duck, SQL[name])
    assert df.columns == columns
    assert_same_rows(spark_rows(df), want, ordered=name in ORDERED)


@pytest.fixture(scope="module")
def odd_duck():
    return duck_views(data_dir("odd"))


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_dirty_tables(spark, odd_duck, name):
    """The same comparison on a copy of the tables with extra NULLs, repeated rows and repeated keys."""
    df = getattr(jobs, name)(spark, data_dir("odd"))
    want, _ = duck_rows(odd_duck, SQL[name])
    assert_same_rows(spark_rows(df), want, ordered=name in ORDERED)
