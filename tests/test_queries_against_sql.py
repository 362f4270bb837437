"""Check that every query with a reference SQL statement returns the same result as that SQL."""

from __future__ import annotations

from functools import partial

import pytest

from fundtrail.queries import sql
from fundtrail.queries.catalog import QUERIES
from tests.support import assert_matches_sql


def check(spark, data_dir: str, name: str) -> None:
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_sample_tables(spark, sample_dir, together, name):
    together(partial(check, spark, sample_dir), name)


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_edge_case_tables(spark, odd_dir, at_scale, together, name):
    together(partial(check, spark, odd_dir), name)
