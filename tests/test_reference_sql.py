"""Every query that ships reference SQL returns the same rows as that SQL,
on the smallest tables and on the copy with nulls, repeats and odd keys."""

from __future__ import annotations

import os

import pytest

from roadrisk.plans.catalog import QUERIES
from roadrisk.plans.reference_sql import reference_sql

from helpers import assert_same_rows, duck

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    got = QUERIES[name](spark, base)
    expected = duck(SQL[name], base)
    assert_same_rows(got, expected)
