"""Every query with reference SQL returns exactly what DuckDB returns for it.

Run over the sf0.01 tables and over the small copy with nulls, repeated rows
and repeated keys.  The literal keyed history join grows with the cube of the
number of backfills per coin, so its result is compared on those two small
sets only.
"""

from __future__ import annotations

import os

import pytest

from tests.reference_sql import compare
from tickvault.plans import run
from tickvault.plans.sql import oracle_queries

NAMES = sorted(oracle_queries())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, table_dir, name):
    ok, message = compare(getattr(run, name)(spark, table_dir), oracle_queries()[name], table_dir)
    assert ok, f"{name}: {message}"


def test_every_reference_sql_names_a_query():
    assert NAMES and all(hasattr(run, name) for name in NAMES)
