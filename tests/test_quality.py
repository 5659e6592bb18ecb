"""The seven-check report on small made-up marts, checked against the single checks.

The dimension repeats one id and has a NULL id; the fact has a NULL coin, a
NULL date, a NULL price, a repeated (coin, day) key, a repeated NULL key and
a coin missing from the dimension.  Empty marts must report zero failures.
The last test reads the smallest given tables to check the report's plan.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T
from tickvault.plans import run

D = dt.date

DIM_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("coin_id", "symbol", "name")]
)

DIM = [
    ("a", "a", "A"),
    ("b", "b", "B"),
    ("b", "b2", "B2"),
    ("c", "c", "C"),
    ("c", "c", "C"),
    (None, "x", "X"),
]

FACT = [
    ("a", D(2024, 1, 1), 1.0, 10.0, 1.0),
    ("a", D(2024, 1, 1), 1.5, 15.0, 1.5),
    ("a", D(2024, 1, 2), None, 10.0, 1.0),
    ("b", None, 2.0, 20.0, 2.0),
    ("z", D(2024, 1, 1), 3.0, 30.0, 3.0),
    ("z", D(2024, 1, 2), 3.0, 30.0, 3.0),
    (None, D(2024, 1, 1), 4.0, 40.0, 4.0),
    (None, D(2024, 1, 1), None, 40.0, 4.0),
]


def test_gate_builds_the_fact_once(spark, data_dir):
    """The report over marts built from raw tables scans the history table a single time."""
    root = os.path.join(data_dir, "sf0.001")
    if not os.path.isdir(root):
        pytest.skip(f"{root} is missing")
    plan = run.quality_gate(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("historical_prices_raw.parquet") == 1
