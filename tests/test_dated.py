"""Stored facts that follow the raw tables day by day, on made-up prices."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tickvault.operators.reconcile import first_per_key
from tickvault.plans import marts
from tickvault.schemas import FACT_SCHEMA
from tickvault.sources import dated
from tickvault.sources.raw import RawStore

START = dt.datetime(2024, 1, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def rebuilt(spark, store):
    raw = RawStore(spark, store)
    return rows(marts.fact_coin_prices(raw.historical_prices_raw, raw.market_data_raw))


def folders(path):
    return set(glob.glob(f"{path}/version=*/price_date=*"))


def test_a_choice_within_days_sends_rows_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    table = spark.createDataFrame([("a", START.date(), float(n), None, None) for n in range(3)], FACT_SCHEMA)
    chosen = []

    def choose(rows):
        chosen.append(first_per_key(rows, ["price_date", "coin_id"], [F.desc("price_usd")]))
        return chosen[0]

    dated.replace_days(spark, path, table, None, choose=choose)
    assert [r["price_usd"] for r in dated.read_days(spark, path, FACT_SCHEMA).collect()] == [2.0]
    assert chosen[0]._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_days_are_replaced_whole(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    day = lambda n: dt.date(2024, 1, n)
    table = lambda *keys: spark.createDataFrame([(c, d and day(d), 1.0, None, None) for c, d in keys], FACT_SCHEMA)
    assert dated.read_days(spark, path, FACT_SCHEMA).count() == 0
    dated.replace_days(spark, path, table(("a", 1), ("a", 2), ("b", 2), ("a", None)), None)
    dated.replace_days(spark, path, table(("c", 2), ("c", None)), {day(1), day(2), None})
    read = lambda days=None: {tuple(r)[:2] for r in dated.read_days(spark, path, FACT_SCHEMA, days).collect()}
    assert read() == {("c", day(2)), ("c", None)}
    assert read({day(1), None}) == {("c", None)}
    dated.replace_days(spark, path, table(("d", 4)), {day(4)})
    assert read() == {("c", day(2)), ("c", None), ("d", day(4))}
    assert [os.path.basename(f) for f in dated.superseded(spark, path)] == ["version=1"]
