"""Choosing the newest snapshot row, and reading only the newest load to do it.

The rows are made up: two loads sharing the newest time (the greater payload
wins), older loads, rows without a load time, and an empty table.  The last
test reads the smallest given tables to check the single-coin report's scans.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tickvault.plans import run, staging
from tickvault.schemas import ENVELOPE
from tickvault.session import configure_session


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def naive(text):
    """The same instant as collected from a UTC session."""
    return dt.datetime.fromisoformat(text)


def row(time, payload):
    return (time, None, "/coins/markets", payload)


def newest(spark, rows):
    configure_session(spark)
    got = staging.latest_snapshot_row(spark.createDataFrame(rows, ENVELOPE)).collect()
    return [(r["ingested_at"], r["payload"]) for r in got]


def test_greatest_time_then_greatest_payload(spark):
    rows = [
        row(ts("2024-03-01T00:00:00"), '[{"id":"z"}]'),
        row(ts("2024-03-02T00:00:00"), '[{"id":"a"}]'),
        row(ts("2024-03-02T00:00:00"), '[{"id":"b"}]'),
        row(None, '[{"id":"zz"}]'),
    ]
    assert newest(spark, rows) == [(naive("2024-03-02T00:00:00"), '[{"id":"b"}]')]


def test_rows_without_load_time_compete_only_among_themselves(spark):
    rows = [row(None, '[{"id":"a"}]'), row(None, '[{"id":"c"}]'), row(None, '[{"id":"b"}]')]
    assert newest(spark, rows) == [(None, '[{"id":"c"}]')]


def test_empty_table_has_no_newest_row(spark):
    assert newest(spark, []) == []


def test_scan_skips_older_loads(spark, scratch_dir):
    configure_session(spark)
    path = os.path.join(scratch_dir, "market_data_raw.parquet")
    rows = [row(ts(f"2024-03-0{d}T00:00:00"), f'[{{"id":"c{d}"}}]') for d in range(1, 6)]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(path)
    df = staging.latest_snapshot_row(spark.read.schema(ENVELOPE).parquet(path))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualNullSafe(ingested_at,ScalarSubquery" in text
    assert [r["payload"] for r in df.collect()] == ['[{"id":"c5"}]']


def test_one_coin_query_prunes_both_scans(spark, data_dir):
    """The single-coin report reads one coin's history and the newest snapshot load only."""
    root = os.path.join(data_dir, "sf0.001")
    if not os.path.isdir(root):
        pytest.skip(f"{root} is missing")
    text = run.recent_prices(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(coin_id,zentori)" in text
    assert "EqualNullSafe(ingested_at,ScalarSubquery" in text
