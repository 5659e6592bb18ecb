"""Streaming jobs: any batching, a restart and a replay give the batch result.

Raw rows land as separate Parquet files in a folder the stream watches.  Each
test runs the stream, lands more files (including a repeated row and an older
snapshot landing late) and runs it again from the same checkpoint, as a
restarted job would.
"""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests import golden
from tickvault.plans import marts, staging
from tickvault.schemas import API_RESPONSES, ENVELOPE
from tickvault.session import configure_session
from tickvault.streaming import increments
from tests.test_jobs import history_responses, daily_responses


def land_files(spark, rows, folder, schema=ENVELOPE):
    """Append each row as its own Parquet file."""
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_increment_equals_all_snapshots_rebuild(spark, scratch_dir):
    configure_session(spark)
    root = golden.write_store(spark, os.path.join(scratch_dir, "raw"))
    snaps = os.path.join(scratch_dir, "landing")
    fact = os.path.join(scratch_dir, "fact")
    ckpt = os.path.join(scratch_dir, "ckpt")
    newest, older = golden.MARKETS[1], golden.MARKETS[0]

    land_files(spark, [newest], snaps)
    increments.stream_daily_increment(spark, root, fact, ckpt, snapshot_path=snaps, max_files=1)
    # Restart: a repeated row and an older snapshot land late.
    land_files(spark, [newest, older], snaps)
    got = increments.stream_daily_increment(spark, root, fact, ckpt, snapshot_path=snaps,
                                            max_files=1)

    c, m, h = golden.frames(spark, markets=[newest, newest, older])
    expected = marts.fact_all_snapshots(h, m)
    assert sorted_rows(got) == sorted_rows(expected)
    assert glob.glob(os.path.join(fact, "version=*", "price_date=*"))


def test_snapshot_staging_is_exactly_once_after_restart(spark, scratch_dir):
    configure_session(spark)
    raw = os.path.join(scratch_dir, "market_data_raw")
    out = os.path.join(scratch_dir, "staged")
    ckpt = os.path.join(scratch_dir, "ckpt")
    land_files(spark, golden.MARKETS[:1], raw)
    increments.stream_snapshot_staging(spark, raw, out, ckpt, max_files=1)
    increments.stream_snapshot_staging(spark, raw, out, ckpt, max_files=1)
    land_files(spark, golden.MARKETS[1:] + golden.MARKETS[1:], raw)
    got = increments.stream_snapshot_staging(spark, raw, out, ckpt, max_files=1)
    expected = staging.stg_market_data_all(spark.read.schema(ENVELOPE).parquet(raw))
    assert sorted_rows(got.select(*expected.columns)) == sorted_rows(expected)
    assert got.count() == 2 + 2 + 2


def test_history_staging_matches_batch_staging(spark, scratch_dir):
    configure_session(spark)
    raw = os.path.join(scratch_dir, "historical_prices_raw")
    out = os.path.join(scratch_dir, "staged")
    ckpt = os.path.join(scratch_dir, "ckpt")
    land_files(spark, golden.HISTORY[:2], raw)
    increments.stream_history_staging(spark, raw, out, ckpt, max_files=1)
    land_files(spark, golden.HISTORY[2:], raw)
    got = increments.stream_history_staging(spark, raw, out, ckpt, max_files=1)
    expected = staging.stg_historical_prices_lineage(spark.read.schema(ENVELOPE).parquet(raw))
    assert sorted_rows(got.select(*expected.columns)) == sorted_rows(expected)


def test_landing_monitor_counts_every_row_in_its_hour(spark, scratch_dir):
    configure_session(spark)
    paths = {}
    for name, rows in (("market_data_raw", golden.MARKETS), ("historical_prices_raw",
                                                             golden.HISTORY)):
        paths[name] = os.path.join(scratch_dir, name)
        land_files(spark, rows[1:], paths[name])
    out = os.path.join(scratch_dir, "counts")
    ckpt = os.path.join(scratch_dir, "ckpt")
    increments.stream_landing_monitor(spark, paths, out, ckpt, max_files=1)
    # Older rows arrive after newer ones and still count in their own hour.
    land_files(spark, golden.MARKETS[:1], paths["market_data_raw"])
    land_files(spark, golden.HISTORY[:1], paths["historical_prices_raw"])
    got = increments.stream_landing_monitor(spark, paths, out, ckpt, max_files=1)
    tagged = None
    for name, path in paths.items():
        df = spark.read.schema(ENVELOPE).parquet(path).select(
            F.lit(name).alias("table_name"), "ingested_at", "coin_id", "payload"
        )
        tagged = df if tagged is None else tagged.unionByName(df)
    expected = increments.landing_counts(tagged)
    assert sorted_rows(got.select(*expected.columns)) == sorted_rows(expected)


def test_response_landing_routes_each_response_once(spark, scratch_dir):
    configure_session(spark)
    incoming = os.path.join(scratch_dir, "responses")
    root = os.path.join(scratch_dir, "landing")
    ckpt = os.path.join(scratch_dir, "ckpt")
    first = [tuple(r) for r in daily_responses(spark).collect()]
    rest = [tuple(r) for r in history_responses(spark).collect()]
    land_files(spark, first, incoming, API_RESPONSES)
    increments.stream_response_landing(spark, incoming, root, ckpt, max_files=1)
    land_files(spark, rest, incoming, API_RESPONSES)
    got = increments.stream_response_landing(spark, incoming, root, ckpt, max_files=2)
    routes = {r["response_id"]: r["destination"] for r in got.collect()}
    assert routes == {
        1: "coins_list_raw", 2: "market_data_raw", 10: "coins_list_raw",
        11: "historical_prices_raw", 12: "quarantine", 13: "historical_prices_raw",
        14: "quarantine", 15: "quarantine", 16: "historical_prices_raw", 17: "quarantine",
    }
    counts = {
        name: spark.read.parquet(os.path.join(root, f"{name}.parquet")).count()
        for name in ("coins_list_raw", "market_data_raw", "historical_prices_raw", "quarantine")
    }
    assert counts == {"coins_list_raw": 2, "market_data_raw": 1, "historical_prices_raw": 3,
                      "quarantine": 4}


def test_fact_is_seeded_again_after_a_killed_seed(spark, scratch_dir):
    configure_session(spark)
    root = golden.write_store(spark, os.path.join(scratch_dir, "raw"))
    fact = os.path.join(scratch_dir, "fact")
    os.makedirs(os.path.join(fact, "_temporary"))
    got = increments.stream_daily_increment(spark, root, fact, os.path.join(scratch_dir, "ckpt"))
    _, m, h = golden.frames(spark)
    assert sorted_rows(got) == sorted_rows(marts.fact_all_snapshots(h, m))
