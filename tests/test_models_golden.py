"""Staging and mart models on the hand-made golden landing zone."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tests import golden
from tickvault.plans import marts, staging
from tickvault.session import configure_session

D = dt.date


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_staging_row_counts(spark):
    configure_session(spark)
    c, m, h = golden.frames(spark)
    assert staging.stg_coins_list(c).count() == 5
    assert staging.stg_market_data(m).count() == 2
    assert staging.stg_historical_prices(h).count() == 7
    assert staging.stg_market_data_all(m).count() == 4


def test_stg_coins_list_reads_text_and_nulls(spark):
    configure_session(spark)
    c, _, _ = golden.frames(spark)
    got = {tuple(r) for r in staging.stg_coins_list(c).collect()}
    assert ("delta", None, None) in got
    assert ("gamma", "alp", "Gämma") in got


def test_dim_coins(spark):
    configure_session(spark)
    c, _, _ = golden.frames(spark)
    got = rows(marts.dim_coins(c), ["coin_id"])
    assert got == [
        ("alpha", "alp", "Alpha"),
        ("beta", "bet", "Beta"),
        ("delta", None, None),
        ("gamma", "alp", "Gämma"),
    ]


def test_stg_market_data_types_and_offsets(spark):
    configure_session(spark)
    _, m, _ = golden.frames(spark)
    got = {r["coin_id"]: r for r in staging.stg_market_data(m).collect()}
    assert got["beta"]["current_price"] == 2.25
    assert got["beta"]["last_updated"] == dt.datetime(2024, 1, 2, 23, 30)
    assert got["alpha"]["market_cap_rank"] == 1
    assert got["alpha"]["max_supply"] is None
    assert got["alpha"]["atl"] == 0.1


def test_fact_coin_prices_latest(spark):
    configure_session(spark)
    _, m, h = golden.frames(spark)
    got = rows(marts.fact_coin_prices(h, m), ["coin_id", "price_date"])
    assert got == [
        ("alpha", D(2024, 1, 1), 10.0, 100.0, 1.0),
        ("alpha", D(2024, 1, 2), 11.0, 110.0, 2.0),
        ("alpha", D(2024, 1, 3), 12.75, 127.5, 4.0),
        ("alpha", D(2024, 1, 4), 13.0, 130.0, 5.0),
        ("beta", D(2024, 1, 1), 2.0, 20.0, 7.0),
        ("beta", D(2024, 1, 2), 2.25, 22.5, None),
        ("gamma", D(2024, 1, 1), 1.2e-08, None, None),
    ]


def test_fact_all_snapshots(spark):
    configure_session(spark)
    _, m, h = golden.frames(spark)
    got = rows(marts.fact_all_snapshots(h, m), ["coin_id", "price_date"])
    assert got == [
        ("alpha", D(2024, 1, 1), 10.0, 100.0, 1.0),
        ("alpha", D(2024, 1, 2), 11.0, 110.0, 2.0),
        ("alpha", D(2024, 1, 3), 12.5, 125.0, 4.5),
        ("alpha", D(2024, 1, 4), 13.0, 130.0, 5.0),
        ("beta", D(2024, 1, 1), 2.0, 20.0, 7.0),
        ("beta", D(2024, 1, 2), 2.25, 22.5, None),
        ("gamma", D(2024, 1, 1), 1.2e-08, None, None),
        ("gamma", D(2024, 1, 3), 0.5, 5.0, 0.25),
    ]


def test_history_landed_twice_changes_nothing(spark):
    configure_session(spark)
    _, m, h = golden.frames(spark, history=golden.HISTORY + golden.HISTORY[:1])
    assert staging.stg_historical_prices(h).where("coin_id = 'alpha'").count() == 8
    assert staging.stg_historical_prices_keyed(h).where("coin_id = 'alpha'").count() == 32
    _, m1, h1 = golden.frames(spark)
    a = rows(marts.fact_coin_prices(h, m), ["coin_id", "price_date"])
    b = rows(marts.fact_coin_prices(h1, m1), ["coin_id", "price_date"])
    assert a == b


def test_empty_newest_snapshot_has_no_fallback(spark):
    configure_session(spark)
    newest_empty = golden.MARKETS + [
        (golden.ts("2024-01-05T00:05:00Z"), None, "/coins/markets", "[]")
    ]
    _, m, h = golden.frames(spark, markets=newest_empty)
    assert staging.stg_market_data(m).count() == 0
    assert marts.fact_coin_prices(h, m).count() == 6


def test_keyed_and_aligned_history_agree_with_one_payload_per_coin(spark):
    """With one backfill per coin, the literal keyed join pairs exactly what alignment pairs.

    The golden history has one payload per coin, with a shorter, a longer and a
    missing sibling array and an empty price series.
    """
    configure_session(spark)
    _, _, h = golden.frames(spark)
    order = ["coin_id", "price_date"]
    assert rows(staging.stg_historical_prices(h), order) == rows(
        staging.stg_historical_prices_keyed(h), order
    )


def test_keyed_history_pairs_every_backfill_and_uses_every_task(spark):
    """Three backfills of one coin and one without a coin; prices and caps are made up for the test."""
    configure_session(spark)
    series = lambda k, scale: [[1_700_000_000_000 + i, None if (k, i) == (1, 0) else scale * k + i] for i in range(40)]
    payloads = [json.dumps({"prices": series(k, 100), "market_caps": series(k, 1000), "total_volumes": series(k, 10)[:39]}) for k in range(3)]
    landed = golden.ts("2024-01-05T00:05:00Z")
    history = [(landed, "alpha", "x", p) for p in payloads] + [(landed, None, "x", payloads[0])]
    got = staging.stg_historical_prices_keyed(golden.frames(spark, history=history)[2])
    value = lambda k, i, scale: None if (k, i) == (1, 0) else float(scale * k + i)
    expected = [
        ("alpha", value(a, i, 100), value(b, i, 1000), value(c, i, 10) if i < 39 else None)
        for i in range(40) for a in range(3) for b in range(3) for c in (range(3) if i < 39 else [0])
    ] + [(None, float(i), None, None) for i in range(40)]
    found = got.select("coin_id", "price_usd", "market_cap_usd", "total_volume_usd").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert got.select(F.spark_partition_id()).distinct().count() == tasks
