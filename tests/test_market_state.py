"""current_market_state on made-up snapshots, checked against a brute-force choice.

The snapshots hold a coin quoted in every load, a quote without
last_updated, two quotes with the same quote time in different loads, a coin
listed twice in one page, a NULL id and a load with no load time.
"""

from __future__ import annotations

import datetime as dt
import json

from tickvault.plans import analysis, staging
from tickvault.schemas import ENVELOPE
from tickvault.session import configure_session


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def page(*quotes):
    return json.dumps(list(quotes))


def q(coin, price, updated, **extra):
    return {"id": coin, "symbol": coin and coin[:2], "name": coin, "current_price": price,
            "market_cap": price and price * 10, "total_volume": 1.0,
            "last_updated": updated, **extra}


SNAPSHOTS = [
    (ts("2024-02-01T00:05:00"), None, "/coins/markets", page(
        q("alpha", 10.0, "2024-02-01T00:04:00Z"),
        q("beta", 2.0, "2024-02-01T00:03:00Z"),
        q("beta", 2.5, "2024-02-01T00:03:00Z"),
        q(None, 9.0, "2024-02-01T00:03:00Z"),
    )),
    (ts("2024-02-02T00:05:00"), None, "/coins/markets", page(
        q("alpha", 11.0, "2024-02-02T00:04:00Z"),
        q("beta", 3.0, "2024-02-01T00:03:00Z"),
        q("gamma", 5.0, None),
    )),
    (ts("2024-02-03T00:05:00"), None, "/coins/markets", page(
        q("alpha", 12.0, None),
        q("gamma", 6.0, None),
    )),
    (None, None, "/coins/markets", page(q("alpha", 13.0, "2024-02-02T00:04:00Z"))),
]


def brute_force(rows):
    """Pick each coin's quote by comparing every pair under the documented order."""
    by_coin = {}
    for r in rows:
        if r["coin_id"] is not None:
            by_coin.setdefault(r["coin_id"], []).append(r)

    def key(r):
        def desc_nulls_last(v):
            return (v is not None, v if v is not None else 0)
        return (
            desc_nulls_last(r["last_updated"] and r["last_updated"].timestamp()),
            desc_nulls_last(r["ingested_at"] and r["ingested_at"].timestamp()),
            -r["position"],
            desc_nulls_last(r["current_price"]),
        )

    return {coin: (max(group, key=key), len(group)) for coin, group in by_coin.items()}


def test_current_market_state_matches_brute_force(spark):
    configure_session(spark)
    raw = spark.createDataFrame(SNAPSHOTS, ENVELOPE)
    quotes = staging.stg_market_data_all(raw)
    expected = brute_force(quotes.collect())
    got = {r["coin_id"]: r for r in analysis.current_market_state(quotes).collect()}
    assert set(got) == set(expected) == {"alpha", "beta", "gamma"}
    for coin, (row, n) in expected.items():
        assert got[coin]["n_quotes"] == n
        for column in ("current_price", "last_updated", "ingested_at", "symbol", "market_cap"):
            assert got[coin][column] == row[column], (coin, column)
    assert got["alpha"]["current_price"] == 11.0
    assert got["alpha"]["n_quotes"] == 4
    assert got["beta"]["current_price"] == 3.0
    assert got["gamma"]["current_price"] == 6.0


def test_current_market_state_combines_before_the_shuffle(spark):
    configure_session(spark)
    quotes = staging.stg_market_data_all(spark.createDataFrame(SNAPSHOTS, ENVELOPE))
    text = analysis.current_market_state(quotes)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in text and "partial_count" in text
    assert text.count("Exchange hashpartitioning") == 1
