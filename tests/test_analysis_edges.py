"""Analyst queries on a small made-up fact with the awkward cases.

Coin 'a' has a gap, a zero price and a NULL price; coin 'b' has a single
day; a NULL coin and a NULL date are present and must be ignored where the
queries say so.
"""

from __future__ import annotations

import datetime as dt
import math

from tickvault.plans import analysis
from tickvault.schemas import FACT_SCHEMA
from tickvault.session import configure_session

D = dt.date

FACT = [
    ("a", D(2024, 1, 1), 10.0, 100.0, 1.0),
    ("a", D(2024, 1, 2), 11.0, 110.0, 2.0),
    ("a", D(2024, 1, 5), 0.0, 120.0, 3.0),
    ("a", D(2024, 1, 6), 12.0, None, 4.0),
    ("a", D(2024, 1, 7), None, 130.0, 5.0),
    ("a", D(2024, 2, 3), 14.0, 140.0, None),
    ("b", D(2024, 1, 2), 5.0, 50.0, 0.5),
    (None, D(2024, 1, 2), 7.0, 70.0, 0.7),
    ("b", None, 6.0, 60.0, 0.6),
]


def fact(spark):
    configure_session(spark)
    return spark.createDataFrame(FACT, FACT_SCHEMA)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_daily_returns_skip_gaps_and_zero_prices(spark):
    got = by_key(analysis.daily_returns(fact(spark)), "coin_id", "price_date")
    assert set(got) == {("a", D(2024, 1, d)) for d in (2, 5, 6, 7)} | {("a", D(2024, 2, 3))}
    assert math.isclose(got[("a", D(2024, 1, 2))]["simple_return"], 0.1)
    assert got[("a", D(2024, 1, 5))]["days_apart"] == 3
    assert got[("a", D(2024, 1, 6))]["simple_return"] is None  # previous price is 0
    assert got[("a", D(2024, 1, 7))]["simple_return"] is None  # price is NULL


def test_coverage_gaps(spark):
    got = sorted(tuple(r) for r in analysis.fact_coverage_gaps(fact(spark)).collect())
    assert got == [
        ("a", D(2024, 1, 3), D(2024, 1, 4), 2),
        ("a", D(2024, 1, 8), D(2024, 2, 2), 26),
    ]


def test_rolling_volatility_needs_consecutive_positive_days(spark):
    got = by_key(analysis.rolling_volatility(fact(spark), 30), "coin_id", "price_date")
    # Only 1-2 Jan has two consecutive positive prices.
    assert set(got) == {("a", D(2024, 1, 2))}
    assert got[("a", D(2024, 1, 2))]["n_returns"] == 1
    assert got[("a", D(2024, 1, 2))]["volatility"] is None


def test_rolling_volatility_window_counts_days(spark):
    configure_session(spark)
    rows = [("c", D(2024, 1, 1) + dt.timedelta(days=i), 100.0 * (1.01 ** i), 1.0, 1.0)
            for i in range(40)]
    got = by_key(analysis.rolling_volatility(spark.createDataFrame(rows, FACT_SCHEMA), 30),
                 "price_date")
    assert got[(D(2024, 1, 31),)]["n_returns"] == 30
    assert got[(D(2024, 2, 9),)]["n_returns"] == 30
    assert got[(D(2024, 1, 3),)]["n_returns"] == 2
    assert abs(got[(D(2024, 1, 3),)]["volatility"]) < 1e-12


def test_monthly_close_keeps_nulls_of_the_closing_day(spark):
    got = by_key(analysis.monthly_close(fact(spark)), "coin_id", "month")
    jan = got[("a", D(2024, 1, 1))]
    assert (jan["close_date"], jan["close_price"], jan["market_cap_usd"], jan["n_days"]) == (
        D(2024, 1, 7), None, 130.0, 5
    )
    assert got[("a", D(2024, 2, 1))]["total_volume_usd"] is None
    assert ("b", D(2024, 1, 1)) in got and (None, D(2024, 1, 1)) not in got


def test_market_cap_share_and_top_ranks(spark):
    share = by_key(analysis.market_cap_share(fact(spark)), "coin_id", "price_date")
    day = share[("a", D(2024, 1, 2))]
    assert (day["total_cap"], day["n_coins"]) == (160.0, 2)
    assert math.isclose(day["share"], 110.0 / 160.0)
    assert ("a", D(2024, 1, 6)) not in share  # NULL market cap
    top = analysis.daily_top_by_market_cap(fact(spark), 1).collect()
    assert {(r["price_date"], r["coin_id"], r["cap_rank"]) for r in top} >= {
        (D(2024, 1, 2), "a", 1)
    }
    assert all(r["cap_rank"] == 1 for r in top)


def test_latest_days_rank_null_dates_last(spark):
    got = by_key(analysis.latest_days_per_coin(fact(spark), 2), "coin_id", "day_rank")
    assert got[("b", 1)]["price_date"] == D(2024, 1, 2)
    assert got[("b", 2)]["price_date"] is None
    assert got[("a", 1)]["price_date"] == D(2024, 2, 3)
    assert got[(None, 1)]["price_usd"] == 7.0


def test_recent_prices_filters_one_coin(spark):
    rows = analysis.recent_prices(fact(spark), "a", 3).collect()
    assert [r["price_date"] for r in rows] == [D(2024, 2, 3), D(2024, 1, 7), D(2024, 1, 6)]
    assert analysis.recent_prices(fact(spark), "A", 3).count() == 0
