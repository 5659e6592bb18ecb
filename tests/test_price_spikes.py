"""price_spikes on a made-up fact, checked against a brute-force scan of each series.

Coin 'a' has a one-day spike up, a one-day dip and a move that persists;
coin 'b' has a spike whose neighbours are a week away; coin 'c' has a spike
of exactly the threshold and one NULL and one zero price around it; a NULL
coin and a NULL date are ignored.
"""

from __future__ import annotations

import datetime as dt

from tickvault.plans import analysis
from tickvault.schemas import FACT_SCHEMA
from tickvault.session import configure_session

D = dt.date


def series(coin, start, prices):
    return [
        (coin, start + dt.timedelta(days=i), p, None, None) for i, p in enumerate(prices)
    ]


FACT = (
    series("a", D(2024, 1, 1), [10.0, 10.5, 31.0, 10.2, 10.1, 3.0, 10.0, 10.3, 25.0, 26.0, 25.5])
    + [("b", D(2024, 1, 1), 10.0, None, None), ("b", D(2024, 1, 8), 50.0, None, None),
       ("b", D(2024, 1, 15), 10.0, None, None)]
    + series("c", D(2024, 1, 1), [4.0, 8.0, 4.0, None, 0.0, 4.0, 2.0, 4.0])
    + [(None, D(2024, 1, 2), 99.0, None, None), ("a", None, 99.0, None, None)]
)


def brute_force(rows, factor=2.0, max_gap=1):
    by_coin = {}
    for coin, day, price, _, _ in rows:
        if coin is not None and day is not None and price is not None and price > 0:
            by_coin.setdefault(coin, []).append((day, price))
    out = set()
    for coin, points in by_coin.items():
        points.sort()
        for (d0, p0), (d1, p1), (d2, p2) in zip(points, points[1:], points[2:]):
            if (d1 - d0).days > max_gap or (d2 - d1).days > max_gap:
                continue
            if p1 >= factor * p0 and p1 >= factor * p2:
                out.add((coin, d1, "up"))
            elif p0 >= factor * p1 and p2 >= factor * p1:
                out.add((coin, d1, "down"))
    return out


def test_spikes_match_brute_force(spark):
    configure_session(spark)
    fact = spark.createDataFrame(FACT, FACT_SCHEMA)
    got = {(r["coin_id"], r["price_date"], r["direction"]) for r in
           analysis.price_spikes(fact).collect()}
    assert got == brute_force(FACT)
    assert got == {
        ("a", D(2024, 1, 3), "up"),
        ("a", D(2024, 1, 6), "down"),
        ("c", D(2024, 1, 2), "up"),
        ("c", D(2024, 1, 7), "down"),
    }


def test_wider_gap_admits_distant_neighbours(spark):
    configure_session(spark)
    fact = spark.createDataFrame(FACT, FACT_SCHEMA)
    got = {(r["coin_id"], r["price_date"]) for r in
           analysis.price_spikes(fact, 2.0, 7).collect()}
    assert ("b", D(2024, 1, 8)) in got
    assert {(c, d) for c, d, _ in brute_force(FACT, 2.0, 7)} == got


def test_ratios_describe_the_spike(spark):
    configure_session(spark)
    fact = spark.createDataFrame(FACT, FACT_SCHEMA)
    row = [r for r in analysis.price_spikes(fact).collect() if r["price_date"] == D(2024, 1, 3)][0]
    assert row["prev_price"] == 10.5 and row["next_price"] == 10.2
    assert abs(row["jump_ratio"] - 31.0 / 10.5) < 1e-12
    assert abs(row["revert_ratio"] - 10.2 / 31.0) < 1e-12
