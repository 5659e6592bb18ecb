"""A small hand-made landing zone with the dirty cases the models must handle.

All values are made up for the tests: a repeated catalog id, a shared symbol,
non-ASCII text, a JSON null and a non-scalar name; two snapshots with a quoted
number, a zone offset that crosses midnight and an unknown member; history
with two points on one day, short and long sibling arrays, a missing array
and an empty price series.
"""

from __future__ import annotations

import datetime as dt

from tickvault.schemas import ENVELOPE


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


CATALOG = [
    (
        ts("2024-01-04T00:04:30Z"),
        None,
        "/coins/list",
        '[{"id":"alpha","symbol":"alp","name":"Alpha"},{"id":"beta","symbol":"bet","name":"Beta"},'
        '{"id":"beta","symbol":"be2","name":"Beta v2"},{"id":"gamma","symbol":"alp","name":"Gämma"},'
        '{"id":"delta","symbol":null,"name":{"en":"Delta"}}]',
    )
]

MARKETS = [
    (
        ts("2024-01-03T00:05:00Z"),
        None,
        "/coins/markets",
        '[{"id":"alpha","current_price":12.5,"market_cap":125,"total_volume":4.5,'
        '"last_updated":"2024-01-03T00:04:00.000Z"},{"id":"gamma","current_price":0.5,'
        '"market_cap":5,"total_volume":0.25,"last_updated":"2024-01-03T00:04:00.000Z"}]',
    ),
    (
        ts("2024-01-04T00:05:00Z"),
        None,
        "/coins/markets",
        '[{"id":"alpha","symbol":"alp","name":"Alpha","current_price":13,"market_cap":130,'
        '"market_cap_rank":1,"total_volume":5,"high_24h":13.5,"low_24h":12,"price_change_24h":0.5,'
        '"price_change_percentage_24h":4.0,"circulating_supply":10,"total_supply":15,'
        '"max_supply":null,"ath":20,"atl":0.1,"last_updated":"2024-01-04T00:04:00.123Z",'
        '"extra":{"x":1}},{"id":"beta","current_price":"2.25","market_cap":22.5,'
        '"total_volume":null,"last_updated":"2024-01-03T01:30:00+02:00"}]',
    ),
]

HISTORY = [
    (
        ts("2024-01-03T09:31:00Z"),
        "alpha",
        "/coins/alpha/market_chart",
        '{"prices":[[1704067200000,10],[1704153600000,11],[1704240000000,12],[1704274200000,12.75]],'
        '"market_caps":[[1704067200000,100],[1704153600000,110],[1704240000000,120],[1704274200000,127.5]],'
        '"total_volumes":[[1704067200000,1],[1704153600000,2],[1704240000000,3],[1704274200000,4]]}',
    ),
    (
        ts("2024-01-03T09:31:01Z"),
        "beta",
        "/coins/beta/market_chart",
        '{"prices":[[1704067200000,2],[1704153600000,2.5]],"market_caps":[[1704153600000,20]],'
        '"total_volumes":[[1704067200000,7],[1704153600000,8],[1704240000000,9]]}',
    ),
    (
        ts("2024-01-03T09:31:02Z"),
        "gamma",
        "/coins/gamma/market_chart",
        '{"prices":[[1704067200000,1.2e-8]],"total_volumes":[]}',
    ),
    (
        ts("2024-01-03T09:31:03Z"),
        "delta",
        "/coins/delta/market_chart",
        '{"prices":[],"market_caps":[[1704067200000,1]],"total_volumes":[]}',
    ),
]


def frames(spark, catalog=None, markets=None, history=None):
    """The three raw tables as DataFrames, defaulting to the golden rows."""
    def make(rows):
        return spark.createDataFrame(rows, ENVELOPE)

    return (
        make(CATALOG if catalog is None else catalog),
        make(MARKETS if markets is None else markets),
        make(HISTORY if history is None else history),
    )


def write_store(spark, root, catalog=None, markets=None, history=None):
    """Write the golden raw tables as a landing zone under ``root``."""
    c, m, h = frames(spark, catalog, markets, history)
    c.write.parquet(f"{root}/coins_list_raw.parquet")
    m.write.parquet(f"{root}/market_data_raw.parquet")
    h.write.parquet(f"{root}/historical_prices_raw.parquet")
    return root
