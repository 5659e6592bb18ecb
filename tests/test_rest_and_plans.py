"""Fetching with an injected transport, physical plans and approximate queries."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tests import golden
from tickvault.plans import analysis, marts, run, staging
from tickvault.session import configure_session
from tickvault.sources import rest


class FlakyTransport:
    """Made-up service: 'down' never answers, 'busy' is rate limited once, others succeed."""

    calls: dict = {}

    def __call__(self, request):
        coin = request["coin_id"]
        if coin == "down":
            raise TimeoutError("timed out")
        key = (coin, request["source_endpoint"])
        FlakyTransport.calls[key] = FlakyTransport.calls.get(key, 0) + 1
        if coin == "busy" and FlakyTransport.calls[key] == 1:
            return 429, "slow down"
        return 200, '{"prices":[[1704067200000,1.5]]}'


def test_fetch_price_histories_isolates_each_coin(spark):
    coins = spark.createDataFrame([("alpha",), ("down",), ("busy",)], "coin_id string")
    out = rest.fetch_price_histories(coins, FlakyTransport, concurrency=3).collect()
    by_coin = {r["coin_id"]: r for r in out}
    assert len(out) == 3
    assert by_coin["alpha"]["http_status"] == 200 and by_coin["alpha"]["error"] is None
    assert by_coin["down"]["http_status"] is None and "TimeoutError" in by_coin["down"]["error"]
    assert by_coin["busy"]["http_status"] == 429
    assert by_coin["alpha"]["source_endpoint"] == "/coins/alpha/market_chart"
    assert '"days":365' in by_coin["alpha"]["params"]


def test_fetch_retries_retryable_statuses(spark):
    coins = spark.createDataFrame([("busy",), ("down",)], "coin_id string")
    out = rest.fetch_responses(
        rest.history_requests(coins), FlakyTransport, concurrency=1, retries=1, backoff=0
    ).collect()
    busy = sorted((r["attempt"], r["http_status"]) for r in out if r["coin_id"] == "busy")
    assert busy[-1] == (busy[-1][0], 200)
    assert [r["attempt"] for r in out if r["coin_id"] == "down"] == [1, 2]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_staging_needs_no_shuffle(spark):
    configure_session(spark)
    _, _, h = golden.frames(spark)
    text = plan_text(staging.stg_historical_prices(h))
    assert "Exchange" not in text


def test_models_run_without_python(spark):
    configure_session(spark)
    c, m, h = golden.frames(spark)
    for df in (
        staging.stg_coins_list(c),
        staging.stg_market_data(m),
        staging.stg_historical_prices(h),
        marts.dim_coins(c),
        marts.fact_coin_prices(h, m),
        marts.fact_all_snapshots(h, m),
    ):
        text = plan_text(df)
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_fact_shuffles_once(spark):
    configure_session(spark)
    _, m, h = golden.frames(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(marts.fact_coin_prices(h, m))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in text


def test_results_ignore_partitioning(spark):
    configure_session(spark)
    c, m, h = golden.frames(spark)
    one = marts.fact_all_snapshots(h.coalesce(1), m.coalesce(1))
    many = marts.fact_all_snapshots(h.repartition(7), m.repartition(5))
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()),
                                                                 key=repr)


@pytest.fixture(scope="module")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_approx_distinct_within_five_percent(spark, sf01):
    fact = run.fact_all_snapshots(spark, sf01)
    exact = (fact.where(F.col("coin_id").isNotNull() & F.col("price_date").isNotNull())
             .groupBy("price_date").agg(F.count_distinct("coin_id").alias("exact")))
    got = run.approx_distinct_coins_per_day(spark, sf01).join(exact, "price_date")
    worst = got.select(F.max(F.abs(F.col("approx_coins") - F.col("exact")) / F.col("exact"))).first()[0]
    assert got.count() == exact.count() and worst <= 0.05


def test_approx_catalog_size_within_two_percent(spark, sf01):
    entries = run.stg_coins_list(spark, sf01)
    fact = run.fact_all_snapshots(spark, sf01)
    exact = {
        "catalog": entries.where(F.col("coin_id").isNotNull()).select("coin_id").distinct().count(),
        "fact": fact.where(F.col("coin_id").isNotNull()).select("coin_id").distinct().count(),
    }
    got = {r["source"]: r["approx_ids"] for r in run.approx_catalog_size(spark, sf01).collect()}
    assert set(got) == {"catalog", "fact"}
    for source, n in exact.items():
        assert abs(got[source] - n) <= 0.02 * n


def test_approx_quantiles_rank_within_one_percent(spark, sf01):
    points = staging.stg_historical_prices(
        spark.read.parquet(os.path.join(sf01, "historical_prices_raw.parquet"))
    )
    got = {r["coin_id"]: r for r in analysis.approx_price_quantiles(points).collect()}
    prices = (points.where(F.col("coin_id").isNotNull() & F.col("price_usd").isNotNull())
              .groupBy("coin_id").agg(F.sort_array(F.collect_list("price_usd")).alias("p"))
              .collect())
    assert len(got) == len(prices)
    for row in prices:
        values = row["p"]
        n = len(values)
        r = got[row["coin_id"]]
        assert r["n_points"] == n
        for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks, f"{name} of {row['coin_id']} is not one of its prices"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n
