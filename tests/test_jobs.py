"""Load jobs on a small hand-made landing zone.

The fetched responses below are made up for the tests: catalog and snapshot
pages, history bodies, rate-limit and gateway errors, a timeout, a truncated
body and a double-encoded one.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from tests import golden
from tickvault.plans import jobs, marts
from tickvault.schemas import API_RESPONSES
from tickvault.session import configure_session
from tickvault.sources.raw import RawStore

RUN = dt.datetime(2024, 1, 5, 0, 3, tzinfo=dt.timezone.utc)
CATALOG_BODY = '[{"id":"alpha","symbol":"alp","name":"Alpha"},{"id":"omega","symbol":"omg","name":"Omega"}]'
SNAPSHOT_BODY = (
    '[{"id":"alpha","current_price":14,"market_cap":140,"total_volume":6,'
    '"last_updated":"2024-01-05T00:02:00Z"}]'
)
HISTORY_BODY = json.dumps(
    {
        "prices": [[1704326400000, 13.5], [1704412800000, 14.25]],
        "market_caps": [[1704326400000, 135], [1704412800000, 142.5]],
        "total_volumes": [[1704326400000, 5], [1704412800000, 6]],
    }
)


def response(rid, endpoint, body, status=200, coin=None, attempt=1, error=None, minutes=0):
    return (rid, RUN + dt.timedelta(minutes=minutes), endpoint, coin, "{}", attempt, status, body,
            error)


def responses(spark, rows):
    return spark.createDataFrame(rows, API_RESPONSES)


def daily_responses(spark):
    return responses(
        spark,
        [
            response(1, "/coins/list", CATALOG_BODY),
            response(2, "/coins/markets", SNAPSHOT_BODY),
        ],
    )


def history_responses(spark):
    return responses(
        spark,
        [
            response(10, "/coins/list", CATALOG_BODY, minutes=5),
            response(11, "/coins/alpha/market_chart", HISTORY_BODY, coin="alpha"),
            response(12, "/coins/beta/market_chart", "rate limited", status=429, coin="beta",
                     error="HTTP 429"),
            response(13, "/coins/beta/market_chart", HISTORY_BODY.replace("13.5", "2.75"),
                     coin="beta", attempt=2, minutes=1),
            response(14, "/coins/gamma/market_chart", None, status=None, coin="gamma",
                     error="timeout"),
            response(15, "/coins/delta/market_chart", HISTORY_BODY[:40], coin="delta"),
            response(16, "/coins/eps/market_chart", json.dumps(HISTORY_BODY), coin="eps"),
            response(17, "/coins/zeta/market_chart", "<html>bad gateway</html>", status=502,
                     coin="zeta", error="HTTP 502"),
        ],
    )


@pytest.fixture()
def store(spark, scratch_dir):
    configure_session(spark)
    return golden.write_store(spark, os.path.join(scratch_dir, "raw"))


def test_refresh_catalog_replaces_whole_table(spark, store):
    back = jobs.refresh_catalog(spark, store, daily_responses(spark))
    got = [tuple(r) for r in back.collect()]
    assert got == [(RUN.replace(tzinfo=None), None, "/coins/list", CATALOG_BODY)]


def test_failed_catalog_fetch_keeps_old_table(spark, store):
    before = sorted(tuple(r) for r in RawStore(spark, store).coins_list_raw.collect())
    bad = responses(spark, [response(1, "/coins/list", "oops", status=429, error="HTTP 429")])
    with pytest.raises(jobs.FetchFailedError):
        jobs.refresh_catalog(spark, store, bad)
    after = sorted(tuple(r) for r in RawStore(spark, store).coins_list_raw.collect())
    assert after == before


def test_land_market_snapshot_appends_each_run(spark, store):
    n = RawStore(spark, store).market_data_raw.count()
    jobs.land_market_snapshot(spark, store, daily_responses(spark))
    back = jobs.land_market_snapshot(spark, store, daily_responses(spark))
    assert back.count() == n + 2


def test_bad_snapshot_fails_before_writing(spark, store):
    n = RawStore(spark, store).market_data_raw.count()
    bad = responses(spark, [response(2, "/coins/markets", SNAPSHOT_BODY[:30])])
    with pytest.raises(jobs.FetchFailedError):
        jobs.land_market_snapshot(spark, store, bad)
    assert RawStore(spark, store).market_data_raw.count() == n


def test_land_history_responses_isolates_failures_and_is_retry_safe(spark, store, scratch_dir):
    n = RawStore(spark, store).historical_prices_raw.count()
    failures = os.path.join(scratch_dir, "failures.parquet")
    out = jobs.land_history_responses(spark, store, history_responses(spark), failures)
    got = {r["response_id"]: (r["landed"], r["reason"]) for r in out.collect()}
    assert got == {
        11: (True, None),
        12: (False, "http_error"),
        13: (True, None),
        14: (False, "no_response"),
        15: (False, "invalid_json"),
        16: (True, None),
        17: (False, "http_error"),
    }
    assert RawStore(spark, store).historical_prices_raw.count() == n + 3
    assert sorted(r["response_id"] for r in spark.read.parquet(failures).collect()) == [
        12, 14, 15, 17
    ]
    jobs.land_history_responses(spark, store, history_responses(spark))
    assert RawStore(spark, store).historical_prices_raw.count() == n + 3


def test_equal_answers_to_different_requests_all_land(spark, store):
    n = RawStore(spark, store).historical_prices_raw.count()
    run = history_responses(spark)
    later = run.withColumn("response_id", F.col("response_id") + 100)
    for batch in (run, later, run.unionByName(later)):
        jobs.land_history_responses(spark, store, batch)
    assert RawStore(spark, store).historical_prices_raw.count() == n + 6


def test_publish_marts_rerun_replaces(spark, store, scratch_dir):
    marts_root = os.path.join(scratch_dir, "marts")
    jobs.publish_marts(spark, store, marts_root)
    dim, fact = jobs.publish_marts(spark, store, marts_root)
    s = RawStore(spark, store)
    expected = marts.fact_coin_prices(s.historical_prices_raw, s.market_data_raw)
    assert sorted(map(tuple, fact.collect())) == sorted(map(tuple, expected.collect()))
    assert spark.table("fact_coin_prices").count() == expected.count()
    assert spark.table("dim_coins").count() == dim.count() == 4
    assert glob.glob(os.path.join(marts_root, "fact_coin_prices.parquet", "version=*", "price_date=*"))


def test_daily_job_fails_before_writing_on_bad_catalog(spark, store, scratch_dir):
    bad = responses(spark, [response(1, "/coins/list", None, status=None, error="timeout"),
                            response(2, "/coins/markets", SNAPSHOT_BODY)])
    n = RawStore(spark, store).market_data_raw.count()
    with pytest.raises(jobs.FetchFailedError):
        jobs.daily_job(spark, store, bad, os.path.join(scratch_dir, "m"),
                       os.path.join(scratch_dir, "r"))
    assert RawStore(spark, store).market_data_raw.count() == n


def test_merge_backfill_equals_rebuild_and_is_idempotent(spark, store, scratch_dir):
    fact_path = os.path.join(scratch_dir, "fact")
    jobs.seed_stored_fact(spark, store, fact_path, "all")
    merged = jobs.merge_backfill_into_fact(spark, store, history_responses(spark), fact_path)
    got = sorted(map(tuple, merged.collect()), key=repr)
    s = RawStore(spark, store)
    rebuilt = marts.fact_all_snapshots(s.historical_prices_raw, s.market_data_raw)
    assert got == sorted(map(tuple, rebuilt.collect()), key=repr)
    again = jobs.merge_backfill_into_fact(spark, store, history_responses(spark), fact_path)
    assert sorted(map(tuple, again.collect()), key=repr) == got


def test_quarantine_keeps_every_unlandable_response(spark, scratch_dir):
    path = os.path.join(scratch_dir, "quarantine.parquet")
    screened = jobs.quarantine_responses(spark, history_responses(spark), path)
    statuses = {r["response_id"]: r["status"] for r in screened.collect()}
    assert statuses[16] == "double_encoded" and statuses[15] == "malformed"
    kept = {r["response_id"]: r["reason"] for r in spark.read.parquet(path).collect()}
    assert kept == {rid: s for rid, s in statuses.items() if s != "ok"}


def test_unfinished_catalog_version_is_not_read(spark, store):
    jobs.refresh_catalog(spark, store, daily_responses(spark))
    # A write that was killed leaves its folder without the mark of a finished one.
    os.makedirs(os.path.join(store, "coins_list_raw.versions", "000000000002", "_temporary"))
    assert [r["payload"] for r in RawStore(spark, store).coins_list_raw.collect()] == [CATALOG_BODY]
    jobs.refresh_catalog(spark, store, daily_responses(spark))
    assert RawStore(spark, store).coins_list_raw.count() == 1


def test_published_marts_are_found_by_a_new_session(spark, store, scratch_dir):
    _, fact = jobs.publish_marts(spark, store, os.path.join(scratch_dir, "marts"))
    later = spark.newSession()
    assert later.table("fact_coin_prices").count() == fact.count() > 0
    assert later.table("dim_coins").count() == 4


def test_raw_envelope_wraps_and_checks_payloads(spark):
    df = spark.createDataFrame([("alpha", '{"prices":[]}')], "coin string, body string")
    out = jobs.raw_envelope(df, "body", coin_id="coin", source_endpoint="/coins/alpha/market_chart")
    row = out.first()
    assert (row["coin_id"], row["source_endpoint"], row["payload"]) == (
        "alpha", "/coins/alpha/market_chart", '{"prices":[]}'
    )
    assert row["ingested_at"] is not None
    bad = spark.createDataFrame([("x", "{not json")], "coin string, body string")
    with pytest.raises(Exception):
        jobs.raw_envelope(bad, "body").collect()


class RecordedService:
    """Made-up service answering the daily run's two requests."""

    def __call__(self, request):
        if request["source_endpoint"] == "/coins/list":
            return 200, CATALOG_BODY
        if request["source_endpoint"] == "/coins/markets":
            return 200, SNAPSHOT_BODY
        return 404, '{"error":"not found"}'


def test_appended_runs_never_share_a_response_id(spark, scratch_dir):
    from tickvault.sources import rest

    path = os.path.join(scratch_dir, "api_responses.parquet")
    first = jobs.fetch_run(spark, rest.run_requests(spark), RecordedService, path, concurrency=2)
    earlier = {r["response_id"] for r in first.collect()}
    stored = jobs.fetch_run(spark, rest.run_requests(spark), RecordedService, path, concurrency=2)
    ids = [r["response_id"] for r in stored.collect()]
    assert len(ids) == len(set(ids)) == 2 and len(earlier) == 2 and earlier.isdisjoint(ids)
