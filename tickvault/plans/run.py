"""Read-only queries over a landing zone, one function per query.

Each function takes a Spark session and the landing-zone root folder (holding
``coins_list_raw``, ``market_data_raw``, ``historical_prices_raw`` and
``api_responses`` as Parquet tables), pins the session settings and returns
a lazy DataFrame.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import quality
from tickvault.plans import analysis, audits, marts, portfolio, staging, timelines
from tickvault.session import configure_session
from tickvault.sources import responses as R
from tickvault.sources.raw import RawStore


def _store(spark: SparkSession, root: str) -> RawStore:
    configure_session(spark)
    return RawStore(spark, root)


def _raw_tables(s: RawStore) -> dict[str, DataFrame]:
    return {
        "coins_list_raw": s.coins_list_raw,
        "market_data_raw": s.market_data_raw,
        "historical_prices_raw": s.historical_prices_raw,
    }


def _fact(s: RawStore, snapshots: str = "latest") -> DataFrame:
    return marts.fact_prices(s.historical_prices_raw, s.market_data_raw, snapshots)


# ------------------------------------------------------------ staging and marts


def stg_coins_list(spark, root):
    return staging.stg_coins_list(_store(spark, root).coins_list_raw)


def latest_snapshot(spark, root):
    return staging.latest_snapshot(_store(spark, root).market_data_raw)


def stg_market_data(spark, root):
    return staging.stg_market_data(_store(spark, root).market_data_raw)


def stg_market_data_all(spark, root):
    return staging.stg_market_data_all(_store(spark, root).market_data_raw)


def stg_historical_prices(spark, root):
    return staging.stg_historical_prices(_store(spark, root).historical_prices_raw)


def stg_historical_prices_keyed(spark, root):
    return staging.stg_historical_prices_keyed(_store(spark, root).historical_prices_raw)


def dim_coins(spark, root):
    return marts.dim_coins(_store(spark, root).coins_list_raw)


def fact_candidates(spark, root):
    s = _store(spark, root)
    return marts.fact_candidates(s.historical_prices_raw, s.market_data_raw, "latest")


def fact_coin_prices(spark, root):
    return _fact(_store(spark, root), "latest")


def fact_all_snapshots(spark, root):
    return _fact(_store(spark, root), "all")


# ------------------------------------------------------------ analyst queries


def recent_prices(spark, root, coin: str = "zentori", k: int = 10):
    return analysis.recent_prices(_fact(_store(spark, root)), coin, k)


def coin_price_history(spark, root, coin: str = "zentori"):
    return analysis.coin_price_history(_fact(_store(spark, root), "all"), coin)


def latest_days_per_coin(spark, root, k: int = 10):
    return analysis.latest_days_per_coin(_fact(_store(spark, root)), k)


def fact_coverage_gaps(spark, root):
    return analysis.fact_coverage_gaps(_fact(_store(spark, root), "all"))


def price_spikes(spark, root, factor: float = 2.0, max_gap_days: int = 1):
    return analysis.price_spikes(_fact(_store(spark, root), "all"), factor, max_gap_days)


def daily_returns(spark, root):
    return analysis.daily_returns(_fact(_store(spark, root), "all"))


def rolling_volatility_30d(spark, root):
    return analysis.rolling_volatility(_fact(_store(spark, root), "all"), 30)


def daily_top_by_market_cap(spark, root, k: int = 10):
    return analysis.daily_top_by_market_cap(_fact(_store(spark, root), "all"), k)


def market_cap_share(spark, root):
    return analysis.market_cap_share(_fact(_store(spark, root), "all"))


def monthly_close(spark, root):
    return analysis.monthly_close(_fact(_store(spark, root), "all"))


def daily_ohlc(spark, root):
    s = _store(spark, root)
    return analysis.daily_ohlc(staging.stg_historical_prices(s.historical_prices_raw))


def approx_distinct_coins_per_day(spark, root):
    return analysis.approx_distinct_coins_per_day(_fact(_store(spark, root), "all"))


def approx_price_quantiles(spark, root):
    s = _store(spark, root)
    return analysis.approx_price_quantiles(staging.stg_historical_prices(s.historical_prices_raw))


def approx_catalog_size(spark, root):
    s = _store(spark, root)
    return analysis.approx_catalog_size(staging.stg_coins_list(s.coins_list_raw), _fact(s, "all"))


def current_market_state(spark, root):
    return analysis.current_market_state(
        staging.stg_market_data_all(_store(spark, root).market_data_raw)
    )


def stale_quotes(spark, root):
    return analysis.stale_quotes(staging.stg_market_data_all(_store(spark, root).market_data_raw))


def source_precedence_audit(spark, root):
    s = _store(spark, root)
    return analysis.source_precedence_audit(
        marts.fact_candidates_lineage(s.historical_prices_raw, s.market_data_raw, "all")
    )


def backfill_conflicts(spark, root):
    s = _store(spark, root)
    return analysis.backfill_conflicts(staging.stg_historical_prices(s.historical_prices_raw))


def symbol_collisions(spark, root):
    return analysis.symbol_collisions(marts.dim_coins(_store(spark, root).coins_list_raw))


def delisted_coins(spark, root):
    s = _store(spark, root)
    return analysis.delisted_coins(_fact(s, "all"), marts.dim_coins(s.coins_list_raw))


def snapshot_history_loss(spark, root):
    s = _store(spark, root)
    return analysis.snapshot_history_loss(
        marts.fact_candidates_flagged(s.historical_prices_raw, s.market_data_raw)
    )


def catalog_changes(spark, root):
    s = _store(spark, root)
    fetched = s.api_responses.where(R.is_catalog() & (R.usable()))
    return analysis.catalog_changes(
        marts.dim_coins(s.coins_list_raw), marts.dim_coins(R.to_envelope(fetched))
    )


def snapshot_coverage(spark, root):
    s = _store(spark, root)
    raw = s.market_data_raw
    return analysis.snapshot_coverage(
        raw, staging.stg_market_data_all(raw), marts.dim_coins(s.coins_list_raw)
    )


# ------------------------------------------------------------ data checks


def check_unique(spark, root):
    dim = marts.dim_coins(_store(spark, root).coins_list_raw)
    return quality.check_unique(dim, "coin_id")


def check_not_null(spark, root):
    s = _store(spark, root)
    dim = quality.check_not_null("dim_coins", marts.dim_coins(s.coins_list_raw), ["coin_id"])
    fact = quality.check_not_null(
        "fact_coin_prices", _fact(s), ["coin_id", "price_date", "price_usd"]
    )
    return dim.unionByName(fact)


def check_relationships(spark, root):
    s = _store(spark, root)
    orphans = quality.check_relationships(
        _fact(s), "coin_id", marts.dim_coins(s.coins_list_raw), "coin_id"
    )
    return orphans.select("coin_id", "price_date")


def check_unique_combination(spark, root):
    return quality.check_unique_combination(_fact(_store(spark, root)), ["coin_id", "price_date"])


def quality_gate(spark, root):
    """The seven-check report; see tickvault.operators.quality.enforce to fail a run."""
    s = _store(spark, root)
    return quality.quality_report(marts.dim_coins(s.coins_list_raw), _fact(s))


# ------------------------------------------------------------ views over time


def dim_coins_history(spark, root):
    return timelines.dim_coins_history(_store(spark, root).run_responses)


def labelled_prices(spark, root):
    s = _store(spark, root)
    return timelines.labelled_prices(_fact(s, "all"), timelines.dim_coins_history(s.run_responses))


def price_revisions(spark, root):
    s = _store(spark, root)
    return timelines.price_revisions(s.historical_prices_raw, s.market_data_raw)


def market_index(spark, root):
    return timelines.market_index(_fact(_store(spark, root), "all"))


def backfill_plan(spark, root):
    s = _store(spark, root)
    return timelines.backfill_plan(marts.dim_coins(s.coins_list_raw), _fact(s, "all"))


def return_correlations(spark, root):
    return portfolio.return_correlations(_fact(_store(spark, root), "all"))


def portfolio_backtest(spark, root):
    s = _store(spark, root)
    candidates = marts.fact_candidates_lineage(s.historical_prices_raw, s.market_data_raw, "all")
    return portfolio.portfolio_backtest(candidates, portfolio.load_months([s.historical_prices_raw, s.market_data_raw]))


# ------------------------------------------------------------ landing audits


def payload_kinds(spark, root):
    return audits.payload_kinds(_raw_tables(_store(spark, root)))


def raw_landing_audit(spark, root):
    return audits.raw_landing_audit(_raw_tables(_store(spark, root)))


def history_alignment_issues(spark, root):
    return audits.history_alignment_issues(_store(spark, root).historical_prices_raw)


def cast_failures(spark, root):
    s = _store(spark, root)
    fetched = s.api_responses.where(R.is_markets() & (F.col("http_status") == 200))
    return audits.cast_failures(s.market_data_raw, fetched)


def snapshot_field_profile(spark, root):
    return audits.snapshot_field_profile(_store(spark, root).market_data_raw)


def ingest_lag(spark, root):
    s = _store(spark, root)
    return audits.ingest_lag(s.market_data_raw, s.historical_prices_raw)


def history_coverage(spark, root):
    s = _store(spark, root)
    raw = s.historical_prices_raw
    return audits.history_coverage(raw, staging.stg_historical_prices(raw))


def catalog_duplicate_ids(spark, root):
    return audits.catalog_duplicate_ids(staging.stg_coins_list(_store(spark, root).coins_list_raw))


def repair_double_encoded(spark, root):
    return audits.repair_double_encoded(_raw_tables(_store(spark, root)))


# ------------------------------------------------------------ fetched responses


def screen_responses(spark, root):
    return R.screen_responses(_store(spark, root).api_responses)


def backfill_request_status(spark, root):
    return R.backfill_request_status(_store(spark, root).api_responses)
