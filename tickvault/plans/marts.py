"""Marts: the coin dimension and the daily price fact.

The fact reconciles two feeds per coin and UTC day: backfilled history points
and snapshot quotes.  A snapshot beats history; within a source the latest
observation wins; further ties go to the later load, the smaller array
position and finally the greater measures.  The winning row is taken whole,
so its NULL measures are not filled from other rows, and gaps between days
are never filled.

``snapshots="latest"`` reads only the newest snapshot; ``snapshots="all"``
reads every landed snapshot so daily history accumulates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.operators.reconcile import first_per_key, tag_source, union_all
from tickvault.plans import staging
from tickvault.schemas import FACT_COLUMNS

HISTORY_SOURCE = "historical_backfill"
SNAPSHOT_SOURCE = "daily_snapshot"



def fact_order() -> list:
    """Order that decides which candidate of a (coin_id, price_date) group wins."""
    return [
        F.asc("priority"),
        F.desc_nulls_last("observed_at"),
        F.desc_nulls_last("ingested_at"),
        F.asc_nulls_last("position"),
        F.desc_nulls_last("price_usd"),
        F.desc_nulls_last("market_cap_usd"),
        F.desc_nulls_last("total_volume_usd"),
    ]


CANDIDATE_COLUMNS = (*FACT_COLUMNS, "source", "priority", "observed_at")
LINEAGE_COLUMNS = ("ingested_at", "position")


def dim_coins(coins_list_raw: DataFrame) -> DataFrame:
    """One row per distinct catalog id (exact text; entries without id form one group).

    Each id keeps the entry of the newest page, then the smallest position,
    then the smallest page text; symbol and name are taken whole.
    """
    entries = staging.stg_coins_list_lineage(coins_list_raw)
    chosen = first_per_key(
        entries,
        ["coin_id"],
        [F.desc_nulls_last("ingested_at"), F.asc("position"), F.asc("page_order")],
    )
    return chosen.select("coin_id", "symbol", "name")


def history_candidates(historical_prices_raw: DataFrame) -> DataFrame:
    """History points as dated candidates, with lineage."""
    points = staging.stg_historical_prices_lineage(historical_prices_raw)
    return tag_source(
        points.select(
            "coin_id",
            F.to_date("price_date").alias("price_date"),
            "price_usd",
            "market_cap_usd",
            "total_volume_usd",
            F.col("price_date").alias("observed_at"),
            *LINEAGE_COLUMNS,
        ),
        HISTORY_SOURCE,
        2,
    )


def snapshot_candidates(quotes: DataFrame) -> DataFrame:
    """Typed snapshot quotes (with lineage) as dated candidates.

    The date is the UTC day of the quote time, not of the load, so a stale
    quote lands on an older day.
    """
    return snapshot_candidates_with(quotes, ())


def snapshot_candidates_with(quotes: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """snapshot_candidates, carrying the ``keep`` columns of the quotes."""
    return tag_source(
        quotes.select(
            *keep,
            "coin_id",
            F.to_date("last_updated").alias("price_date"),
            F.col("current_price").alias("price_usd"),
            F.col("market_cap").alias("market_cap_usd"),
            F.col("total_volume").alias("total_volume_usd"),
            F.col("last_updated").alias("observed_at"),
            *LINEAGE_COLUMNS,
        ),
        SNAPSHOT_SOURCE,
        1,
    )


def _snapshot_quotes(market_data_raw: DataFrame, snapshots: str) -> DataFrame:
    if snapshots == "latest":
        return staging.stg_market_data_lineage(market_data_raw)
    if snapshots == "all":
        return staging.stg_market_data_all(market_data_raw)
    raise ValueError(f"snapshots must be 'latest' or 'all', not {snapshots!r}")


def fact_candidates_lineage(
    historical_prices_raw: DataFrame, market_data_raw: DataFrame, snapshots: str = "latest"
) -> DataFrame:
    """All candidates with their lineage columns, before the per-day choice."""
    return union_all(
        [
            history_candidates(historical_prices_raw).select(*CANDIDATE_COLUMNS, *LINEAGE_COLUMNS),
            snapshot_candidates(_snapshot_quotes(market_data_raw, snapshots)).select(
                *CANDIDATE_COLUMNS, *LINEAGE_COLUMNS
            ),
        ]
    )


def fact_candidates(
    historical_prices_raw: DataFrame, market_data_raw: DataFrame, snapshots: str = "latest"
) -> DataFrame:
    """History points and snapshot quotes stacked as dated, tagged candidates."""
    return fact_candidates_lineage(historical_prices_raw, market_data_raw, snapshots).select(
        *CANDIDATE_COLUMNS
    )


def choose_daily(candidates: DataFrame) -> DataFrame:
    """Pick the winning candidate of each (coin_id, price_date); keeps lineage.

    The day comes first, so that the rows are sorted as a table stored by day needs them.
    """
    return first_per_key(candidates, ["price_date", "coin_id"], fact_order())


def fact_prices(
    historical_prices_raw: DataFrame, market_data_raw: DataFrame, snapshots: str = "latest"
) -> DataFrame:
    """The daily price fact, one row per (coin_id, price_date)."""
    candidates = fact_candidates_lineage(historical_prices_raw, market_data_raw, snapshots)
    return choose_daily(candidates).select(*FACT_COLUMNS)


def fact_coin_prices(historical_prices_raw: DataFrame, market_data_raw: DataFrame) -> DataFrame:
    """The fact from history and the newest snapshot only."""
    return fact_prices(historical_prices_raw, market_data_raw, "latest")


def fact_all_snapshots(historical_prices_raw: DataFrame, market_data_raw: DataFrame) -> DataFrame:
    """The fact from history and every landed snapshot."""
    return fact_prices(historical_prices_raw, market_data_raw, "all")


def fact_candidates_flagged(historical_prices_raw: DataFrame, market_data_raw: DataFrame
                            ) -> DataFrame:
    """Candidates over every snapshot, with in_newest marking those the
    newest-snapshot fact also sees (all history points and the newest
    snapshot's quotes)."""
    history = history_candidates(historical_prices_raw).select(
        *CANDIDATE_COLUMNS, *LINEAGE_COLUMNS, F.lit(True).alias("in_newest")
    )
    quotes = staging.stg_market_data_flagged(market_data_raw, "in_newest")
    snaps = snapshot_candidates_with(quotes, ("in_newest",))
    return history.unionByName(snaps.select(*CANDIDATE_COLUMNS, *LINEAGE_COLUMNS, "in_newest"))


def choice_key() -> Column:
    """A struct whose greatest value marks the candidate fact_order ranks first.

    Struct comparison puts NULL fields first, so in a greatest-value choice
    NULLs lose; priority and position are negated because smaller wins.
    """
    return F.struct(
        (-F.col("priority")).alias("neg_priority"),
        F.col("observed_at").alias("observed_at"),
        F.col("ingested_at").alias("ingested_at"),
        (-F.col("position")).alias("neg_position"),
        F.col("price_usd").alias("price_usd"),
        F.col("market_cap_usd").alias("market_cap_usd"),
        F.col("total_volume_usd").alias("total_volume_usd"),
    )


CHOICE_TYPE = T.StructType([
    T.StructField("neg_priority", T.IntegerType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("neg_position", T.LongType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("market_cap_usd", T.DoubleType()),
    T.StructField("total_volume_usd", T.DoubleType()),
])
