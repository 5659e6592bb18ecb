"""Analyst queries over the marts and staging models.

Every function takes DataFrames and returns a lazy DataFrame.  Per-coin
series work (returns, gaps, volatility) partitions by coin: one coin's fact
rows are bounded by the number of calendar days, so even the hottest coin is
a few thousand rows per task.  Per-day rankings partition by date, bounded by
the number of coins.  Aggregations use partial (map-side) combining, so a
coin holding a large share of the raw points is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.operators.reconcile import top_k_per_key
from tickvault.plans import marts


def recent_prices(fact: DataFrame, coin: str = "zentori", k: int = 10) -> DataFrame:
    """One coin's ``k`` most recent fact rows (undated rows sort last)."""
    return (
        fact.where(F.col("coin_id") == F.lit(coin))
        .orderBy(F.desc_nulls_last("price_date"))
        .limit(k)
        .select("coin_id", "price_date", "price_usd", "market_cap_usd")
    )


def coin_price_history(fact: DataFrame, coin: str = "zentori") -> DataFrame:
    """One coin's whole daily series, in date order, gaps not filled."""
    return fact.where(F.col("coin_id") == F.lit(coin)).orderBy("price_date")


def latest_days_per_coin(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recent rows of every coin, numbered by day_rank."""
    return top_k_per_key(fact, ["coin_id"], [F.desc_nulls_last("price_date")], k, "day_rank")


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("coin_id").isNotNull() & F.col("price_date").isNotNull())


def _by_coin() -> Window:
    return Window.partitionBy("coin_id").orderBy("price_date")


def fact_coverage_gaps(fact: DataFrame) -> DataFrame:
    """Runs of missing calendar days between a coin's consecutive fact dates."""
    prev = F.lag("price_date").over(_by_coin())
    return (
        _dated(fact)
        .select("coin_id", "price_date", prev.alias("prev_date"))
        .where(F.datediff("price_date", "prev_date") > 1)
        .select(
            "coin_id",
            F.date_add("prev_date", 1).alias("gap_start"),
            F.date_sub("price_date", 1).alias("gap_end"),
            (F.datediff("price_date", "prev_date") - 1).cast("int").alias("n_missing"),
        )
    )


def daily_returns(fact: DataFrame) -> DataFrame:
    """Simple return from each coin's previous fact date (gaps not filled)."""
    w = _by_coin()
    rows = _dated(fact).select(
        "coin_id",
        "price_date",
        F.lag("price_date").over(w).alias("prev_date"),
        F.lag("price_usd").over(w).alias("prev_price"),
        "price_usd",
    )
    return rows.where(F.col("prev_date").isNotNull()).select(
        "coin_id",
        "price_date",
        "prev_date",
        "prev_price",
        "price_usd",
        F.when(F.col("prev_price") != 0, F.col("price_usd") / F.col("prev_price") - 1).alias(
            "simple_return"
        ),
        F.datediff("price_date", "prev_date").cast("int").alias("days_apart"),
    )


def price_spikes(fact: DataFrame, factor: float = 2.0, max_gap_days: int = 1) -> DataFrame:
    """Single-day price spikes that revert on the next fact day: likely bad quotes.

    Among each coin's dated fact rows with a positive price, a row is a spike
    when its price is at least ``factor`` times both neighbours' prices (the
    previous and next such rows, each at most ``max_gap_days`` away), or both
    neighbours are at least ``factor`` times its price.  A real move persists,
    so it fails the test on its second day; a one-day bad tick passes it.
    Neighbours further apart than ``max_gap_days`` say nothing about a tick,
    so such rows are never flagged.  The comparisons
    multiply instead of dividing, so the threshold is exact.  The window is
    per coin, bounded by the number of days.
    """
    rows = _dated(fact).where(F.col("price_usd") > 0)
    w = _by_coin()
    framed = rows.select(
        "coin_id",
        F.lag("price_date").over(w).alias("prev_date"),
        F.lag("price_usd").over(w).alias("prev_price"),
        "price_date",
        "price_usd",
        F.lead("price_date").over(w).alias("next_date"),
        F.lead("price_usd").over(w).alias("next_price"),
    )
    f = F.lit(float(factor))
    price, prev, nxt = F.col("price_usd"), F.col("prev_price"), F.col("next_price")
    up = (price >= f * prev) & (price >= f * nxt)
    down = (prev >= f * price) & (nxt >= f * price)
    near = (F.datediff("price_date", "prev_date") <= max_gap_days) & (
        F.datediff("next_date", "price_date") <= max_gap_days
    )
    return framed.where(prev.isNotNull() & nxt.isNotNull() & near & (up | down)).select(
        "coin_id",
        "price_date",
        F.when(up, "up").otherwise("down").alias("direction"),
        "prev_date",
        "prev_price",
        "price_usd",
        "next_date",
        "next_price",
        (price / prev).alias("jump_ratio"),
        (nxt / price).alias("revert_ratio"),
    )


def rolling_volatility(fact: DataFrame, days: int = 30) -> DataFrame:
    """Rolling sample standard deviation of daily log returns over ``days`` days.

    A log return exists for day d when the coin also has a positive price on
    d - 1.  The window is a range over the day number, so missing days shrink
    the count instead of stretching the window.
    """
    positive = _dated(fact).where(F.col("price_usd") > 0)
    w = _by_coin()
    returns = positive.select(
        "coin_id",
        "price_date",
        F.unix_date("price_date").alias("day"),
        F.when(
            F.datediff("price_date", F.lag("price_date").over(w)) == 1,
            F.log(F.col("price_usd") / F.lag("price_usd").over(w)),
        ).alias("log_return"),
    ).where(F.col("log_return").isNotNull())
    window = Window.partitionBy("coin_id").orderBy("day").rangeBetween(-(days - 1), 0)
    n = F.count("log_return").over(window)
    return returns.select(
        "coin_id",
        "price_date",
        n.cast("int").alias("n_returns"),
        F.when(n >= 2, F.stddev_samp("log_return").over(window)).alias("volatility"),
    )


def daily_top_by_market_cap(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest coins by market cap on each date."""
    rows = _dated(fact).where(F.col("market_cap_usd").isNotNull())
    ranked = top_k_per_key(
        rows, ["price_date"], [F.desc("market_cap_usd"), F.asc("coin_id")], k, "cap_rank"
    )
    return ranked.select(
        "price_date",
        F.col("cap_rank").cast("int").alias("cap_rank"),
        "coin_id",
        "market_cap_usd",
        "price_usd",
    )


def market_cap_share(fact: DataFrame) -> DataFrame:
    """Each coin's share of the day's total market cap.

    Day totals are window aggregates over the date, so the rows are shuffled
    once by date; a date holds at most one row per coin.
    """
    rows = _dated(fact).where(F.col("market_cap_usd").isNotNull())
    day = Window.partitionBy("price_date")
    total = F.sum("market_cap_usd").over(day)
    return rows.select(
        "coin_id",
        "price_date",
        "market_cap_usd",
        total.alias("total_cap"),
        F.when(total != 0, F.col("market_cap_usd") / total).alias("share"),
        F.count(F.lit(1)).over(day).alias("n_coins"),
    )


def monthly_close(fact: DataFrame) -> DataFrame:
    """Closing values per coin and calendar month (the month's last fact date)."""
    rows = _dated(fact).withColumn("month", F.trunc("price_date", "month"))
    return rows.groupBy("coin_id", "month").agg(
        F.max("price_date").alias("close_date"),
        F.max_by("price_usd", "price_date").alias("close_price"),
        F.max_by("market_cap_usd", "price_date").alias("market_cap_usd"),
        F.max_by("total_volume_usd", "price_date").alias("total_volume_usd"),
        F.count(F.lit(1)).alias("n_days"),
    )


def daily_ohlc(points: DataFrame) -> DataFrame:
    """Daily open, high, low and close from intraday history points.

    Two aggregation levels: points sharing an instant collapse first (keeping
    the greatest price for open and close), then days are summarised.  Both
    combine map-side, so repeated backfills of one coin cost no extra shuffle.
    """
    rows = points.where(
        F.col("coin_id").isNotNull() & F.col("price_date").isNotNull() & F.col("price_usd").isNotNull()
    )
    instants = rows.groupBy("coin_id", F.col("price_date").alias("instant")).agg(
        F.max("price_usd").alias("top"),
        F.min("price_usd").alias("bottom"),
        F.count(F.lit(1)).alias("n"),
    )
    return instants.groupBy("coin_id", F.to_date("instant").alias("price_date")).agg(
        F.min_by("top", "instant").alias("open"),
        F.max("top").alias("high"),
        F.min("bottom").alias("low"),
        F.max_by("top", "instant").alias("close"),
        F.sum("n").alias("n_points"),
    )


def approx_distinct_coins_per_day(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct coins per day (mergeable sketches)."""
    return (
        _dated(fact)
        .groupBy("price_date")
        .agg(F.approx_count_distinct("coin_id", rsd).alias("approx_coins"))
    )


def approx_price_quantiles(points: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per coin.

    ``percentile_approx`` keeps a mergeable quantile sketch per coin, so a coin
    with a third of all points is summarised per task before the shuffle; the
    rank error is at most n / accuracy.
    """
    rows = points.where(F.col("coin_id").isNotNull() & F.col("price_usd").isNotNull())
    q = F.percentile_approx("price_usd", [0.05, 0.5, 0.95], accuracy)
    return (
        rows.groupBy("coin_id")
        .agg(F.count(F.lit(1)).alias("n_points"), q.alias("q"))
        .select(
            "coin_id",
            "n_points",
            F.col("q")[0].alias("p05"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p95"),
        )
    )


def approx_catalog_size(entries: DataFrame, fact: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct ids in the landed catalog and in the fact."""

    def estimate(df: DataFrame, source: str) -> DataFrame:
        return df.agg(F.approx_count_distinct("coin_id", rsd).alias("approx_ids")).select(
            F.lit(source).alias("source"), F.col("approx_ids").cast("bigint")
        )

    return estimate(entries, "catalog").unionByName(estimate(fact, "fact"))


def _greatest_first(column: str) -> list:
    """Sort-key parts under which a greater value wins and NULL loses."""
    return [F.col(column).isNotNull(), F.col(column)]


def current_market_state(quotes: DataFrame) -> DataFrame:
    """Each coin's most recent quote across every landed snapshot.

    The winner is the quote with the greatest last_updated (NULL last), then
    the greatest ingested_at, the smallest position and the greatest price;
    the remaining measures break any further tie, so the row taken is the
    same on every run.  One grouping by coin yields both the winner (a
    ``max_by`` over a sort-key struct) and the quote count: the quotes are
    parsed once and combined map-side, so a coin quoted in a third of all
    snapshots is reduced before the shuffle.
    """
    rows = quotes.where(F.col("coin_id").isNotNull())
    rank = F.struct(
        *_greatest_first("last_updated"),
        *_greatest_first("ingested_at"),
        -F.col("position"),
        *_greatest_first("current_price"),
        *_greatest_first("market_cap"),
        *_greatest_first("total_volume"),
        *_greatest_first("market_cap_rank"),
        *_greatest_first("symbol"),
        *_greatest_first("name"),
    )
    kept = ("symbol", "name", "current_price", "market_cap", "market_cap_rank", "total_volume",
            "last_updated", "ingested_at")
    best = rows.groupBy("coin_id").agg(
        F.max_by(F.struct(*kept), rank).alias("best"),
        F.count(F.lit(1)).alias("n_quotes"),
    )
    return best.select("coin_id", *[F.col(f"best.{c}").alias(c) for c in kept], "n_quotes")


def stale_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes whose UTC quote day is earlier than their load day."""
    quote_date = F.to_date("last_updated")
    load_date = F.to_date("ingested_at")
    return quotes.where(F.col("last_updated").isNotNull() & (quote_date < load_date)).select(
        "coin_id",
        "ingested_at",
        "position",
        "last_updated",
        quote_date.alias("quote_date"),
        F.datediff(load_date, quote_date).cast("int").alias("days_behind"),
    )


def source_precedence_audit(candidates: DataFrame) -> DataFrame:
    """Days where a snapshot quote overrode history, with the price difference.

    ``candidates`` are fact candidates with lineage.  One aggregation per
    (coin_id, price_date) finds the preferred snapshot candidate, the
    preferred history candidate and the number of history candidates at once
    (``max_by`` over the rule's order, restricted to each source), so the
    candidates are built, scanned and shuffled once.
    """
    keys = ["coin_id", "price_date"]
    rows = candidates.where(F.col("coin_id").isNotNull() & F.col("price_date").isNotNull())
    is_snap = F.col("priority") == 1
    is_hist = F.col("priority") == 2
    key = marts.choice_key()
    per_day = rows.groupBy(*keys).agg(
        F.count_if(is_snap).alias("n_snapshot"),
        F.count_if(is_hist).alias("n_history"),
        F.max_by(F.col("price_usd"), F.when(is_snap, key)).alias("snapshot_price"),
        F.max_by(F.col("price_usd"), F.when(is_hist, key)).alias("history_price"),
    )
    diff = F.abs(F.col("snapshot_price") - F.col("history_price"))
    return per_day.where((F.col("n_snapshot") > 0) & (F.col("n_history") > 0)).select(
        *keys,
        "snapshot_price",
        "history_price",
        diff.alias("abs_diff"),
        F.when(F.col("history_price") != 0, diff / F.abs(F.col("history_price"))).alias(
            "rel_diff"
        ),
        "n_history",
    )


def backfill_conflicts(points: DataFrame) -> DataFrame:
    """Instants reported by several backfills of a coin with different prices."""
    rows = points.where(F.col("coin_id").isNotNull() & F.col("price_usd").isNotNull())
    return (
        rows.groupBy("coin_id", F.col("price_date").alias("price_time"))
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            F.count_distinct("price_usd").alias("n_values"),
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
        )
        .where(F.col("n_values") >= 2)
    )


def symbol_collisions(dim: DataFrame) -> DataFrame:
    """Normalised symbols held by two or more coins, with the sorted ids.

    The id list of one symbol is bounded by the catalog size, not by the
    volume of landed data.
    """
    rows = dim.where(F.col("coin_id").isNotNull() & F.col("symbol").isNotNull()).select(
        F.lower(F.trim("symbol")).alias("symbol"), "coin_id"
    )
    return (
        rows.groupBy("symbol")
        .agg(
            F.count_distinct("coin_id").alias("n_coins"),
            F.array_sort(F.collect_set("coin_id")).alias("coin_ids"),
        )
        .where(F.col("n_coins") >= 2)
    )


def delisted_coins(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per coin, the fact rows whose id is missing from the dimension."""
    ids = dim.select(F.col("coin_id").alias("dim_id")).where(F.col("dim_id").isNotNull())
    orphans = fact.where(F.col("coin_id").isNotNull()).join(
        ids, F.col("coin_id") == F.col("dim_id"), "left_anti"
    )
    summary = orphans.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.max_by("price_usd", "price_date").alias("last_price"),
    )
    variants = ids.groupBy(F.lower(F.trim("dim_id")).alias("norm")).agg(
        F.min("dim_id").alias("case_variant_of")
    )
    return summary.join(
        variants, F.lower(F.trim("coin_id")) == F.col("norm"), "left"
    ).select("coin_id", "n_days", "first_date", "last_date", "last_price", "case_variant_of")


def snapshot_history_loss(flagged: DataFrame) -> DataFrame:
    """Rows of the all-snapshots fact that the newest-only fact lacks or alters.

    ``flagged`` are candidates over every snapshot with ``in_newest`` marking
    those the newest-only fact also sees (see fact_candidates_flagged).  One
    aggregation per (coin_id, price_date), NULL keys grouped, picks both
    facts' winners by the same rule, so history is parsed and shuffled once
    instead of once per fact.
    """
    key = marts.choice_key()
    measures = F.struct("price_usd", "market_cap_usd", "total_volume_usd")
    per_day = flagged.groupBy("coin_id", "price_date").agg(
        F.max_by(measures, key).alias("a"),
        F.max_by(measures, F.when(F.col("in_newest"), key)).alias("b"),
        F.count_if("in_newest").alias("n_newest"),
    )
    same = (
        F.col("a.price_usd").eqNullSafe(F.col("b.price_usd"))
        & F.col("a.market_cap_usd").eqNullSafe(F.col("b.market_cap_usd"))
        & F.col("a.total_volume_usd").eqNullSafe(F.col("b.total_volume_usd"))
    )
    change = F.when(F.col("n_newest") == 0, "missing").when(~same, "changed")
    return per_day.select(
        "coin_id",
        "price_date",
        change.alias("change"),
        F.col("a.price_usd").alias("price_all"),
        F.when(F.col("n_newest") > 0, F.col("b.price_usd")).alias("price_latest"),
    ).where(F.col("change").isNotNull())


def catalog_changes(old_dim: DataFrame, new_dim: DataFrame) -> DataFrame:
    """Coins added, removed or changed in symbol or name between two dimensions."""
    old = old_dim.where(F.col("coin_id").isNotNull()).select(
        "coin_id", F.col("symbol").alias("old_symbol"), F.col("name").alias("old_name"),
        F.lit(True).alias("in_old"),
    )
    new = new_dim.where(F.col("coin_id").isNotNull()).select(
        "coin_id", F.col("symbol").alias("new_symbol"), F.col("name").alias("new_name"),
        F.lit(True).alias("in_new"),
    )
    same = F.col("old_symbol").eqNullSafe(F.col("new_symbol")) & F.col("old_name").eqNullSafe(
        F.col("new_name")
    )
    change = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(~same, "changed")
    )
    return (
        old.join(new, "coin_id", "full")
        .select("coin_id", change.alias("change"), "old_symbol", "new_symbol", "old_name", "new_name")
        .where(F.col("change").isNotNull())
    )


def snapshot_coverage(market_data_raw: DataFrame, quotes: DataFrame, dim: DataFrame) -> DataFrame:
    """Per UTC load day of the snapshots: responses, coins quoted, and how many are catalogued.

    ``quotes`` are the typed quotes of every snapshot (stg_market_data_all).
    n_quoted counts distinct non-NULL quoted ids, n_in_catalog those equal to
    a dimension id, n_not_in_catalog the rest.  The dimension's ids are joined
    as a small deduplicated side; both aggregates combine map-side and meet
    on the load day.
    """
    ids = dim.where(F.col("coin_id").isNotNull()).select(
        F.col("coin_id").alias("dim_id")
    ).distinct()
    flagged = quotes.where(F.col("coin_id").isNotNull()).join(
        ids, F.col("coin_id") == F.col("dim_id"), "left"
    )
    quoted = flagged.groupBy(F.to_date("ingested_at").alias("load_date")).agg(
        F.count_distinct("coin_id").alias("n_quoted"),
        F.count_distinct("dim_id").alias("n_in_catalog"),
    )
    loads = market_data_raw.groupBy(F.to_date("ingested_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_snapshots")
    )
    return loads.join(quoted, "load_date", "left").select(
        "load_date",
        "n_snapshots",
        F.coalesce("n_quoted", F.lit(0)).cast("bigint").alias("n_quoted"),
        F.coalesce("n_in_catalog", F.lit(0)).cast("bigint").alias("n_in_catalog"),
        (F.coalesce("n_quoted", F.lit(0)) - F.coalesce("n_in_catalog", F.lit(0)))
        .cast("bigint")
        .alias("n_not_in_catalog"),
    )
