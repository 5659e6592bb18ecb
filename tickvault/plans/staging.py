"""Staging models: raw envelopes flattened and typed.

Each function takes a raw envelope DataFrame and returns a lazy DataFrame.
Every value is read from the payload as text and cast strictly, so a quoted
number stages like a bare one while text that is not a number fails the job.

The ``*_lineage`` variants keep where each row came from (load time and array
position); the marts use those columns to make every choice repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions import json as J
from tickvault.schemas import MARKET_COLUMNS, MARKET_FIELDS

# ---------------------------------------------------------------- catalog


def member_texts(entries: DataFrame, names: dict[str, str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Members of the objects in column ``entry`` as text, after the columns of ``keep``.

    ``names`` maps column names to members.  Each object is read once, in a step of its own.
    """
    read = entries.select(*keep, "entry", J.members("entry", list(names.values())).alias("read"))
    return read.select(*keep, *[J.member_of("read", key, "entry").alias(name) for name, key in names.items()])


LABEL = {"coin_id": "id", "symbol": "symbol", "name": "name"}


def _catalog_entries(coins_list_raw: DataFrame) -> DataFrame:
    """One row per catalog array element: coin_id, symbol, name."""
    return member_texts(coins_list_raw.select(F.explode(J.root_array("payload")).alias("entry")), LABEL)


def stg_coins_list(coins_list_raw: DataFrame) -> DataFrame:
    """Every entry of every array page: coin_id, symbol, name (repeats kept).

    A page that is not a JSON array (for example one landed double-encoded,
    as a JSON string holding the array text) gives no rows; an element that is
    not an object gives a row of NULLs.
    """
    return _catalog_entries(coins_list_raw)


def stg_coins_list_lineage(coins_list_raw: DataFrame) -> DataFrame:
    """stg_coins_list plus ingested_at, position and page_order.

    page_order numbers the pages in the order of load time and payload, so a choice
    between two pages of one load needs only a number.  The pages are sorted by ranges
    over as many tasks as are set: pages are small when sent and large once read, so
    adaptive execution would leave them all to one task.
    """
    tasks = int(coins_list_raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ("ingested_at", "payload")
    pages = (
        coins_list_raw.select(*order).repartitionByRange(tasks, *order).sortWithinPartitions(*order)
        .withColumn("page_order", F.monotonically_increasing_id())
    )
    entries = pages.select("ingested_at", "page_order", F.posexplode(J.root_array("payload")).alias("position", "entry"))
    lineage = ("ingested_at", "position", "page_order")
    return member_texts(entries, LABEL, lineage).select(*LABEL, "ingested_at", F.col("position").cast("bigint"), "page_order")


# ---------------------------------------------------------------- snapshots


def latest_snapshot_row(market_data_raw: DataFrame) -> DataFrame:
    """The single newest snapshot row (greatest ingested_at, then greatest payload).

    The newest load time is found first from the ``ingested_at`` column alone
    (a scalar subquery); the scan then receives it as a pushed filter, so
    Parquet row groups of older loads are skipped by their statistics and
    only the newest load's payloads are read.  The payload tie-break among
    those is a ``TakeOrderedAndProject``: each task keeps its own best row, so
    no payload is shuffled.  When every load time is NULL the NULL-time rows
    compete, as under a plain descending sort.
    """
    newest_time = market_data_raw.agg(F.max("ingested_at")).scalar()
    return (
        market_data_raw.where(F.col("ingested_at").eqNullSafe(newest_time))
        .orderBy(F.desc("payload"))
        .limit(1)
    )


def latest_snapshot(market_data_raw: DataFrame) -> DataFrame:
    """latest_snapshot_row plus n_elements, the payload array's length."""
    return latest_snapshot_row(market_data_raw).select(
        "ingested_at",
        "source_endpoint",
        "payload",
        F.array_size(J.root_array("payload")).cast("bigint").alias("n_elements"),
    )


def _quotes(snapshots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten snapshot rows to one typed row per quoted coin, with lineage.

    Columns named in ``keep`` are carried from each snapshot row to its quotes.
    """
    entries = snapshots.select("ingested_at", *keep, F.posexplode(J.root_array("payload")).alias("position", "entry"))
    texts = member_texts(entries, {name: key for name, key, _ in MARKET_FIELDS}, ("ingested_at", "position", *keep))
    typed = [J.strict_cast(name, type_name).alias(name) for name, _, type_name in MARKET_FIELDS]
    return texts.select(*typed, "ingested_at", F.col("position").cast("bigint").alias("position"), *keep)


def flag_newest_snapshot(market_data_raw: DataFrame, flag: str = "in_newest") -> DataFrame:
    """Every snapshot row, with ``flag`` true on the row latest_snapshot_row picks.

    The newest row is found with a top-1 (no shuffle) and joined back as a
    one-row broadcast on load time and payload; an identical copy of that row
    is flagged too, which changes no choice made from its quotes.
    """
    newest = latest_snapshot_row(market_data_raw).select(
        "ingested_at", "payload", F.lit(True).alias(flag)
    )
    return market_data_raw.join(F.broadcast(newest), ["ingested_at", "payload"], "left").select(
        *market_data_raw.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag)
    )


def stg_market_data_flagged(market_data_raw: DataFrame, flag: str = "in_newest") -> DataFrame:
    """stg_market_data_all plus a flag marking quotes of the newest snapshot."""
    return _quotes(flag_newest_snapshot(market_data_raw, flag), keep=(flag,))


def stg_market_data_lineage(market_data_raw: DataFrame) -> DataFrame:
    """stg_market_data plus ingested_at and position."""
    return _quotes(latest_snapshot_row(market_data_raw))


def stg_market_data(market_data_raw: DataFrame) -> DataFrame:
    """The newest snapshot's quotes with the seventeen typed market fields.

    Older snapshots are ignored even when the newest one is empty.
    """
    return stg_market_data_lineage(market_data_raw).select(*MARKET_COLUMNS)


def stg_market_data_all(market_data_raw: DataFrame) -> DataFrame:
    """Every landed snapshot's quotes, typed, with ingested_at and position."""
    return _quotes(market_data_raw)


# ---------------------------------------------------------------- history


SERIES = {"price": "prices", "cap": "market_caps", "volume": "total_volumes"}


def history_series(historical_prices_raw: DataFrame) -> DataFrame:
    """coin_id, ingested_at and the three series of each payload, as arrays of pairs in JSON text.

    A series that is missing or not an array is NULL.  Payloads may have any size.
    """
    read = F.from_json("payload", ", ".join(f"{key} array<string>" for key in SERIES.values()), J.STRICT)
    series = historical_prices_raw.select("coin_id", "ingested_at", read.alias("series"))
    return series.select("coin_id", "ingested_at", *[F.col(f"series.{key}").alias(name) for name, key in SERIES.items()])


def _aligned_points(historical_prices_raw: DataFrame) -> DataFrame:
    """One row per price point, with the cap and volume at the same position.

    Alignment is by position within one payload: the sibling arrays' own
    timestamps are ignored, a shorter or missing sibling gives NULL and
    surplus elements are dropped.  Each sibling is cut to the length of
    ``prices`` (a missing one counts as empty) and the three are zipped, so
    the pairing happens inside each row: no join, no shuffle, and a payload
    is never paired with another payload of the same coin.
    """
    sibling = lambda name: F.slice(F.coalesce(name, F.array().cast("array<string>")), 1, F.size("price")).alias(name)
    return history_series(historical_prices_raw).select(
        "coin_id", "ingested_at", F.posexplode(F.arrays_zip("price", sibling("cap"), sibling("volume"))).alias("position", "point")
    )


#: Two numbers in JSON text, as reading a series leaves them.
NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
NUMBER_PAIR = rf"^\[{NUMBER},{NUMBER}\]$"


def pair_parts(pair: str) -> Column:
    """The parts of a pair in JSON text, each as text; NULL if the pair is no array.

    Nearly all pairs are two numbers.  They are split at the comma, which is faster than a
    JSON parser for every pair.
    """
    numbers = F.split(F.expr(f"substring({pair}, 2, length({pair}) - 2)"), ",")
    return F.when(F.col(pair).rlike(NUMBER_PAIR), numbers).otherwise(F.from_json(pair, "array<string>", J.STRICT))


def pair_text(pair: str, index: int) -> Column:
    """Time (0) or value (1) of a pair as text, from the pair in JSON text and its parts in ``<pair>_parts``."""
    return J.scalar_text(f"get({pair}_parts, {index})", pair, f"$[{index}]")


def _typed_points(points: DataFrame) -> DataFrame:
    pairs = points.select("coin_id", "ingested_at", F.col("position").cast("bigint").alias("position"), "point.*")
    parts = pairs.select("*", *[pair_parts(name).alias(f"{name}_parts") for name in SERIES])
    texts = parts.select(
        "coin_id", "ingested_at", "position", pair_text("price", 0).alias("at"), *[pair_text(name, 1).alias(name) for name in SERIES]
    )
    return texts.select(
        "coin_id",
        F.timestamp_millis(J.strict_cast("at", "bigint")).alias("price_date"),
        J.strict_cast("price", "double").alias("price_usd"),
        J.strict_cast("cap", "double").alias("market_cap_usd"),
        J.strict_cast("volume", "double").alias("total_volume_usd"),
        "ingested_at",
        "position",
    )


def stg_historical_prices_lineage(historical_prices_raw: DataFrame) -> DataFrame:
    """stg_historical_prices plus ingested_at and position (index in prices)."""
    return _typed_points(_aligned_points(historical_prices_raw))


def stg_historical_prices(historical_prices_raw: DataFrame) -> DataFrame:
    """Timestamped price, market cap and volume rows, aligned within each payload."""
    return stg_historical_prices_lineage(historical_prices_raw).select(
        "coin_id", "price_date", "price_usd", "market_cap_usd", "total_volume_usd"
    )


def _series(historical_prices_raw: DataFrame, name: str, with_time: bool) -> DataFrame:
    rows = history_series(historical_prices_raw).select("coin_id", F.posexplode(name).alias("idx", "pair"))
    parts = rows.select("*", pair_parts("pair").alias("pair_parts"))
    texts = parts.select("coin_id", F.col("idx").cast("bigint").alias("idx"), pair_text("pair", 1).alias("value"), pair_text("pair", 0).alias("at"))
    cols = ["coin_id", "idx", J.strict_cast("value", "double").alias("value")]
    if with_time:
        cols.append(J.strict_cast("at", "bigint").alias("ts_ms"))
    return texts.select(*cols)


def stg_historical_prices_keyed(historical_prices_raw: DataFrame) -> DataFrame:
    """The literal keyed history staging: siblings joined on (coin_id, index).

    Caps and volumes are attached to prices by two left joins over all
    payloads at once, so a coin landed k times gives up to k cubed rows per
    index and a price can meet another day's cap.  Kept for parity checks;
    stg_historical_prices is the model the marts use.  Each key's caps and
    volumes are joined as arrays and spread out last, so only the result has
    so many rows.  The keys go to as many tasks as are set: the joined tables are
    small, and adaptive execution would leave the whole result to a few tasks.
    """
    key = ["coin_id", "idx"]
    tasks = int(historical_prices_raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prices = _series(historical_prices_raw, "price", with_time=True).select(
        *key, F.timestamp_millis("ts_ms").alias("price_date"), F.col("value").alias("price_usd")
    )
    # In structs, as collect_list leaves out NULLs.
    values = {
        name: _series(historical_prices_raw, name, with_time=False).groupBy(*key).agg(F.collect_list(F.struct("value")).alias(name))
        for name in ("cap", "volume")
    }
    joined = prices.repartition(tasks, *key).join(values["cap"], key, "left").join(values["volume"], key, "left")
    capped = joined.select("coin_id", "price_date", "price_usd", F.explode_outer("cap").alias("cap"), "volume")
    spread = capped.select("coin_id", "price_date", "price_usd", "cap", F.explode_outer("volume").alias("volume"))
    return spread.select(
        "coin_id", "price_date", "price_usd",
        F.col("cap.value").alias("market_cap_usd"), F.col("volume.value").alias("total_volume_usd"),
    )
