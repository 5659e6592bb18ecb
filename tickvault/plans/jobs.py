"""Load jobs: land fetched responses, rebuild and publish the marts, check them.

The jobs act on a landing zone (``root``) holding the raw tables and on a
marts folder.  Fetched responses arrive as a DataFrame in the fetched-response
schema (see tickvault.schemas.API_RESPONSES).

* refresh_catalog replaces the catalog; a failed catalog response stops the
  run before anything is written.
* land_market_snapshot appends snapshot responses.
* land_history_responses appends each usable history response and reports
  each unusable one; a retried run lands nothing twice.
* publish_marts stores the dimension and the date-partitioned fact, of which it
  rewrites only the days that can change.
* daily_job and backfill_job chain these and finish with the quality gate,
  which fails the run after publishing.
* merge_backfill_into_fact upserts new history into a stored all-snapshots
  fact, rewriting only the dates it touches.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tickvault.operators import quality
from tickvault.plans import audits, marts, staging
from tickvault.schemas import API_RESPONSES, ENVELOPE, FACT_COLUMNS, FACT_SCHEMA, RAW_TABLES
from tickvault.session import configure_session
from tickvault.sources import dated, landing, rest
from tickvault.sources import responses as R
from tickvault.sources.raw import RawStore, current_path, data_files, read_table, table_path

DIM_SCHEMA_NAME = "dim_coins"
FACT_NAME = "fact_coin_prices"
HISTORY = "historical_prices_raw"


class FetchFailedError(RuntimeError):
    """A catalog or snapshot response was unusable; nothing was written."""


def _require_usable(responses: DataFrame, what: str) -> None:
    """Fail when any response lacks status 200 or a valid-JSON body.

    One aggregate row is brought to the driver, whatever the batch size.
    """
    bad = responses.agg(F.count_if(~R.usable()).alias("bad"), F.count(F.lit(1)).alias("n")).first()
    if bad["bad"]:
        raise FetchFailedError(f"{bad['bad']} of {bad['n']} {what} responses are unusable")


def refresh_catalog(spark: SparkSession, root: str, responses: DataFrame) -> DataFrame:
    """Replace coins_list_raw with the run's catalog pages and read it back."""
    configure_session(spark)
    pages = responses.where(R.is_catalog())
    _require_usable(pages, "catalog")
    landing.replace_table(
        spark, landing.as_envelope(R.to_envelope(pages).withColumn("coin_id", F.lit(None))),
        root, "coins_list_raw",
    )
    return RawStore(spark, root).coins_list_raw


def land_market_snapshot(spark: SparkSession, root: str, responses: DataFrame) -> DataFrame:
    """Append the run's snapshot responses to market_data_raw and read it back.

    Any unusable snapshot response fails the job before writing.  Running
    twice appends twice, like any append-only load.
    """
    configure_session(spark)
    snaps = responses.where(R.is_markets())
    _require_usable(snaps, "snapshot")
    landing.append_rows(R.to_envelope(snaps).withColumn("coin_id", F.lit(None)), root,
                        "market_data_raw")
    return RawStore(spark, root).market_data_raw


LANDED = "landed_responses"
LANDED_SCHEMA = T.StructType([T.StructField("response_id", T.LongType())])


def land_history_responses(
    spark: SparkSession, root: str, responses: DataFrame, failures_path: str | None = None
) -> DataFrame:
    """Land each usable history response alone; report every response.

    Returns one row per history response (response_id, coin_id, landed,
    reason).  Ids of landed responses are kept in a table of their own, so a retry
    lands nothing twice, while equal answers to different requests all land.  Ids must
    be unique across runs.  Unusable responses are written to ``failures_path`` when given.
    """
    configure_session(spark)
    history = responses.where(R.is_history())
    landed = read_table(spark, root, LANDED, LANDED_SCHEMA)
    fresh = history.where(R.usable()).join(landed, "response_id", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch = fresh.agg(F.count(F.lit(1)).alias("n"), F.hex(F.bit_xor(F.xxhash64("response_id"))).alias("ids")).first()
        if batch["n"]:
            # Named for its ids: a run cut short finds the batch again and moves what is left of it.
            staged = f"{root.rstrip('/')}/_batches/{HISTORY}-{batch['n']}-{batch['ids']}"
            landing.land_once(landing.in_landing_order(R.to_envelope(fresh)), f"{staged}/rows", root, HISTORY)
            landing.land_once(fresh.select("response_id"), f"{staged}/ids", root, LANDED)
    finally:
        fresh.unpersist()
    outcomes = R.history_outcomes(history)
    if failures_path:
        history.join(outcomes.where(~F.col("landed")).select("response_id", "reason"),
                     "response_id").write.mode("overwrite").parquet(failures_path)
    return outcomes


# A published fact row keeps its best history candidate, so that a snapshot's quotes can be
# taken back when a newer snapshot replaces them.
PUBLISHED_FACT = T.StructType([*FACT_SCHEMA.fields, T.StructField("history", marts.CHOICE_TYPE)])
SNAPSHOT_DAYS, HISTORY_FILES = "snapshot days", "history files"


def update_fact(spark: SparkSession, root: str, fact_path: str) -> None:
    """Bring the stored fact up to date with the raw tables.

    Only days whose winner can change are read and written: those of history files that
    weren't taken in yet, of the newest snapshot, and of the snapshot it replaces.  The
    result equals a rebuild.  It is one if a file taken in before is gone.
    """
    files = data_files(spark, current_path(spark, root, HISTORY))
    before = dated.newest_commit(spark, fact_path)
    if before and not (HISTORY_FILES in before.notes and set(before.notes[HISTORY_FILES]) <= set(files)):
        before = None
    new = sorted(set(files).difference(before.notes[HISTORY_FILES] if before else ()))
    fresh = marts.snapshot_candidates(staging.stg_market_data_lineage(RawStore(spark, root).market_data_raw))
    if new:
        fresh = fresh.unionByName(marts.history_candidates(spark.read.schema(ENVELOPE).parquet(*new)))
    fresh = fresh.select("coin_id", "price_date", marts.choice_key().alias("candidate")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quoted = dated.days_of(fresh.where("candidate.neg_priority = -1"))
        days = None
        if before:
            replaced = {None if d == "" else date.fromisoformat(d) for d in before.notes[SNAPSHOT_DAYS]}
            days = quoted | replaced | (dated.days_of(fresh) if new else set())
            stored = dated.read_days(spark, fact_path, PUBLISHED_FACT, days).where("history IS NOT NULL")
            fresh_and_stored = fresh.unionByName(stored.select("coin_id", "price_date", F.col("history").alias("candidate")))
        else:
            fresh_and_stored = fresh
        best = fresh_and_stored.groupBy("coin_id", "price_date").agg(
            F.max("candidate").alias("best"), F.max(F.when(F.col("candidate.neg_priority") == -2, F.col("candidate"))).alias("history")
        )
        rows = best.select("coin_id", "price_date", *[f"best.{m}" for m in FACT_COLUMNS[2:]], "history")
        notes = {HISTORY_FILES: files, SNAPSHOT_DAYS: ["" if d is None else str(d) for d in quoted]}
        dated.replace_days(spark, fact_path, rows, days, notes)
    finally:
        fresh.unpersist()


def publish_marts(spark: SparkSession, root: str, marts_root: str) -> tuple[DataFrame, DataFrame]:
    """Store dim_coins and fact_coin_prices (by price_date) and publish them by name.

    Each name stands for one complete version and moves to the next when that is written.
    A rerun replaces rows and adds none.  Returns the stored tables, read by name.
    """
    configure_session(spark)
    dim, fact_path = marts.dim_coins(RawStore(spark, root).coins_list_raw), table_path(marts_root, FACT_NAME)
    with ThreadPoolExecutor(1) as beside:  # neither mart needs the other
        stored = beside.submit(landing.write_mart, dim, marts_root, DIM_SCHEMA_NAME)
        update_fact(spark, root, fact_path)
        dated.publish(spark, fact_path, FACT_NAME, FACT_SCHEMA)
        stored.result()
    return spark.table(DIM_SCHEMA_NAME), spark.table(FACT_NAME)


def check_and_report(
    spark: SparkSession, dim: DataFrame, fact: DataFrame, report_path: str, output: DataFrame
) -> DataFrame:
    """Write the seven-check report, then fail if any check failed."""
    quality.enforce(spark, quality.quality_report(dim, fact), report_path, output)
    return output


def daily_job(
    spark: SparkSession, root: str, responses: DataFrame, marts_root: str, report_path: str
) -> DataFrame:
    """Replace the catalog, append the snapshot, rebuild, publish and check.

    A failed catalog response, or a snapshot that arrived with status 200 but
    isn't JSON, fails the run before any write.  Every snapshot response with
    status 200 is appended; other statuses leave the day without one.  Returns the published fact; a failed
    check raises QualityGateError (carrying the report and the fact) after
    publishing, and nothing is rolled back.
    """
    configure_session(spark)
    _require_usable(responses.where(R.is_catalog()), "catalog")
    snaps = responses.where(R.is_markets() & (F.col("http_status") == 200))
    _require_usable(snaps, "snapshot")
    refresh_catalog(spark, root, responses)
    landing.append_rows(R.to_envelope(snaps).withColumn("coin_id", F.lit(None)), root,
                        "market_data_raw")
    dim, fact = publish_marts(spark, root, marts_root)
    return check_and_report(spark, dim, fact, report_path, fact)


def backfill_job(
    spark: SparkSession,
    root: str,
    responses: DataFrame,
    marts_root: str,
    report_path: str,
    failures_path: str,
) -> DataFrame:
    """Replace the catalog, land usable history, record failures, rebuild, publish, check."""
    configure_session(spark)
    _require_usable(responses.where(R.is_catalog()), "catalog")
    refresh_catalog(spark, root, responses)
    land_history_responses(spark, root, responses, failures_path)
    dim, fact = publish_marts(spark, root, marts_root)
    return check_and_report(spark, dim, fact, report_path, fact)


# ---------------------------------------------------------------- stored fact

# Columns kept in a stored fact besides the five published ones: the choice
# rule's inputs, so later merges pick winners exactly as a rebuild would.
STORED_FACT_COLUMNS = (*FACT_COLUMNS, "source", "priority", "observed_at", "ingested_at",
                       "position")


STORED_FACT_SCHEMA = T.StructType(
    [
        *FACT_SCHEMA.fields,
        T.StructField("source", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("position", T.LongType()),
    ]
)


def choose_stored(candidates: DataFrame) -> DataFrame:
    """The winner of each (coin_id, price_date), as a stored fact keeps it."""
    return marts.choose_daily(candidates).select(*STORED_FACT_COLUMNS)


def write_stored_fact(candidates: DataFrame, fact_path: str) -> None:
    """Choose per (coin_id, price_date) and store the winners by price_date."""
    dated.replace_days(candidates.sparkSession, fact_path, choose_stored(candidates), None)


def read_stored_fact(spark: SparkSession, fact_path: str, with_lineage: bool = False) -> DataFrame:
    """Read a stored fact; the five published columns unless lineage is asked for."""
    cols = STORED_FACT_COLUMNS if with_lineage else FACT_COLUMNS
    return dated.read_days(spark, fact_path, STORED_FACT_SCHEMA).select(*cols)


def merge_candidates(spark: SparkSession, candidates: DataFrame, fact_path: str) -> None:
    """Upsert candidates into a stored fact, rewriting only the days they touch.

    The best candidates are unioned with the stored winners of those days and the
    choice rule is applied again, where each day is written.  The merged days take
    the place of the old ones all at once (see sources.dated), so a merge that was
    cut short changes nothing and can be repeated.  Merging the same candidates
    twice changes nothing either.
    """
    candidates = choose_stored(candidates.select(*STORED_FACT_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if days := dated.days_of(candidates):
            touched = dated.read_days(spark, fact_path, STORED_FACT_SCHEMA, days).select(*STORED_FACT_COLUMNS)
            dated.replace_days(spark, fact_path, touched.unionByName(candidates), days, choose=choose_stored)
    finally:
        candidates.unpersist()


def seed_stored_fact(spark: SparkSession, root: str, fact_path: str, snapshots: str = "all") -> None:
    """Build a stored fact from the raw tables of ``root``."""
    configure_session(spark)
    store = RawStore(spark, root)
    write_stored_fact(
        marts.fact_candidates_lineage(store.historical_prices_raw, store.market_data_raw,
                                      snapshots),
        fact_path,
    )


def merge_backfill_into_fact(
    spark: SparkSession, root: str, responses: DataFrame, fact_path: str
) -> DataFrame:
    """Land usable history responses and upsert their points into a stored fact.

    Returns the stored fact read back (five columns).  The landed rows are
    exactly the usable responses; their staged points are merged by the
    fact's choice rule, so the result equals a full all-snapshots rebuild.
    """
    configure_session(spark)
    land_history_responses(spark, root, responses)
    usable = responses.where(R.is_history() & R.usable())
    new_points = marts.history_candidates(landing.as_envelope(R.to_envelope(usable)))
    merge_candidates(spark, new_points.select(*STORED_FACT_COLUMNS), fact_path)
    return read_stored_fact(spark, fact_path)


# ---------------------------------------------------------------- fetching


def _next_response_id(spark: SparkSession, responses_path: str) -> int:
    """One more than the greatest stored response_id; 0 for a new table."""
    try:
        stored = spark.read.schema(API_RESPONSES).parquet(responses_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return 0
        raise
    greatest = stored.agg(F.max("response_id")).first()[0]
    return 0 if greatest is None else greatest + 1


def fetch_run(
    spark: SparkSession,
    requests: DataFrame,
    make_transport: rest.TransportFactory,
    responses_path: str,
    concurrency: int = 8,
    retries: int = 0,
) -> DataFrame:
    """Fetch a run's requests and store the responses once, then read this run's back.

    A fetch is not repeatable, so its result is written before anything uses
    it: landing, screening and retries all read the stored responses.  Each
    attempt gets a response_id above every id already stored at
    ``responses_path``, so runs appended to one table never share an id and
    the route log can tell a replay from a new response.  (One value, the
    stored maximum, is brought to the driver.)
    """
    configure_session(spark)
    base = _next_response_id(spark, responses_path)
    fetched = rest.fetch_responses(requests, make_transport, concurrency, retries)
    stored = fetched.select(
        (F.lit(base) + F.monotonically_increasing_id()).alias("response_id"),
        *[c for c in API_RESPONSES.fieldNames() if c != "response_id"],
    )
    landing.as_typed(stored, API_RESPONSES).write.mode("append").parquet(responses_path)
    every = spark.read.schema(API_RESPONSES).parquet(responses_path)
    return every.where(F.col("response_id") >= base)


# ---------------------------------------------------------------- upkeep


def quarantine_responses(spark: SparkSession, responses: DataFrame, quarantine_path: str
                         ) -> DataFrame:
    """Screen responses and append every one that is not landable to quarantine.

    Returns the screening of all responses.  The quarantined rows keep the
    whole response plus its reason, so they can be inspected or replayed.
    """
    configure_session(spark)
    R.quarantine(responses).write.mode("append").parquet(quarantine_path)
    return R.screen_responses(responses)


def repair_double_encoded_tables(spark: SparkSession, root: str, names=RAW_TABLES) -> None:
    """Append what double-encoded payloads hold to their raw tables.

    The rows as landed stay and stage to nothing, so each response is staged
    once, by batch jobs and by streams that have already passed the original.
    Only valid JSON arrays and objects are taken, and none that is stored
    already: a second repair adds nothing.
    """
    configure_session(spark)
    for name in names:
        found = audits.repair_double_encoded({name: read_table(spark, root, name)})
        landing.append_rows(landing.new_rows_only(spark, found, root, name), root, name)


def raw_envelope(payloads: DataFrame, payload: str = "payload", coin_id: str | None = None,
                 source_endpoint: str = "", ingested_at: str | None = None) -> DataFrame:
    """Wrap untouched payload text as envelope rows.

    The load time is the current time unless a column holding it is named;
    coin_id is taken from the named column or left NULL.  Payloads that are
    not valid JSON fail the job, as a load of invalid JSON would.
    """
    checked = F.when(F.parse_json(F.col(payload)).isNotNull(), F.col(payload))
    return landing.as_envelope(
        payloads.select(
            (F.col(ingested_at) if ingested_at else F.current_timestamp()).alias("ingested_at"),
            (F.col(coin_id) if coin_id else F.lit(None)).alias("coin_id"),
            F.lit(source_endpoint).alias("source_endpoint"),
            checked.alias("payload"),
        )
    )
