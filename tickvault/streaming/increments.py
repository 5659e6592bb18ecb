"""Structured Streaming jobs over the landing zone.

Raw tables are Parquet folders that only grow, so each job reads one as a
file stream and keeps its progress in a checkpoint folder: a restarted query
resumes after the last committed batch and a batch that was cut short is run
again.  Every sink is written so that such a replayed batch adds nothing:

* staging streams use Spark's Parquet file sink, whose commit log makes each
  batch's files visible exactly once;
* the daily fact merges each batch by the fact's choice rule, which is
  idempotent, rewriting only the dates the batch touches;
* the landing monitor keeps running counts in Spark's state store and
  rewrites its small result table each batch;
* response landing stages each batch once and moves its files into the tables.

No watermark is set anywhere: stale quotes and late rows must still count.
``run_until_caught_up`` runs a query with ``availableNow`` and returns when
everything present at start has been processed, so the same code serves a
scheduled catch-up run and a continuously running job.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tickvault.plans import marts, staging
from tickvault.plans.jobs import (
    STORED_FACT_COLUMNS,
    merge_candidates,
    read_stored_fact,
    write_stored_fact,
)
from tickvault.schemas import API_RESPONSES, ENVELOPE
from tickvault.session import configure_session
from tickvault.sources import dated, landing
from tickvault.sources import responses as R
from tickvault.sources.raw import read_table, table_path


def read_stream(spark: SparkSession, path: str, schema=ENVELOPE, max_files: int | None = None
                ) -> DataFrame:
    """A file stream over a Parquet folder with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, name: str) -> None:
    """Process everything available now, then stop; progress is checkpointed."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {name} failed: {error}")


# ------------------------------------------------------------ staging streams


def stream_snapshot_staging(
    spark: SparkSession, raw_path: str, out_path: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Append typed quotes (stg_market_data_all) of newly landed snapshots.

    Returns the stored staging table read back.
    """
    configure_session(spark)
    quotes = staging.stg_market_data_all(read_stream(spark, raw_path, max_files=max_files))
    run_until_caught_up(
        quotes.writeStream.format("parquet").option("path", out_path).outputMode("append"),
        checkpoint,
        "snapshot_staging",
    )
    return spark.read.parquet(out_path)


def stream_history_staging(
    spark: SparkSession, raw_path: str, out_path: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Append staged history points (with lineage) of newly landed backfills."""
    configure_session(spark)
    points = staging.stg_historical_prices_lineage(
        read_stream(spark, raw_path, max_files=max_files)
    )
    run_until_caught_up(
        points.writeStream.format("parquet").option("path", out_path).outputMode("append"),
        checkpoint,
        "history_staging",
    )
    return spark.read.parquet(out_path)


# ------------------------------------------------------------ daily fact


def stream_daily_increment(
    spark: SparkSession,
    raw_root: str,
    fact_path: str,
    checkpoint: str,
    snapshot_path: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Fold newly landed snapshots into a stored daily fact.

    The fact is seeded from the landed history unless a finished one exists;
    each batch's quotes then merge into it by the fact's choice rule,
    rewriting only the dates they touch.  After any batching, replay or
    arrival order the stored fact equals the all-snapshots rebuild.  Returns
    the stored fact read back (five columns).
    """
    configure_session(spark)
    if dated.newest_commit(spark, fact_path) is None:
        history = read_table(spark, raw_root, "historical_prices_raw")
        write_stored_fact(marts.history_candidates(history), fact_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        quotes = staging.stg_market_data_all(batch)
        candidates = marts.snapshot_candidates(quotes).select(*STORED_FACT_COLUMNS)
        merge_candidates(batch.sparkSession, candidates, fact_path)

    source = read_stream(
        spark, snapshot_path or table_path(raw_root, "market_data_raw"), max_files=max_files
    )
    run_until_caught_up(source.writeStream.foreachBatch(merge), checkpoint, "daily_increment")
    return read_stored_fact(spark, fact_path)


# ------------------------------------------------------------ landing monitor


def landing_counts(tagged: DataFrame) -> DataFrame:
    """Rows, characters and NULL-coin rows per table and UTC load hour."""
    return tagged.groupBy("table_name", F.date_trunc("hour", "ingested_at").alias("load_hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.length("payload")).cast("bigint").alias("n_chars"),
        F.count_if(F.col("coin_id").isNull()).alias("n_null_coin"),
    )


def stream_landing_monitor(
    spark: SparkSession, paths: dict[str, str], out_path: str, checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Running landing counts per table and load hour over raw-table streams.

    The counts live in the state store (no watermark, so late rows still
    count in their own hour); each batch rewrites the result table, which has
    one row per table and hour.
    """
    configure_session(spark)
    streams = [
        read_stream(spark, path, max_files=max_files).select(
            F.lit(name).alias("table_name"), "ingested_at", "coin_id", "payload"
        )
        for name, path in paths.items()
    ]
    tagged = streams[0]
    for s in streams[1:]:
        tagged = tagged.unionByName(s)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    run_until_caught_up(
        landing_counts(tagged).writeStream.outputMode("complete").foreachBatch(store),
        checkpoint,
        "landing_monitor",
    )
    return spark.read.parquet(out_path)


# ------------------------------------------------------------ response landing

DESTINATIONS = ("coins_list_raw", "market_data_raw", "historical_prices_raw")
QUARANTINE = "quarantine"
ROUTES = "response_routes"
ROUTE_SCHEMA = T.StructType(
    [T.StructField("response_id", T.LongType()), T.StructField("destination", T.StringType())]
)


def destination() -> F.Column:
    """Raw table of a usable response, else 'quarantine'."""
    return (
        F.when(~R.usable(), QUARANTINE)
        .when(R.is_catalog(), "coins_list_raw")
        .when(R.is_markets(), "market_data_raw")
        .when(R.is_history(), "historical_prices_raw")
        .otherwise(QUARANTINE)
    )


def route_batch(batch: DataFrame, root: str, staged: str) -> None:
    """Land one batch of responses: raw tables, quarantine and the route log.

    ``staged`` is a folder of this batch alone.  Each part lands once even if
    the batch is cut short and run again (see landing.land_once), and no stored
    payload is read for it.
    """
    routed = batch.withColumn("destination", destination()).persist()
    parts = {name: R.to_envelope(routed.where(F.col("destination") == name)) for name in DESTINATIONS}
    parts[QUARANTINE] = routed.where(F.col("destination") == QUARANTINE).drop("destination")
    parts[ROUTES] = routed.select("response_id", "destination")
    try:
        for name, rows in parts.items():
            landing.land_once(rows, f"{staged}/{name}", root, name)
    finally:
        routed.unpersist()


def stream_response_landing(
    spark: SparkSession, responses_path: str, root: str, checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Route fetched responses to their raw tables or quarantine as they arrive.

    Batches are staged under ``root``, apart for each checkpoint folder.
    Returns the route log read back: response_id and destination.
    """
    configure_session(spark)
    source = read_stream(spark, responses_path, API_RESPONSES, max_files)

    staged = f"{root.rstrip('/')}/_batches/{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}"

    def land(batch: DataFrame, batch_id: int) -> None:
        route_batch(batch, root, f"{staged}/{batch_id}")

    run_until_caught_up(source.writeStream.foreachBatch(land), checkpoint, "response_landing")
    return read_table(spark, root, ROUTES, ROUTE_SCHEMA)
