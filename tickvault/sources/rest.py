"""Fetching API responses across the cluster.

Requests are rows of a DataFrame (source_endpoint, coin_id, params as JSON
object text, plus any columns the caller wants carried along).  They are
spread over ``concurrency`` partitions and fetched by ``mapInPandas``, one
transport (one HTTP connection pool) per partition, so the partition count
bounds how many requests are in flight at once.  Each attempt gives one output
row in the fetched-response schema: a failure (HTTP error, timeout, refused
connection) is recorded in ``http_status``/``error`` and never stops the other
requests.

A fetch is not deterministic, so callers must write the result once (for
example as the run's ``api_responses`` table) before using it twice; a lazy
plan would otherwise fetch again on every action or task retry.

The transport is injected: ``HttpTransport`` talks to the live service, and
tests pass a transport that replays recorded responses.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.schemas import CATALOG_ENDPOINT, MARKETS_ENDPOINT

# Columns added to each request row by a fetch.
FETCH_FIELDS = [
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
]

# Statuses worth another attempt when retries are allowed.
RETRYABLE = (429, 500, 502, 503, 504)


class HttpTransport:
    """GET against a REST base URL with an API-key header and a timeout.

    Returns (status, body text); raises OSError subclasses when no response
    arrives.  ``api_key`` travels in the closure that builds the transport,
    never in a DataFrame column.
    """

    def __init__(self, base_url: str, api_key: str | None = None,
                 key_header: str = "x-cg-demo-api-key", timeout: float = 60.0):
        self.base_url = base_url.rstrip("/")
        self.headers = {"Accept": "application/json"}
        if api_key:
            self.headers[key_header] = api_key
        self.timeout = timeout

    def __call__(self, request: dict) -> tuple[int, str]:
        params = json.loads(request.get("params") or "{}")
        query = urllib.parse.urlencode(params)
        endpoint = urllib.parse.quote(request["source_endpoint"])
        url = f"{self.base_url}{endpoint}" + (f"?{query}" if query else "")
        req = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


TransportFactory = Callable[[], Callable[[dict], tuple[int, str]]]


def _fetch_partition(make_transport: TransportFactory, retries: int, backoff: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        for batch in batches:
            for request in batch.to_dict("records"):
                out = []
                for attempt in range(1, retries + 2):
                    started = dt.datetime.now(dt.timezone.utc)
                    status, body, error = None, None, None
                    try:
                        status, body = transport(request)
                        if status != 200:
                            error = f"HTTP {status}"
                    except Exception as exc:  # any transport failure is recorded
                        error = f"{type(exc).__name__}: {exc}"
                    out.append({**request, "requested_at": started, "attempt": attempt,
                                "http_status": status, "body": body, "error": error})
                    if status == 200 or (status is not None and status not in RETRYABLE):
                        break
                    if attempt <= retries:
                        time.sleep(backoff * attempt)
                # Handed on at once, so a task holds the bodies of one request only.
                frame = pd.DataFrame(out, columns=[*batch.columns, *(f.name for f in FETCH_FIELDS)])
                yield frame.astype({"attempt": "Int32", "http_status": "Int32"})

    return run


def fetch_responses(
    requests: DataFrame,
    make_transport: TransportFactory,
    concurrency: int = 8,
    retries: int = 0,
    backoff: float = 1.0,
) -> DataFrame:
    """Fetch every request row; one output row per attempt.

    ``concurrency`` partitions run at once at most (one request in flight per
    partition).  ``retries`` extra attempts are made for timeouts and
    retryable statuses; the default of none matches a plain one-shot fetch.
    """
    schema = T.StructType([*requests.schema.fields, *FETCH_FIELDS])
    return requests.repartition(concurrency).mapInPandas(
        _fetch_partition(make_transport, retries, backoff), schema
    )


def history_requests(coins: DataFrame, days: int | Column = 365, vs_currency: str = "usd") -> DataFrame:
    """One trailing-history request per coin row (column coin_id), for ``days`` days.

    Other columns of ``coins`` are carried along to the transport and output.
    """
    params = F.to_json(F.struct(F.lit(vs_currency).alias("vs_currency"),
                                F.lit(days).alias("days")))
    extra = [c for c in coins.columns if c != "coin_id"]
    return coins.select(
        F.format_string("/coins/%s/market_chart", "coin_id").alias("source_endpoint"),
        "coin_id",
        params.alias("params"),
        *extra,
    )


def run_requests(spark, vs_currency: str = "usd") -> DataFrame:
    """The two requests of a daily run: the catalog and the market snapshot."""
    return spark.createDataFrame(
        [(CATALOG_ENDPOINT, None, "{}"),
         (MARKETS_ENDPOINT, None, json.dumps({"vs_currency": vs_currency}))],
        "source_endpoint string, coin_id string, params string",
    )


def fetch_price_histories(
    coins: DataFrame,
    make_transport: TransportFactory,
    days: int = 365,
    concurrency: int = 8,
    retries: int = 0,
) -> DataFrame:
    """Request trailing USD history for each coin; each coin fails alone."""
    return fetch_responses(history_requests(coins, days), make_transport, concurrency, retries)
