"""Fixed schemas: the raw envelope, fetched responses and published models."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TABLES = ("coins_list_raw", "market_data_raw", "historical_prices_raw")

# One landed API response: load time, requested coin (history only), request
# path and the whole response body as JSON text.
ENVELOPE = T.StructType(
    [
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("source_endpoint", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Responses fetched by a run and not yet landed.
API_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("source_endpoint", T.StringType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Responses of several runs; run_at is the start of the run that asked for them.
RUN_RESPONSES = T.StructType([T.StructField("run_at", T.TimestampType()), *API_RESPONSES.fields])

CATALOG_ENDPOINT = "/coins/list"
MARKETS_ENDPOINT = "/coins/markets"
HISTORY_SUFFIX = "/market_chart"

# Snapshot members staged by stg_market_data, in output order, with the type
# each is cast to.  coin_id is read from the member "id".
MARKET_FIELDS = (
    ("coin_id", "id", "string"),
    ("symbol", "symbol", "string"),
    ("name", "name", "string"),
    ("current_price", "current_price", "double"),
    ("market_cap", "market_cap", "double"),
    ("market_cap_rank", "market_cap_rank", "bigint"),
    ("total_volume", "total_volume", "double"),
    ("high_24h", "high_24h", "double"),
    ("low_24h", "low_24h", "double"),
    ("price_change_24h", "price_change_24h", "double"),
    ("price_change_percentage_24h", "price_change_percentage_24h", "double"),
    ("circulating_supply", "circulating_supply", "double"),
    ("total_supply", "total_supply", "double"),
    ("max_supply", "max_supply", "double"),
    ("ath", "ath", "double"),
    ("atl", "atl", "double"),
    ("last_updated", "last_updated", "timestamp"),
)

MARKET_COLUMNS = tuple(name for name, _, _ in MARKET_FIELDS)

FACT_COLUMNS = ("coin_id", "price_date", "price_usd", "market_cap_usd", "total_volume_usd")
DIM_COLUMNS = ("coin_id", "symbol", "name")
HISTORY_COLUMNS = ("coin_id", "price_date", "price_usd", "market_cap_usd", "total_volume_usd")

FACT_SCHEMA = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("price_date", T.DateType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("market_cap_usd", T.DoubleType()),
        T.StructField("total_volume_usd", T.DoubleType()),
    ]
)
