"""Run a query's reference SQL with DuckDB and compare it with the Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("coins_list_raw", "market_data_raw", "historical_prices_raw", "api_responses")


def duckdb_rows(sql: str, table_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(table_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, sql: str, table_dir: str) -> tuple[bool, str]:
    """True when both sides return the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, table_dir)
    if s_cols != d_cols:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalised(s_rows), normalised(d_rows)
    if a == b:
        return True, f"{len(a)} rows"
    only_s = [r for r in a if r not in b][:3]
    only_d = [r for r in b if r not in a][:3]
    return False, f"{len(a)} vs {len(b)} rows; spark only {only_s}; duckdb only {only_d}"
