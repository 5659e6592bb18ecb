"""Tables stored by day, in which a job replaces whole days at once.

``<path>/version=<n>/price_date=<day>`` holds a day's rows as version n wrote them, and a
commit under ``<path>/_commits`` says which version each day is read from.  A version
counts only once its commit is complete: a job that stops midway leaves the table as it
was, and running it again makes up for it.  Days that did not change are not rewritten.

Replaced days stay in their old version's folder.  ``superseded`` names the versions that
no day is read from any more, for whoever cleans up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickvault.sources.raw import exists, listed

DAY = "price_date"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
COMMIT = f"days array<struct<{DAY}:date,version:int>>, notes map<string,array<string>>"


class Commit(NamedTuple):
    """Which version each day is read from, and what the writer noted beside it."""

    days: dict[date | None, int]
    notes: dict[str, list[str]]


def newest_commit(spark: SparkSession, path: str) -> Commit | None:
    """The table's state; None before its first version is complete."""
    for name in reversed(listed(spark, f"{path}/_commits")):
        if exists(spark, f"{path}/_commits/{name}/_SUCCESS"):
            row = spark.read.schema(COMMIT).parquet(f"{path}/_commits/{name}").first()
            return Commit({d[DAY]: d["version"] for d in row["days"]}, dict(row["notes"]))
    return None


def last_day(spark: SparkSession, path: str) -> date | None:
    """The greatest day that has rows, without reading them; None if there is none."""
    commit = newest_commit(spark, path)
    return max((d for d in commit.days if d is not None), default=None) if commit else None


def is_day(days: Iterable[date | None]) -> str:
    """SQL that selects days; there is at most one literal per calendar day."""
    listed_ = [f"DATE'{d}'" for d in sorted(d for d in days if d is not None)]
    parts = [f"{DAY} IN ({', '.join(listed_)})"] * bool(listed_) + [f"{DAY} IS NULL"] * (None in days)
    return f"({' OR '.join(parts) or 'false'})"


def condition(days: dict[date | None, int]) -> str:
    """SQL that selects each day's current version; a scan reads only those folders."""
    of_version: dict[int, set] = {}
    for day, version in days.items():
        of_version.setdefault(version, set()).add(day)
    return " OR ".join(f"(version = {v} AND {is_day(own)})" for v, own in sorted(of_version.items())) or "false"


def read_days(spark: SparkSession, path: str, schema: T.StructType, days: Iterable[date | None] | None = None) -> DataFrame:
    """The table's rows, or only those of ``days``; empty before its first version."""
    commit = newest_commit(spark, path)
    wanted = {d: v for d, v in (commit.days if commit else {}).items() if days is None or d in days}
    if not wanted:
        return spark.createDataFrame([], schema)
    whole = T.StructType([*schema.fields, T.StructField("version", T.IntegerType())])
    folders = [f"{path}/version={v}" for v in sorted(set(wanted.values()))]
    stored = spark.read.schema(whole).option("basePath", path).parquet(*folders)
    return stored.where(condition(wanted)).select(*schema.names)


def replace_days(
    spark: SparkSession, path: str, rows: DataFrame, days: Iterable[date | None] | None,
    notes: dict[str, list[str]] | None = None, choose: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Replace ``days``, or everything, by ``rows``; days that get no row disappear.

    ``choose`` picks from the rows of each day once they are where the day is written, so
    that a choice within days does not send the rows a second time.
    """
    taken = [int(name.partition("=")[2]) for name in listed(spark, path) if name.startswith("version=")]
    version = max(taken, default=0) + 1
    folder = f"{path}/version={version}"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # As many tasks as are set: adaptive execution would merge small ones, and few tasks would open all files in turn.
    by_day = rows.repartition(tasks, DAY)
    (choose(by_day) if choose else by_day).write.partitionBy(DAY).parquet(folder)
    written = [name.partition("=")[2] for name in listed(spark, folder) if name.startswith(f"{DAY}=")]
    commit = newest_commit(spark, path)
    kept = {} if days is None or commit is None else {d: v for d, v in commit.days.items() if d not in days}
    current = kept | {None if day == NO_DAY else date.fromisoformat(day): version for day in written}
    state = spark.createDataFrame([(list(current.items()), notes or {})], COMMIT)
    state.coalesce(1).write.parquet(f"{path}/_commits/{version:012d}")


def days_of(rows: DataFrame) -> set[date | None]:
    """The days that rows belong to: one value for each calendar day at most."""
    return {r[0] for r in rows.select(DAY).distinct().collect()}


def publish(spark: SparkSession, path: str, name: str, schema: T.StructType) -> None:
    """Let ``name`` stand for the table as it is now, in one step of the session's catalog."""
    commit = newest_commit(spark, path)
    if commit and commit.days:
        columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
        query = f"SELECT {columns} FROM parquet.`{path}` WHERE {condition(commit.days)}"
    else:
        query = "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema) + " WHERE false"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders of versions that no day is read from any more."""
    commit = newest_commit(spark, path)
    used = {f"version={v}" for v in (commit.days.values() if commit else ())}
    return [f"{path}/{name}" for name in listed(spark, path) if name.startswith("version=") and name not in used]
