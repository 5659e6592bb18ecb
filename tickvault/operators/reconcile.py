"""Row-choice operators: newest row, one row per key, tagged unions.

All ordering is total and explicit.  A ``row_number()`` over a key ordered
by that same key, or by a source tag alone, leaves ties open; here every
choice ends in tie-breakers on lineage and values, so a rebuild picks the
same row whatever the file order or number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``; NULL keys form groups.

    Planned as ``row_number() = 1``, which Catalyst turns into a partial
    ``WindowGroupLimit`` before the shuffle: a hot key is reduced to one row per
    map task before it crosses the network, so a key holding a third of all
    rows costs no more shuffle than any other.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_name: str
) -> DataFrame:
    """Keep the first ``k`` rows of each key, numbered 1..k in ``rank_name``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def tag_source(df: DataFrame, source: str, priority: int) -> DataFrame:
    """Add a literal source tag and its precedence (1 wins over 2)."""
    return df.withColumn("source", F.lit(source)).withColumn(
        "priority", F.lit(priority).cast("int")
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "n_records") -> DataFrame:
    """Key values occurring more than once, with their counts.

    NULLs group together.  The count is a partial-then-final aggregate, so the
    shuffle carries one row per key per map task.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )
