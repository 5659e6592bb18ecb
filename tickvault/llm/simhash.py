"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A document's fingerprint has 64 bits: bit i is set when it is set in more than
half of the hashes of the document's word shingles.  Two documents are near
duplicates when their fingerprints differ in at most ``radius`` bits.

Links are found by meeting in the middle.  Every distinct fingerprint emits all
variants of itself within half the radius; two fingerprints within the radius
of each other share a variant halfway between them, so grouping by variant finds
every link.  The work per fingerprint is constant, however many copies it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.components import connected_components
from tickvault.session import checkpoint_root

HASH_SEED = 42
BITS = 64
#: Shingles hashed at a time, which bounds the memory that a long text takes.
CHUNK = 1 << 16


def text_fingerprint(text: str | None, width: int = 3) -> int:
    """The fingerprint as a signed 64-bit number.

    Words are what ASCII white space separates, A-Z in lower case.  Every run of
    ``width`` words counts, repeats included; a shorter text is one shingle and
    a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < width:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    total = max(1, len(words) - width + 1)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    counts = np.zeros(BITS, np.int64)
    for start in range(0, total, CHUNK):
        part = np.fromiter(hashes, np.dtype(">u8"), min(CHUNK, total - start))
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > total).view(">i8")[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """``text_fingerprint`` of a string column, as a long column."""

    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, width) for t in texts], dtype="int64")

    return of_batch(text)


def ball_masks(radius: int) -> list[int]:
    """The bit masks, as signed longs, that change at most ``radius`` bits."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def fingerprint_links(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    The fingerprints around a variant are linked to one of them, the hub, and
    not to each other: those links connect the same fingerprints, and a group
    with n members gives n - 1 of them.  The hub lies within the smaller half of
    the radius, so that all members lie within ``radius`` of it.
    """
    distinct = fingerprints.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    masks = F.array(*(F.lit(m) for m in ball_masks((radius + 1) // 2)))
    variants = distinct.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")
    )
    offset = F.col("fingerprint").bitwiseXOR(F.col("variant"))
    inner = F.when(F.bit_count(offset) <= radius // 2, F.col("fingerprint"))
    hub = F.min(inner).over(Window.partitionBy("variant"))
    pairs = variants.select(F.col("fingerprint").alias("a"), hub.alias("b")).where("a <> b")
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, radius: int = 2
) -> DataFrame:
    """One row per input row: ``(id_col, text_hash, fingerprint, component_id)``.

    ``component_id`` is the smallest non-null id that links reach, the row's own
    included; it is null where all of those ids are null.  A null text counts as
    empty, and all texts without words share fingerprint 0, which is linked like
    any other.  Repeated rows each get a row.  ``text_hash`` tells rows of equal
    id apart.  The table is stored as a checkpoint before it is used, so that
    texts are read once.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"),
        fingerprint(F.col(text_col), width).alias("fingerprint"),
    ).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct, radius))
    placed = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    placed = placed.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = placed.select("fingerprint", "root").join(smallest, "root")
    return prints.join(classes.select("fingerprint", "root", "component_id"), "fingerprint").select(
        F.col("id").alias(id_col), "text_hash", "fingerprint", "component_id", F.col("root").alias("component")
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one row of each group of near duplicates, with all its columns.

    The row with the smallest id stays (nulls last, then by text hash); of equal
    rows, one stays.
    """
    found = near_duplicates(docs, id_col, text_col, width, radius)
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), "text_hash")
    kept = found.groupBy("component").agg(F.min(key).alias("kept")).select("kept.*")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    rows = docs.select(
        row.alias("row"),
        F.col(id_col).alias("id"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"),
    )
    same = rows.id.eqNullSafe(kept.id) & (rows.text_hash == kept.text_hash)
    once = Window.partitionBy("id", "text_hash").orderBy("text_hash")
    chosen = rows.join(kept, same, "left_semi").withColumn("copy", F.row_number().over(once))
    return chosen.where("copy = 1").select("row.*")
