"""Nearest vectors by inner product with a forest of hash prefixes.

Every tree hashes a vector to a long string of bits, the sides of random
hyperplanes on which it lies, and keeps the strings sorted.  A query descends to
its longest matching prefix in each tree; then all trees ascend together, one bit
at a time, until the matches suffice as candidates, whose inner products are
computed exactly.

The forest is built over blocks of vectors and queried in blocks of queries, so
a task's memory is bounded, and every query meets every block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 48
BITS = 16
#: Matches to collect over all trees before a query stops ascending, for each vector of a block.
MATCHES = 0.6
#: Different vectors of a block to collect at least, for each neighbour asked for; smaller blocks are searched whole.
SPARE = 10
#: Vectors, and queries, of a block; smaller tables are still split, to use several tasks.
BLOCK, LEAST_BLOCKS = 16_384, 8


class PrefixForest:
    """Sorted hash strings of one block's vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 11):
        self.vectors, self.bits = vectors, bits
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * bits))
        codes = self.hash(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, 1)

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """One row of strings for each tree, the first hyperplane's side as the highest bit."""
        sides = (vectors @ self.planes > 0).reshape(len(vectors), -1, self.bits)
        return (sides @ (1 << np.arange(self.bits)[::-1])).T

    def matching(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The different vectors in one range of each tree."""
        found = np.zeros(len(self.vectors), bool)
        for order, start, end in zip(self.order, low, high, strict=True):
            found[order[start:end]] = True
        return np.flatnonzero(found)

    def candidates(self, queries: np.ndarray, matches: float, least: int, own: np.ndarray) -> Iterator[np.ndarray]:
        """For each query the vectors that share its prefixes at the level where they suffice.

        They suffice with ``matches`` for each vector over all trees and ``least``
        different vectors, not counting the ``own`` rows of the query in this block.
        """
        codes, size = self.hash(queries), len(self.vectors)
        wanted, different = min(matches, 1) * size + len(self.codes) * own, np.minimum(least + own, size)
        shape = len(self.codes), len(queries)
        low, high = np.zeros(shape, int), np.zeros(shape, int)
        open_ = np.ones(len(queries), bool)
        for level in range(self.bits, -1, -1):
            rest = (1 << (self.bits - level)) - 1
            at = np.flatnonzero(open_)
            for tree, own in enumerate(self.codes):
                low[tree, at] = np.searchsorted(own, codes[tree, at] & ~rest)
                high[tree, at] = np.searchsorted(own, codes[tree, at] | rest, "right")
            sizes = (high - low)[:, at]
            open_[at] = sizes.sum(0) < wanted[at]
            for query in at[~open_[at] & (sizes.max(0) < different[at])]:
                open_[query] = len(self.matching(low[:, query], high[:, query])) < different[query]
            if not open_.any():
                break
        for query in range(len(queries)):
            yield self.matching(low[:, query], high[:, query])

    def search(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int, matches: float):
        """Yield ``(query, ids, scores)`` with the best ``k``, ties to smaller ids; ``own`` ids are left out."""
        narrow, known = self.vectors.astype(np.float32), np.sort(ids)
        rows = np.searchsorted(known, own, "right") - np.searchsorted(known, own)
        for query, found in enumerate(self.candidates(queries, matches, SPARE * k, rows)):
            found = found[ids[found] != own[query]]
            if len(found) > 2 * k:
                rough = narrow[found] @ queries[query].astype(np.float32)
                least = np.partition(rough, len(rough) - k)[len(rough) - k]
                found = found[rough >= least - 1e-4 * max(1.0, np.abs(rough).max())]
            scores = (self.vectors[found] * queries[query]).sum(1)
            best = np.lexsort((ids[found], -scores))[:k]
            yield query, ids[found][best], scores[best]


def usable(vector: Column) -> Column:
    """False for vectors that are null, zero or hold null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, matches: float = MATCHES) -> DataFrame:
    """The ``k`` vectors found with the largest inner product for each query.

    Both tables have columns ``(id, vector)``, ids from one numbering: a query's
    own id is no answer to it.  The result is ``(query_id, rank, id, score)``, ranks
    from 1, ties to smaller ids.  Rows with a null id or an unusable vector take no
    part, and vectors only meet queries of their length.  Of equal vectors only
    the ``k + 1`` with the smallest ids can be answers, so no more are indexed.
    """
    known = lambda df: df.where(F.col("id").isNotNull() & usable(F.col("vector"))).select(
        F.col("id").cast("long"), F.col("vector").cast("array<double>").alias("vector")
    )
    same = Window.partitionBy("vector").orderBy("id")
    indexed = known(vectors).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    asked = known(queries)
    blocks, chunks = (max(LEAST_BLOCKS, ceil(vectors.count() / BLOCK)), ceil(queries.count() / BLOCK) or 1)
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    length = F.size("vector").alias("length")
    left = indexed.select("id", "vector", length, part(blocks).alias("block"), every(chunks).alias("chunk"))
    right = asked.select("id", "vector", length, part(chunks).alias("chunk"), every(blocks).alias("block"))

    def search(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asking):
            forest = PrefixForest(np.stack(block["vector"]))
            ids, own = block["id"].to_numpy(), asking["id"].to_numpy()
            for query, near, scores in forest.search(np.stack(asking["vector"]), ids, own, k, matches):
                found.append(pd.DataFrame({"query_id": own[query], "id": near, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = ["block", "chunk", "length"]
    cells = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    found = cells.applyInPandas(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
