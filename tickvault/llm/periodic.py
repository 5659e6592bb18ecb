"""Find stretches of a text that repeat themselves periodically, word by word.

A run is a stretch of words with a smallest period, at least ``REPEATS`` periods long,
that can't be extended.  The words are cut into dyadic blocks: for each power of two b,
blocks of b words.  A run of period b to 2b - 1 holds such a block near its beginning, and
the block occurs again one period later.  So each block asks where it occurs in the b
positions that start b words further on:

* The suffix array lists all occurrences of a block side by side, and a wavelet tree over
  it finds the first of them from a given position on.
* Three or more occurrences so close together form a progression, and its difference is the
  block's own period.  Then the ends of the stretches with that period, around the block
  and around the progression, are one period of the run apart.
* Every candidate period is extended both ways as far as words agree, so only true runs stay.

Many documents are searched at once; words of different documents never count as equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Periods and words that a run has at least.
REPEATS, LEAST_WORDS = 4, 6
#: Words searched at once; a longer text is searched alone.
WORDS = 1 << 18


class SuffixArray:
    """Positions in the order of what follows them in their document.

    ``levels[k]`` ranks positions by their next ``2 ** k`` words.  Positions that agree on
    them share a rank, which is also their first place in the array; a stretch that would
    pass the end of its document agrees with no other.
    """

    def __init__(self, words: np.ndarray, ends: np.ndarray):
        """``words`` are numbers that differ between documents, ``ends`` where each position's document ends."""
        n = len(words)
        self.order = np.argsort(words, kind="stable")
        self.levels = [self.ranked(np.arange(n), words[self.order], np.full(n + 1, -1, np.int64), self.order)]
        span = 1
        while len(tied := self.tied(self.levels[-1])):
            rank = self.levels[-1]
            at = self.order[tied]
            after = at + span
            following = np.where(after < ends[at], rank[np.minimum(after, n)], -1)
            order = np.lexsort((following, rank[at]))
            self.order[tied] = at = at[order]
            keys = rank[at] * (n + 1) + following[order] + 1
            self.levels.append(self.ranked(tied, keys, rank.copy(), at))
            span *= 2

    @staticmethod
    def ranked(places: np.ndarray, keys: np.ndarray, rank: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Give positions the first place among equal keys."""
        if len(keys):
            first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
            rank[at] = np.repeat(places[first], np.diff(first, append=len(keys)))
        return rank

    def tied(self, rank: np.ndarray) -> np.ndarray:
        """Places in the array whose positions share their rank."""
        own = rank[self.order]
        same = own[1:] == own[:-1]
        return np.flatnonzero(np.append(same, False) | np.insert(same, 0, False)) if len(own) else own

    def agree_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and from ``b``, further on, agree."""
        a, b = a.copy(), b.copy()
        start = a.copy()
        for k in reversed(range(len(self.levels))):
            step = (self.levels[k][a] == self.levels[k][b]).astype(np.int64) << k
            a += step
            b += step
        return a - start

    def agree_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` and before ``b`` agree."""
        a, b = a.copy(), b.copy()
        start = a.copy()
        for k in reversed(range(len(self.levels))):
            back = 1 << k
            same = self.levels[k][np.maximum(a - back, 0)] == self.levels[k][np.maximum(b - back, 0)]
            step = (same & (a >= back)).astype(np.int64) << k
            a -= step
            b -= step
        return start - a


class WaveletTree:
    """Numbers by position, for counting and choosing among those of a range."""

    def __init__(self, values: np.ndarray):
        self.zeros, self.bits = [], range(len(values).bit_length())[::-1]
        for bit in self.bits:
            low = (values >> bit) & 1 == 0
            self.zeros.append(np.concatenate(([0], np.cumsum(low))))
            values = np.concatenate((values[low], values[~low]))

    def below(self, start: np.ndarray, stop: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many numbers of each range are less than ``limit``."""
        count = np.zeros(len(start), np.int64)
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            a, b = zeros[start], zeros[stop]
            high = (limit >> bit) & 1 == 1
            count += np.where(high, b - a, 0)
            start, stop = np.where(high, zeros[-1] + start - a, a), np.where(high, zeros[-1] + stop - b, b)
        return count

    def choose(self, start: np.ndarray, stop: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The number that ``nth`` others of each range are less than."""
        found = np.zeros(len(start), np.int64)
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            a, b = zeros[start], zeros[stop]
            high = nth >= b - a
            nth = np.where(high, nth - (b - a), nth)
            found |= high.astype(np.int64) << bit
            start, stop = np.where(high, zeros[-1] + start - a, a), np.where(high, zeros[-1] + stop - b, b)
        return found


def candidates(array: SuffixArray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods that may belong to a run, for documents of up to ``longest`` words."""
    n = len(array.order)
    tree = WaveletTree(array.order)
    at_, period_ = [], []
    for k, rank in enumerate(array.levels):
        size = 1 << k
        if REPEATS * size > longest:
            break
        blocks = np.arange(0, n, size)
        shared = np.bincount(rank[:-1], minlength=n)
        blocks = blocks[shared[rank[blocks]] > 1]
        start, stop = rank[blocks], rank[blocks] + shared[rank[blocks]]
        before = tree.below(start, stop, np.minimum(blocks + size, n))
        there = tree.below(start, stop, np.minimum(blocks + 2 * size, n)) - before
        near = np.flatnonzero(there)
        blocks, start, stop, before, there = (x[near] for x in (blocks, start, stop, before, there))
        first = tree.choose(start, stop, before)
        last = tree.choose(start, stop, before + there - 1)
        few = there < 3
        at_ += [blocks[few], blocks[few]]
        period_ += [(first - blocks)[few], (last - blocks)[few]]
        blocks, first, last, there = (x[~few] for x in (blocks, first, last, there))
        own = (last - first) // (there - 1)
        at_.append(blocks)
        period_.append(last + array.agree_after(last, last + own) - blocks - array.agree_after(blocks, blocks + own))
    at, period = np.concatenate(at_ or [np.zeros(0, np.int64)]), np.concatenate(period_ or [np.zeros(0, np.int64)])
    return at[period > 0], period[period > 0]


def find_runs(texts: list[list[bytes]]) -> tuple[np.ndarray, ...]:
    """Text number, start, length and period of every run, by text, start and period."""
    sizes = np.array([len(words) for words in texts], np.int64)
    doc = np.repeat(np.arange(len(texts)), sizes)
    if not len(doc):
        return (np.zeros(0, np.int64),) * 4
    every = pa.array([word for words in texts for word in words], pa.binary()).dictionary_encode()
    bounds = np.cumsum(sizes)
    array = SuffixArray(doc * len(every.dictionary) + every.indices.to_numpy(), bounds[doc])
    at, period = candidates(array, int(sizes.max()))
    inside = at + period < bounds[doc[at]]
    at, period = at[inside], period[inside]
    start = at - array.agree_before(at, at + period)
    length = at + period + array.agree_after(at, at + period) - start
    long_enough = length >= np.maximum(LEAST_WORDS, REPEATS * period)
    start, length, period = start[long_enough], length[long_enough], period[long_enough]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = (np.diff(start, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    return doc[start], start - (bounds - sizes)[doc[start]], length, period


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that a run repeats after its first period, joined by spaces."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0))


def described(texts: list[list[bytes]]) -> pd.DataFrame:
    doc, *runs = find_runs(texts)
    runs = np.stack(runs, 1)
    bounds = np.searchsorted(doc, np.arange(len(texts) + 1))
    rows = []
    for words, low, high in zip(texts, bounds[:-1], bounds[1:], strict=True):
        own = runs[low:high]
        kept = collapsed(words, own) if len(own) else b" ".join(words)
        rows.append((kept.decode("utf-8", "replace"), *own.T.tolist()))
    return pd.DataFrame(rows, columns=["collapsed", "starts", "lengths", "periods"])


def periodic_runs(text: Column) -> Column:
    """A struct for each text: ``collapsed``, and the runs' ``starts``, ``lengths`` and ``periods``.

    Words are what ASCII white space separates, numbered from 0.  Runs are listed by start
    and then period.  ``collapsed`` keeps the first period of every run, joined by single
    spaces.  Null and empty texts have no words and no runs.
    """

    @F.pandas_udf("collapsed string, starts array<long>, lengths array<long>, periods array<long>")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found, held, size = [], [], 0
            for text in texts:
                words = (text or "").encode("utf-8", "replace").split()
                if held and size + len(words) > WORDS:
                    found.append(described(held))
                    held, size = [], 0
                held.append(words)
                size += len(words)
            yield pd.concat([*found, described(held)], ignore_index=True) if held else described([])

    return of_batch(text)
