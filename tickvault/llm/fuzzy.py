"""Fuzzy document fingerprints by context-triggered piecewise hashing.

A rolling hash over a few bytes decides where a piece ends, so an edit changes
only the pieces around it.  Each piece gives one character of a signature.  The
expected piece length, the block size, is a power of two that fits the text's
length; a fingerprint holds the signatures for it and for its double, so texts
of somewhat different length can still be compared.

Texts that repeat themselves have few contexts, of which none or very many may
end a piece.  Pieces are therefore kept between bounds, instead of changing the
block size: an edited copy has other contexts too, and would get another one.
"""

from __future__ import annotations

import string
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes that decide whether a piece ends.
CONTEXT = 7
#: Signature length that a block size is chosen for.
LENGTH = 64
CHARACTERS = string.ascii_letters + string.digits + "+/"
#: Characters in a row that two signatures must share to be alike at all.
COMMON = 7
#: Bytes hashed at a time, which bounds the memory that a long text takes.
CHUNK = 1 << 20


def context_hashes(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Hashes of the contexts that end with each byte from ``start`` to ``stop``."""
    before = min(start, CONTEXT - 1)
    part = data[start - before : stop].astype(np.uint32)
    mixed = np.zeros(len(part), np.uint32)
    for back in range(min(CONTEXT, len(part))):
        factor = np.uint32(pow(0x9E3779B1, back + 1, 1 << 32))
        mixed[back:] += part[: len(part) - back] * factor
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (mixed ^ (mixed >> np.uint32(13)))[before:]


def piece_ends(data: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where contexts would end pieces of about ``2 ** level`` bytes, the hashes there, and those of the first chunk.

    A piece ends where the lowest ``level`` bits of the context's hash are 0, so the
    ends for a larger block size are among those for a smaller one.
    """
    ends, hashes, first = [], [], np.zeros(0, np.uint32)
    for start in range(0, len(data), CHUNK):
        mixed = context_hashes(data, start, start + CHUNK)
        first = first if start else mixed
        at = np.flatnonzero((mixed & np.uint32((1 << level) - 1)) == 0)
        ends.append(at + start + 1)
        hashes.append(mixed[at])
    return np.concatenate(ends or [np.zeros(0, int)]), np.concatenate(hashes or [np.zeros(0, np.uint32)]), first


def bounded_cuts(data: np.ndarray, known: np.ndarray, ends: list[int], size: int) -> list[int]:
    """Where pieces begin and end, with lengths from a quarter of ``size`` to its double.

    Ends too close to the one before are passed over.  Where none comes in time,
    the piece ends at the least hash between half of ``size`` and ``size``;
    ``known`` are the hashes at the start of ``data``.
    """
    cuts, least = [0], max(1, size // 4)
    while cuts[-1] < len(data):
        last = cuts[-1]
        at = bisect_left(ends, last + least)
        end = ends[at] if at < len(ends) else len(data)
        if end - last > 2 * size:
            first = last + max(1, size // 2)
            inside = last + size <= len(known)
            hashes = known[first - 1 : last + size] if inside else context_hashes(data, first - 1, last + size)
            end = first + int(hashes.argmin())
        cuts.append(end)
    return cuts


def text_fingerprint(text: str | None) -> str:
    """``block size:signature:signature for the double``; equal texts give equal ones."""
    raw = (text or "").encode("utf-8", "replace")
    level = max(0, (len(raw) - 1) // LENGTH).bit_length()
    data = np.frombuffer(raw, np.uint8)
    ends, hashes, known = piece_ends(data, level)

    def signature(ends: np.ndarray, size: int) -> str:
        cuts = bounded_cuts(data, known, ends.tolist(), size)
        return "".join(CHARACTERS[zlib.crc32(raw[a:b]) & 63] for a, b in zip(cuts, cuts[1:], strict=False))

    double = ends[(hashes & np.uint32((2 << level) - 1)) == 0]
    return f"{1 << level}:{signature(ends, 1 << level)}:{signature(double, 2 << level)}"


def signature_likeness(a: str, b: str) -> float:
    """1 less the edit distance (insertions and deletions) over both lengths.

    0 where the signatures share no run of ``COMMON`` characters, or half of the
    shorter one, since unrelated signatures also share scattered characters.
    """
    if not a or not b:
        return float(a == b)
    run = max(1, min(COMMON, min(len(a), len(b)) // 2))
    if {a[i : i + run] for i in range(len(a) - run + 1)}.isdisjoint(b[i : i + run] for i in range(len(b) - run + 1)):
        return 0.0
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    whole = row = (1 << len(a)) - 1
    for c in b:  # a row of the longest-common-subsequence table at a time, one bit a cell
        matched = row & places.get(c, 0)
        row = ((row + matched) | (row - matched)) & whole
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def fingerprint_likeness(a: str | None, b: str | None) -> float:
    """Likeness of two fingerprints, 0 to 1, at the block sizes that both have."""
    if a is None or b is None:
        return 0.0
    if a == b:
        return 1.0
    (size_a, *parts_a), (size_b, *parts_b) = a.split(":"), b.split(":")
    of_a = dict(zip((int(size_a), 2 * int(size_a)), parts_a, strict=True))
    of_b = dict(zip((int(size_b), 2 * int(size_b)), parts_b, strict=True))
    return max((signature_likeness(of_a[s], of_b[s]) for s in of_a.keys() & of_b.keys()), default=0.0)


def fingerprint(text: Column) -> Column:
    """``text_fingerprint`` of a string column; null counts as empty."""

    @F.pandas_udf("string")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t) for t in texts], dtype=object)

    return of_batch(text)


def likeness(a: Column, b: Column) -> Column:
    """``fingerprint_likeness`` of two fingerprint columns; 0 where one is null."""

    @F.pandas_udf("double")
    def of_batch(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            yield pd.Series([fingerprint_likeness(x, y) for x, y in zip(left, right, strict=True)], dtype=float)

    return of_batch(a, b)
