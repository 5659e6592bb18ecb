"""Pack tokenised documents into training sequences with little space left over.

Each document becomes its token ids and an end id; only documents longer than a
sequence are cut.  Packing is best-two-fit: a sequence is filled greedily with
the longest pieces that fit, and then its smallest piece is replaced by two
unpacked pieces where those leave a smaller gap.

Pieces are dealt out evenly into groups of bounded size, and each group is
packed on its own from lengths alone.  A group wastes a fraction of its last
sequences at most, which is little beside the thousands it fills.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Documents for each group that is packed on its own.
GROUP_DOCUMENTS = 10_000
#: Words whose ids a worker remembers, which bounds its memory.
CACHED_WORDS = 400_000
#: A special token of the vocabulary; it keeps words apart that are encoded in one call.
SEPARATOR = "<|startoftext|>"
SPECIAL = b"<|"
#: A plain word with punctuation after it; the tokenizer takes each of the two as one unit.
PLAIN = re.compile(r"([a-zà-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
#: How the vocabulary marks the last token of a unit.
UNIT_END = "</w>"


class WordEncoder:
    """Ids of whole texts for a tokenizer that drops white space and ignores case.

    Such a tokenizer treats what white space separates independently, so the ids
    of repeated words are looked up instead of encoded again.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.separator = self.tokenizer.token_to_id(SEPARATOR)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(UNIT_END)]] = True
        self.known: dict[bytes, bytes] = {}
        self.used: set[bytes] = set()

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        data = (text or "").encode("utf-8", "replace")
        words = (data if SPECIAL in data else data.lower()).split()
        unique = set(words)
        new = unique.difference(self.known)
        self.used.update(unique.difference(new))
        if new:
            if len(self.known) + len(new) > CACHED_WORDS:
                self.forget()
                new = unique.difference(self.known)
            self.learn(list(new))
        return b"".join(map(self.known.__getitem__, words))

    def forget(self) -> None:
        """Keep only words that came up again, or none where those fill half the room."""
        again = self.used if 2 * len(self.used) < CACHED_WORDS else ()
        self.known = {word: self.known[word] for word in again}
        self.used = set()

    def learn(self, words: list[bytes]) -> None:
        split, other = {}, []
        for word in words:
            if SPECIAL not in word and (found := PLAIN.fullmatch(text := word.decode())):
                split[word] = [part.encode() for part in found.groups() if part]
            elif SPECIAL in word:
                self.known[word] = self.ids(word.decode()).tobytes()
            else:
                other.append((word, text))
        units = list({unit for parts in split.values() for unit in parts}.difference(self.known))
        ids = self.ids(b" ".join(units).decode())
        self.store(units, ids, np.flatnonzero(self.ends[ids]) + 1, 0)
        for word, parts in split.items():
            self.known[word] = b"".join(map(self.known.__getitem__, parts))
        if other:
            ids = self.ids(SEPARATOR.join(text for _, text in other))
            self.store([w for w, _ in other], ids, np.append(np.flatnonzero(ids == self.separator), len(ids)), 1)

    def store(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray, between: int) -> None:
        """Keep each word's ids, given where they end and how many ids stand between words."""
        data, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist(), strict=True):
            self.known[word] = data[start:end]
            start = end + 4 * between

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


ENCODERS: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """This worker's encoder; the words it knows serve later tasks too."""
    key = hash(definition)
    if key not in ENCODERS:
        ENCODERS[key] = WordEncoder(definition)
    return ENCODERS[key]


def token_pieces(
    docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1,
    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
) -> DataFrame:
    """``(id_col, piece, start, length, ids_crc32)`` for every piece of every row.

    ``tokenizer`` is the tokenizer's JSON definition.  A null or empty text is one
    piece that holds only the end id; repeated rows each give their own pieces.
    ``with_ids`` adds the ids as a binary column ``ids`` (little-endian, 32 bits).
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition.value)
        for batch in batches:
            rows, parts = [], []
            for row, text in enumerate(batch.column("text")):
                ids = words.encode(text.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    parts.append(ids[at : at + 4 * size])
                    rows.append((row, k, k * size, len(parts[-1]) // 4, zlib.crc32(parts[-1])))
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            columns = {
                "id": batch.column("id").take(pa.array(row)), "piece": piece.astype(np.int32), "start": start,
                "length": length, "ids_crc32": crc,
            }
            yield pa.RecordBatch.from_pydict(columns | ({"ids": parts} if with_ids else {}))

    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)
    return found.withColumnRenamed("id", id_col)


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece; lengths are from 1 to ``size``."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=size + 1)
    first = np.cumsum(left) - left
    free = sum(1 << int(n) for n in np.flatnonzero(left))
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(length: int) -> None:
        nonlocal free
        left[length] -= 1
        if not left[length]:
            free &= ~(1 << length)

    def tighter_pair(room: int, least: int) -> tuple[int, int] | None:
        """Two free lengths that add up to most, over ``least`` and at most ``room``."""
        there = np.flatnonzero(left[:room])
        if not len(there):
            return None
        at = np.searchsorted(there, room - there, "right") - 1
        other = np.where(at >= 0, there[at], 0)
        alone = (other == there) & (left[there] < 2)
        other = np.where(alone, np.where(at > 0, there[np.maximum(at - 1, 0)], 0), other)
        total = np.where(other > 0, there + other, 0)
        best = int(total.argmax())
        return (int(there[best]), int(other[best])) if total[best] > least else None

    number = 0
    while free:
        inside, gap = [], size
        while fitting := free & ((2 << gap) - 1):
            length = fitting.bit_length() - 1
            take(length)
            inside.append(length)
            gap -= length
        if gap and free and len(inside) > 1 and (pair := tighter_pair(gap + inside[-1], inside[-1])):
            smallest = inside.pop()
            left[smallest] += 1
            free |= 1 << smallest
            for length in pair:
                take(length)
                inside.append(length)
        at = 0
        for length in inside:
            row = order[first[length]]
            first[length] += 1
            sequence[row], offset[row] = number, at
            at += length
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, documents: int, size: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` column.

    ``documents`` is about the number of rows and sets the number of groups.
    Sequence ids are unique but not consecutive.  Lengths are from 1 to ``size``.
    """
    groups = max(1, ceil(documents / GROUP_DOCUMENTS))
    dealt = pieces.repartition(groups).withColumn("sequence_id", F.spark_partition_id().cast("long"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            table = pa.Table.from_batches(rows)
            sequence, offset = best_two_fit(table["length"].to_numpy(), size)
            sequence += table["sequence_id"].to_numpy() << 32
            at = table.schema.get_field_index("sequence_id")
            table = table.set_column(at, "sequence_id", pa.array(sequence))
            yield from table.append_column("offset", pa.array(offset)).to_batches()

    return dealt.mapInArrow(place, dealt.withColumn("offset", F.lit(0).cast("long")).schema)
