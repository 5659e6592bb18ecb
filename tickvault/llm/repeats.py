"""Remove passages that an earlier document already holds.

A byte goes when it lies in a string of ``WINDOW`` bytes that also starts in a
document with a smaller id.  Such strings are found as in the blockwise construction
of a suffix array: a difference-cover sample of all suffixes is compared first, and
the other suffixes one bucket at a time, only where the sample says that they tie.

* Texts are stored in blocks of about a megabyte, which later steps read.
* Of every 21 positions, the five of the cover are sampled.  Two equal windows always
  have a sampled position in common, with equal ``PIECE`` bytes from there on.
* A block sends the sorted hashes of its strings to the buckets in packed form, each
  once, however many of its documents hold it.  A bucket answers with one bit for each.

A bucket thus gets a common string once from each block, not once from each document.
Order within a bucket is by hash, as only equal strings matter.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.session import checkpoint_root

WINDOW = 50
#: Any distance between two positions, modulo the period, is one between two positions of the cover.
PERIOD, COVER = 21, np.array([3, 6, 7, 12, 14])
PIECE = WINDOW - PERIOD + 1
#: Bytes and documents after which a block ends, and strings that a bucket is meant for.
BLOCK_BYTES, BLOCK_DOCS, BUCKET = 1 << 20, 1 << 15, 1 << 21
#: Hash bits that tell sampled strings apart; the others hold the document's place in its block.
PIECE_BITS = np.uint64(0xFFFF_FFFF_FFFF_0000)
BLOCKS = "ids array<bigint>, sizes array<bigint>, digests array<string>, texts binary, n_bytes bigint"
PARTS = "bucket bigint, block bigint, n bigint, strings binary, owners binary"
ANSWERS = "bucket bigint, block bigint, n bigint, bits binary"


def string_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each start on."""
    found = np.full(len(starts), length, np.uint64)
    if len(starts):
        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        for offset in [*range(0, length - 8, 8), length - 8]:
            found ^= words[starts + offset]
            found *= np.uint64(0x9E3779B97F4A7C15)
            found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        found ^= found >> np.uint64(29)
    return found


def among(hashes: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which hashes are in a sorted list; most of the others fail on their first 20 bits."""
    known = np.zeros(1 << 20, bool)
    known[listed >> np.uint64(44)] = True
    found = known[hashes >> np.uint64(44)]
    maybe = np.flatnonzero(found)
    near = np.searchsorted(listed, hashes[maybe])
    found[maybe] = listed[np.minimum(near, len(listed) - 1)] == hashes[maybe] if len(maybe) else False
    return found


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, n: int, kind: type = np.uint64) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, n * 8, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(kind).ravel()


class Block:
    """Some documents' bytes on end, by ascending id."""

    def __init__(self, row):
        self.ids, self.sizes = np.asarray(row.ids, np.int64), np.asarray(row.sizes, np.int64)
        self.data = np.frombuffer(pa.decompress(row.texts, row.n_bytes, "zstd", asbytes=True), np.uint8)
        self.ends = np.cumsum(self.sizes)
        self.doc = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.sizes)

    @cached_property
    def sample(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the cover that start a whole piece, and the pieces' hashes."""
        at = (np.arange(0, len(self.data), PERIOD)[:, None] + COVER).ravel()
        at = at[at < len(self.data)]
        at = at[at + PIECE <= self.ends[self.doc[at]]]
        return at, string_hashes(self.data, at, PIECE) & PIECE_BITS

    def pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """Different sampled pieces in order, and whether several documents here hold them."""
        at, hashes = self.sample
        both = np.sort(hashes | self.doc[at].astype(np.uint64))
        pieces = both & PIECE_BITS
        first = np.flatnonzero(np.diff(pieces, prepend=~pieces[:1]))
        last = np.append(first[1:], len(both))[: len(first)] - 1
        return pieces[first], both[first] != both[last]

    def windows(self, shared: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, ...]:
        """Starts of windows around shared pieces, their different hashes, first places and numbers."""
        at, hashes = self.sample
        at = at[among(hashes, shared)]
        change = np.zeros(PERIOD + len(self.data), np.int8)
        change[at] += 1
        change[at + PERIOD] -= 1
        copied = np.zeros(len(self.ids), bool)
        copied[copies] = True
        starts = np.flatnonzero(np.cumsum(change, dtype=np.int8)[PERIOD - 1 :])
        doc = self.doc[starts]
        starts = starts[(starts + WINDOW <= self.ends[doc]) & ~copied[doc]]
        return starts, *np.unique(string_hashes(self.data, starts, WINDOW), return_index=True, return_inverse=True)


def text_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for batch in batches:
        for doc, text in zip(batch["id"], batch["text"], strict=True):
            held.append((doc, text.encode("utf-8", "replace")))
            size += len(held[-1][1])
            if size >= BLOCK_BYTES or len(held) >= BLOCK_DOCS:
                yield one_block(held)
                held, size = [], 0
    if held:
        yield one_block(held)


def one_block(docs: list[tuple[int, bytes]]) -> pd.DataFrame:
    docs.sort(key=lambda d: d[0])
    ids, texts = zip(*docs, strict=True)
    data = b"".join(texts)
    digests = [hashlib.blake2b(text, digest_size=16).hexdigest() for text in texts]
    packed = pa.Codec("zstd", compression_level=5).compress(data, asbytes=True)
    row = list(ids), [len(text) for text in texts], digests, packed, len(data)
    return pd.DataFrame([row], columns=["ids", "sizes", "digests", "texts", "n_bytes"])


def parts(block: int, strings: np.ndarray, owners: np.ndarray, buckets: int) -> pd.DataFrame:
    """Sorted strings, cut where the next bucket begins."""
    of = ((strings >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.searchsorted(of, np.arange(buckets + 1, dtype=np.uint64))
    rows = [
        (b, block, high - low, pack(np.diff(strings[low:high], prepend=np.uint64(0))), pack(owners[low:high]))
        for b, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if high > low
    ]
    return pd.DataFrame(rows, columns=["bucket", "block", "n", "strings", "owners"])


def answer(group: pd.DataFrame, judge: Callable) -> pd.DataFrame:
    """Sort a bucket's strings and give each block a bit for each string it sent."""
    strings = np.concatenate([np.cumsum(unpack(s, n), dtype=np.uint64) for s, n in zip(group["strings"], group["n"], strict=True)])
    owners = np.concatenate([unpack(o, n, np.int64) for o, n in zip(group["owners"], group["n"], strict=True)])
    order = np.argsort(strings)
    first = np.flatnonzero(np.diff(strings[order], prepend=~strings[order[:1]]))
    bits = np.empty(len(strings), bool)
    bits[order] = judge(owners[order], first, np.diff(first, append=len(strings)))
    cut = np.split(bits, np.cumsum(group["n"])[:-1])
    return group[["bucket", "block", "n"]].assign(bits=[np.packbits(b).tobytes() for b in cut])


def several_hold(several: np.ndarray, first: np.ndarray, times: np.ndarray) -> np.ndarray:
    return np.repeat((times > 1) | (several[first] > 0), times)


def smaller_holds(least: np.ndarray, first: np.ndarray, times: np.ndarray) -> np.ndarray:
    return np.repeat(np.minimum.reduceat(least, first), times) < least


def bits_of(answers) -> np.ndarray:
    """A block's answers on end, in the order of its strings."""
    if answers is None or not len(answers):
        return np.zeros(0, bool)
    ordered = sorted(answers, key=lambda a: a["bucket"])
    return np.concatenate([np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["n"]) for a in ordered]).astype(bool)


def places(listed) -> np.ndarray:
    return np.asarray([] if listed is None else listed, np.int64)


def shared_windows(row) -> tuple[Block, tuple[np.ndarray, ...]]:
    block = Block(row)
    return block, block.windows(block.pieces()[0][bits_of(row.shared)], places(row.copies))


def without_repeats(row) -> pd.DataFrame:
    """Bytes, removed bytes, removed runs and the rest's SHA-256 of a block's documents."""
    block, (starts, _, first, number) = shared_windows(row)
    own = block.ids[block.doc[starts]]
    starts = starts[bits_of(row.earlier)[number] | (own > own[first][number])]
    change = np.zeros(len(block.data) + 1, np.int8)
    change[starts] += 1
    change[starts + WINDOW] -= 1
    gone = np.cumsum(change[:-1], dtype=np.int8) > 0
    copies, rows = set(places(row.copies).tolist()), []
    for i, (doc, size, end) in enumerate(zip(block.ids, block.sizes, block.ends, strict=True)):
        lost = gone[end - size : end] if i not in copies else np.full(size, size >= WINDOW)
        runs = int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum())
        kept = hashlib.sha256(block.data[end - size : end][~lost]).hexdigest()
        rows.append((doc, size, int(lost.sum()), runs, kept))
    return pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def each_row(work: Callable) -> Callable:
    """A function for ``mapInPandas`` that works on one block at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield work(row)

    return run


@contextmanager
def short_lived_shuffles(spark: SparkSession):
    """Let Spark delete a query's shuffle files once its result is written."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(result: DataFrame) -> DataFrame:
    """The result as a table in the shared folder."""
    spark = result.sparkSession
    path = f"{checkpoint_root(spark)}/repeats-{uuid.uuid4().hex}.parquet"
    result.write.parquet(path)
    return spark.read.parquet(path)


def copied_places(blocks: DataFrame) -> DataFrame:
    """For each block the places of documents whose whole text an earlier one has."""
    listed = blocks.select("block", F.posexplode(F.arrays_zip("ids", "digests")).alias("place", "doc")).select("block", "place", "doc.*")
    # A text comes from each block once, however many of its documents have it.
    held = listed.groupBy("block", "digests").agg(
        F.min("ids").alias("least"), F.max("ids").alias("greatest"), F.collect_list(F.struct("ids", "place")).alias("docs")
    )
    first = held.groupBy("digests").agg(F.min("least").alias("first_id"), F.max("greatest").alias("last_id")).where("first_id < last_id")
    copies = held.join(first, "digests").select("block", "first_id", F.inline("docs")).where("ids > first_id")
    return copies.groupBy("block").agg(F.collect_list("place").alias("copies"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``(id_col, n_bytes, n_removed, n_spans, kept_sha256)``.

    Ids are whole numbers.  Texts count as UTF-8 bytes, null as empty.  ``n_spans`` counts
    maximal removed runs and ``kept_sha256`` is the checksum of the other bytes.  Rows of
    equal id don't remove each other's text; rows with a null id keep theirs and remove none.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    with short_lived_shuffles(spark):
        blocks = texts.where("id IS NOT NULL").mapInPandas(text_blocks, BLOCKS).select(F.monotonically_increasing_id().alias("block"), "*").checkpoint()
        size = blocks.agg(F.sum("n_bytes")).first()[0] or 0
        copies = stored(copied_places(blocks))
        shared = answered(blocks, sampled_parts(size * len(COVER) // PERIOD // BUCKET + 1), several_hold, "shared")
        marked = blocks.join(shared, "block", "left").join(copies, "block", "left")
        earlier = answered(marked, window_parts(size // 4 // BUCKET + 1), smaller_holds, "earlier")
    result = marked.join(earlier, "block", "left").mapInPandas(
        each_row(without_repeats), "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )
    kept = F.encode("text", "UTF-8")
    unknown = texts.where("id IS NULL").select(
        "id", F.octet_length("text").cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"), F.sha2(kept, 256)
    )
    return result.union(unknown).withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)).withColumnRenamed("id", id_col)


def sampled_parts(buckets: int) -> Callable:
    def send(row) -> pd.DataFrame:
        pieces, several = Block(row).pieces()
        return parts(row.block, pieces, several.astype(np.int64), buckets)

    return send


def window_parts(buckets: int) -> Callable:
    def send(row) -> pd.DataFrame:
        block, (starts, hashes, first, _) = shared_windows(row)
        return parts(row.block, hashes, block.ids[block.doc[starts[first]]], buckets)

    return send


def answered(blocks: DataFrame, send: Callable, judge: Callable, name: str) -> DataFrame:
    """Every block's answers from all buckets, stored."""
    sent = blocks.mapInPandas(each_row(send), PARTS)
    answers = sent.groupBy("bucket").applyInPandas(lambda group: answer(group, judge), ANSWERS)
    return stored(answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "n", "bits")).alias(name)))
