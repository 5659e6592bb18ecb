"""Find phrases whose words belong together, in each language.

Partitioned mining: every shard of the texts lists the phrases that are frequent in it,
the lists are united, and the phrases in the union are counted exactly over all texts.

A phrase that occurs ``support`` times somewhere reaches its proportional share of that in
one shard at least.  Shards are many, so the share is one occurrence, and a shard lists
every phrase it holds.  It lists them by hash and with their counts, so the union is also
cut down to hashes that reach ``support`` altogether.  Only for those do words travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.repeats import answered, bits_of, each_row, parts, short_lived_shuffles, stored
from tickvault.operators.reconcile import top_k_per_key
from tickvault.session import checkpoint_root

#: Bytes of text after which a shard ends, and phrases that a bucket of the union is meant for.
SHARD_BYTES, BUCKET = 1 << 23, 1 << 22
#: What ends a piece of text, and A-Z in lower case.
PIECES = bytes(10 if chr(c) in ".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else 32 if c == 9 else c for c in range(256))
SHARDS = "langs array<string>, ends array<bigint>, vocabulary binary, vocabulary_bytes bigint, words binary, n bigint"
MIX = np.uint64(0x9E3779B97F4A7C15)


def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as numbered words, about ``SHARD_BYTES`` in a row."""
    held, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            data = text.encode("utf-8", "replace").translate(PIECES)
            held.setdefault(lang, []).append(data)
            size += len(data) + 1
            if size >= SHARD_BYTES:
                yield one_shard(held)
                held, size = {}, 0
    if held:
        yield one_shard(held)


def one_shard(texts: dict[str, list[bytes]]) -> pd.DataFrame:
    """One row: the words of each language on end, with word 0 after every piece."""
    of_each = [b"\n".join([*own, b""]) for own in texts.values()]
    data = np.frombuffer(b"\n" + b"".join(of_each), np.uint8)
    inside, breaks = data != 32, data == 10
    begins = inside & (breaks | np.insert(~inside | breaks, 0, True)[:-1])
    offsets = np.append((np.cumsum(inside) - 1)[begins], inside.sum()).astype(np.int32)
    words = pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    coded = words.dictionary_encode()
    vocabulary, numbers = b" ".join(coded.dictionary.to_pylist()), coded.indices.to_numpy().astype("<i4")
    ends = np.cumsum(begins)[np.cumsum([len(own) for own in of_each])]
    packed = [pa.compress(part, "zstd", asbytes=True) for part in (vocabulary, numbers.tobytes())]
    row = list(texts), ends.tolist(), packed[0], len(vocabulary), packed[1], len(numbers)
    return pd.DataFrame([row], columns=["langs", "ends", "vocabulary", "vocabulary_bytes", "words", "n"])


class Shard:
    """The words of some texts, by language."""

    def __init__(self, row):
        self.langs, self.ends = list(row.langs), np.asarray(row.ends, np.int64)
        self.vocabulary = pa.decompress(row.vocabulary, row.vocabulary_bytes, "zstd", asbytes=True).split(b" ")
        self.words = np.frombuffer(pa.decompress(row.words, 4 * row.n, "zstd", asbytes=True), "<i4")
        self.lang = np.searchsorted(self.ends, np.arange(len(self.words)), "right")

    def phrases(self, longest: int) -> Iterator[np.ndarray]:
        """Where phrases of one word, two words and so on begin."""
        at = np.flatnonzero(self.words)
        for size in range(1, longest + 1):
            yield at
            at = at[self.words[np.minimum(at + size, len(self.words) - 1)] != 0]

    def hashes(self, longest: int) -> np.ndarray:
        """A hash for every phrase, by length and then place."""
        keys = lambda strings: pd.util.hash_array(np.array(strings, object), categorize=False)
        words, langs = keys([w.decode("utf-8", "replace") for w in self.vocabulary])[self.words], keys(self.langs)[self.lang]
        found = []
        for size, at in enumerate(self.phrases(longest), 1):
            mixed = langs[at]
            for offset in range(size):
                mixed = (mixed ^ words[at + offset]) * MIX
                mixed ^= mixed >> np.uint64(29)
            found.append(mixed)
        return np.concatenate(found)

    def counted(self, wanted: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
        """Exact counts of the phrases that ``wanted`` marks."""
        langs, vocabulary, done = pa.array(self.langs, pa.string()), pa.array(self.vocabulary, pa.binary()), 0
        for size, at in enumerate(self.phrases(longest), 1):
            chosen = at[wanted[done : done + len(at)]]
            done += len(at)
            keys, below = self.lang[chosen], len(langs)
            for offset in range(size):
                if below * len(vocabulary) >= 1 << 62:
                    different, keys = np.unique(keys, return_inverse=True)
                    below = len(different)
                keys = keys * len(vocabulary) + self.words[chosen + offset]
                below *= len(vocabulary)
            _, first, times = np.unique(keys, return_index=True, return_counts=True)
            first = chosen[first]
            spelled = [vocabulary.take(pa.array(self.words[first + offset])) for offset in range(size)]
            phrase = pc.binary_join_element_wise(*spelled, b" ").cast(pa.string())
            words = np.full(len(first), size, np.int32)
            yield pa.RecordBatch.from_pydict({"lang": langs.take(pa.array(self.lang[first])), "phrase": phrase, "words": words, "f": times})


def listed(longest: int, buckets: int):
    """A shard's phrases as hashes with their counts, for the buckets of the union."""

    def send(row) -> pd.DataFrame:
        hashes, times = np.unique(Shard(row).hashes(longest), return_counts=True)
        return parts(row.block, hashes, times, buckets)

    return send


def frequent_phrases(docs: DataFrame, support: int, longest: int, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases that occur ``support`` times, and the number of words of each language.

    The first has columns ``(lang, phrase, words, f)``, the second ``(lang, n)``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))

    def often(times: np.ndarray, first: np.ndarray, shards: np.ndarray) -> np.ndarray:
        return np.repeat(np.add.reduceat(times, first) >= support, shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pandas().itertuples(index=False):
                shard = Shard(row)
                hashes = shard.hashes(longest)
                known = np.zeros(1 << 24, bool)  # by first bits: what it lets in by mistake lacks support in the end
                known[np.unique(hashes)[bits_of(row.frequent)] >> np.uint64(40)] = True
                yield from shard.counted(known[hashes >> np.uint64(40)], longest)

    def sizes(row) -> pd.DataFrame:
        shard = Shard(row)
        return pd.DataFrame({"lang": shard.langs, "n": np.bincount(shard.lang[shard.words > 0], minlength=len(shard.langs))})

    with short_lived_shuffles(spark):
        blocks = stored(texts.mapInPandas(shards, SHARDS).select(F.monotonically_increasing_id().alias("block"), "*"))
        words = blocks.agg(F.sum("n")).first()[0] or 0
        union = answered(blocks, listed(longest, words * longest // BUCKET + 1), often, "frequent")
        counts = blocks.join(union, "block").mapInArrow(count, "lang string, phrase string, words int, f bigint")
        counts = stored(counts.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where(F.col("f") >= support))
    n = blocks.mapInPandas(each_row(sizes), "lang string, n bigint").groupBy("lang").agg(F.sum("n").alias("n"))
    return counts, n


def part(first: Column, size: Column) -> Column:
    """``size`` words of a phrase from word ``first`` on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def inner_phrases(longest: int) -> Column:
    """The shorter phrases of two words or more inside a phrase."""
    return F.array(*(
        F.when(F.col("words") > size, part(F.lit(first), F.lit(size)))
        for size in range(2, longest) for first in range(1, longest - size + 2)
    ))


def collocations(
    docs: DataFrame, support: int = 10, longest: int = 3, top: int = 2000, absorbed: int = 50,
    text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """Each language's best phrases: ``(lang, rank, phrase, a, l, r, n, score)``.

    Phrases have two to ``longest`` words, don't cross punctuation or line breaks, and occur
    ``a`` times, ``support`` at least.  Cut in two, the parts occur ``l`` and ``r`` times and
    the score is a million times a * a / (l * r), rounded down; the cut with the least score
    counts, the first of equal ones.  ``n`` counts all words.  A phrase inside a longer one
    with ``absorbed`` percent of its occurrences or more is left out.  A-Z count as lower
    case, a null language is ``und``, a null text is empty.
    """
    counts, n = frequent_phrases(docs, support, longest, text_col, lang_col)
    phrases = counts.where("words > 1")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", F.col("f").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("left"),
                       part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    occurrences = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
    cuts = cuts.join(occurrences("left", "l"), ["lang", "left"]).join(occurrences("right", "r"), ["lang", "right"])
    exact = lambda name: f"cast({name} as decimal(38,0))"
    score = F.expr(f"(1000000 * {exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})")
    least = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least")
    scored = cuts.groupBy("lang", "phrase", "a").agg(least)
    longer = phrases.select("lang", F.explode(inner_phrases(longest)).alias("phrase"), F.col("f").alias("longer"))
    longer = longer.where("phrase IS NOT NULL").groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {absorbed} * a")
    best = top_k_per_key(kept.select("lang", "phrase", "a", "least.*"), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "rank")
    return best.join(n, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
