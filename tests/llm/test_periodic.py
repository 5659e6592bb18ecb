"""Periodic runs in made-up texts against a plain search of every period."""

import random

from pyspark.sql import functions as F

from tickvault.llm import periodic


def slow(words):
    """``(start, length, period)`` of every run."""
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(6, 4 * period):
                part = words[start : start + length]
                if not any(part[p:] == part[:-p] for p in range(1, period)):
                    found.append((start, length, period))
            i += i == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def kept(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return b" ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(rng):
    words = []
    for _ in range(rng.randint(0, 8)):
        unit = rng.choices(["a", "b", "é"], k=rng.randint(1, 9))
        if rng.random() < 0.3:
            unit = ["a", "b"] * rng.randint(1, 5) + ["c"]
        words += unit * rng.choice([1, 1, 2, 4, 5, 7]) + unit[: rng.randint(0, len(unit))]
    return [w.encode() for w in words]


def test_runs_match_a_plain_search():
    rng = random.Random(12)
    for _ in range(500):
        texts = [made_up(rng) for _ in range(rng.randint(1, 5))]
        found = list(zip(*(column.tolist() for column in periodic.find_runs(texts)), strict=True))
        assert found == [(i, *run) for i, words in enumerate(texts) for run in slow(words)]


def test_texts_of_a_table(spark):
    rng = random.Random(3)
    texts = [b" ".join(made_up(rng)).decode() for _ in range(60)] + [None, "", " \t\n", "x " * 5, "x\x0b" * 6, "no break " * 7]
    texts += ["a b " * 200_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = rows.select("doc_id", periodic.periodic_runs(F.col("text")).alias("r")).select("doc_id", "r.*").collect()
    assert len(found) == len(texts)
    for row in found:
        words = (texts[row.doc_id] or "").encode().split()
        runs = slow(words) if len(words) < 1000 else [(0, 400_000, 2)]
        assert list(zip(row.starts, row.lengths, row.periods, strict=True)) == runs
        assert row.collapsed.encode() == kept(words, runs)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "text string")
    assert rows.select(periodic.periodic_runs(F.col("text"))).count() == 0
