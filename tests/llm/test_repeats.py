"""Removal of repeated passages against a search of every window in made-up texts."""

import hashlib
import random

from tickvault.llm import repeats


def slow(rows):
    starts = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            if doc is not None:
                starts[data[i : i + 50]] = min(doc, starts.get(data[i : i + 50], doc))
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if doc is not None and starts[data[i : i + 50]] < doc:
                gone[i : i + 50] = [True] * 50
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        yield doc, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()


def test_every_repeated_window_goes(spark):
    rng = random.Random(6)
    make = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [make(n) for n in (49, 50, 51, 80, 200, 30)] + ["a" * 70, "ab" * 40]
    rows = []
    for i in range(120):
        parts = [make(rng.randint(0, 60)) + rng.choice(passages) for _ in range(rng.randint(0, 5))]
        rows.append((i * 3, "".join(parts) + make(rng.randint(0, 9))))
    rows += [(1000 + i, rows[i][1]) for i in range(10)] + [(5, None), (7, ""), (2000, passages[4]), (2000, passages[4])]
    rows += [(None, passages[4])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, window string")
    found = [tuple(r) for r in repeats.repeated_passages(docs).collect()]
    assert sorted(found, key=str) == sorted(slow(rows), key=str)


def test_empty_table(spark):
    assert repeats.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
