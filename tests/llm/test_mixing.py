"""Source mixing against water-filling by repeated resharing, on made-up rows."""

import random
from collections import Counter, defaultdict

import pytest

from tickvault.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, row int"


def reshared(sizes, weights, epochs):
    """Targets by resharing the excess until no source is above its cap."""
    target = {s: 0.0 for s in sizes}
    free, left = set(sizes), float(sum(sizes.values()))
    while free:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > epochs * sizes[s]}
        if not over:
            target.update({s: level * weights[s] for s in free})
            break
        target.update({s: float(epochs * sizes[s]) for s in over})
        left -= sum(target[s] for s in over)
        free -= over
    return target


def make(seed, n=400):
    rng = random.Random(seed)
    names = [None, "a", "b", "Z", "ä", "z"]
    rows = [
        (i, " \n".join(["w"] * int(rng.paretovariate(0.9)) ), rng.choices(names, [9, 1, 2, 30, 3, 5])[0], "x", i)
        for i in range(n)
    ]
    return rows + [(n, None, "a", None, None), (n + 1, "", "nothing", "", 0), (None, "one two", "b", "", 0)] * 2


@pytest.mark.parametrize("seed", [1, 2])
def test_targets_are_met(spark, seed):
    rows = make(seed)
    sizes = defaultdict(int)
    for row in rows:
        sizes[row[2]] += len((row[1] or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    expected = reshared(sizes, weights, 3)
    mixed = mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    taken = Counter()
    for r in mixed:
        taken[r.row.source] += r.taken
        assert r.size == len((r.row.text or "").split()) and 0 <= r.taken <= 3 * r.size
        assert r.source_size == sizes[r.row.source]
        assert r.target == pytest.approx(expected[r.row.source])
    assert len(mixed) == len(rows)
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 2


def test_same_mix_for_any_partitioning(spark):
    docs = spark.createDataFrame(make(3), SCHEMA)
    taken = lambda df: Counter((r.row.doc_id, r.taken) for r in mixing.mix(df).collect())
    assert taken(docs) == taken(docs.repartition(7))


def test_repeated_rows_hold_the_taken_words(spark):
    docs = spark.createDataFrame(make(4), SCHEMA)
    mixed = mixing.mix(docs)
    out = mixing.repeated(mixed)
    assert out.columns == docs.columns
    words = Counter()
    for r in out.collect():
        words[r.doc_id] += len((r.text or "").split())
    due = Counter()
    for r in mixed.collect():
        due[r.row.doc_id] += r.taken
    assert +words == +due


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
