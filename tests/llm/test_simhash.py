"""Near-duplicate groups against a comparison of all pairs of made-up rows."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tickvault.llm import simhash
from tickvault.llm.components import connected_components

SCHEMA = "doc_id long, text string, component string"


def slow_fingerprint(text, width=3):
    words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", text or "") if w]
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    if not words:
        return 0
    grams = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_pairs(ids, prints, radius):
    """Smallest id reachable over links between all pairs."""
    reach = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if (prints[i] ^ prints[j]).bit_count() <= radius and reach[j] < reach[i]:
                    reach[i], changed = reach[j], True
    return reach


def test_fingerprint_matches_definition():
    texts = ["", None, "  \t ", "One", "one TWO", "a b c", "É a\x0bB c\x1cd e f", "x " * 500, "a b c d e"]
    for text in texts:
        assert simhash.text_fingerprint(text) % (1 << 64) == slow_fingerprint(text)


def test_long_texts_are_hashed_whole(monkeypatch):
    text = " ".join(str(i) for i in range(1000))
    whole = simhash.text_fingerprint(text)
    monkeypatch.setattr(simhash, "CHUNK", 7)
    assert simhash.text_fingerprint(text) == whole


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, radius):
    rng = random.Random(radius)
    prints = [rng.getrandbits(64) for _ in range(12)] + [0]
    for _ in range(90):
        near = rng.choice(prints)
        for _ in range(rng.randint(1, 3)):
            near ^= 1 << rng.randrange(64)
        prints.append(near)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), radius)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    expected = groups_by_pairs(range(len(prints)), prints, radius)
    ours = [roots.get(p, p) for (p,) in signed]
    for i in range(len(prints)):
        for j in range(i):
            assert (ours[i] == ours[j]) == (expected[i] == expected[j])


def test_groups_and_survivors_with_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(200))
    rows = [
        (5, base, "x"), (3, base.upper(), "x"), (9, base, None), (9, base, None),
        (4, "quite another text of a few words", "y"), (7, None, "z"), (6, "", "z"),
        (None, "a row without an id", "n"), (None, "a row without an id", "n"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = simhash.near_duplicates(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(5, 3), (3, 3), (9, 3), (9, 3), (4, 4), (7, 6), (6, 6), (None, None), (None, None)], key=str
    )
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [rows[1], rows[4], rows[6], rows[7]], key=str
    )


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0


def test_components_of_a_long_chain(spark):
    step = spark.range(300).select(F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + 1).alias("b"))
    roots = connected_components(step).agg(F.count("*"), F.countDistinct("root")).first()
    assert tuple(roots) == (301, 1)
