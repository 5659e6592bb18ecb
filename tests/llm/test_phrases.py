"""Phrases of made-up texts against plain counting."""

import random
import re
from collections import Counter, defaultdict

from tickvault.llm import phrases

SCHEMA = "doc_id int, text string, lang string, n string, phrase string"


def slow(rows, support, longest, top):
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        frequent, found = [p for p in f if len(p) > 1 and f[p] >= support], []
        for p in frequent:
            around = [q for q in frequent if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * f[q] >= 50 * f[p] for q in around):
                cuts = [(10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                found.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n[lang], -score


def check(spark, rows, support=10, longest=3, top=2000):
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), support, longest, top).collect()
    assert sorted(map(tuple, found)) == sorted(slow(rows, support, longest, top))
    return found


def made_up(n, seed=5):
    rng = random.Random(seed)
    words = ["New", "york", "City", "ÉCOLE", "é", "a", "b c", "x" * 300, "and"]
    for i in range(n):
        parts = [rng.choice(words) + rng.choice([" ", "  ", "\t", ", ", "\n", ".", " \r"]) for _ in range(rng.randint(0, 40))]
        yield i, "".join(parts) + "new york city " * rng.randint(0, 2), rng.choice(["en", "de", None, "und"]), "n", "p"


def test_phrases_match_plain_counting(spark):
    rows = [*made_up(300), (-1, None, "en", None, None), (-2, "", None, None, None), (-3, "Lone text", "xx", None, None)]
    assert len(check(spark, rows + rows[:9])) > 50
    check(spark, rows, support=3, longest=4, top=7)


def test_shards_that_split_the_texts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BUCKET", 500)
    rows = list(made_up(200, seed=8))
    texts = [r[1].encode().translate(phrases.PIECES) for r in rows]
    shards = [phrases.Shard(phrases.one_shard({"en": texts[i : i + 9]}).iloc[0]) for i in range(0, len(rows), 9)]
    assert sum((s.words > 0).sum() for s in shards) == sum(len(t.split()) for t in texts)
    check(spark, rows)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
