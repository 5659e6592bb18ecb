"""Licence scans on made-up texts."""

import random
import re

from tickvault.llm import licenses


def slow_places(text):
    """Every word number at which a plain phrase starts."""
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    return words, [
        (i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]


def test_phrases_match_a_word_by_word_search():
    rng = random.Random(1)
    parts = ["MIT", "license", "License,", "apache", "general", "public", "é", "\x7f", "x", "-", "mit-license"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(500)] + [None, "", "mit license " * 2000]
    for text in texts:
        words, places = slow_places(text)
        n_words, n_base, first, last, base, labels, _ = licenses.scan_text(text)
        assert (n_words, n_base) == (len(words), len(places))
        starts = [i for i, _ in places]
        assert (first, last) == ((min(starts), max(starts)) if starts else (None, None))
        assert base == ",".join(sorted({label for _, label in places}))
        assert set(base.split(",")) <= set(labels.split(",")) | {""}


def labels(text):
    return licenses.scan_text(text)[5]


def test_rules_and_containment():
    assert len(licenses.RULES) >= 200
    assert labels("Licensed under the Apache License, Version 2.0.") == "apache,apache-2.0"
    assert labels("GNU Lesser General Public License v2.1") == "gpl,lgpl"
    assert labels("// SPDX-License-Identifier: BSD-3-Clause") == "bsd-3-clause"
    assert labels("see https://creativecommons.org/licenses/by-nc-sa/4.0/") == "cc-by-nc-sa"
    assert labels("we drove under the bridge with a licence") == ""
    assert licenses.scan_text("plain text")[6] == 0.0


def examples(pattern):
    """Texts that a rule's pattern matches: every alternative, with and without optional parts."""

    def choices(at):
        every, found = set(), {""}
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                every, found, at = every | found, {""}, at + 1
                continue
            if pattern[at] == "(":
                part, at = choices(at + 1)
            elif pattern[at] == "[":
                part, at = {pattern[at + 1]}, pattern.index("]", at)
            elif pattern[at] == "\\":
                part, at = {"x"}, at + 1
            else:
                part = {pattern[at]}
            at += 1
            if pattern[at : at + 1] in ("?", "*", "+"):
                part, at = part | ({""} if pattern[at] != "+" else set()), at + 1
            found = {a + b for a in found for b in part}
        return every | found, at

    return sorted(choices(0)[0])


def test_every_name_identifier_and_address_is_found_alone():
    missed = []
    for label, (_, name, identifier, address) in licenses.LICENCES.items():
        texts = examples(name) + [f"SPDX-License-Identifier: {i}" for i in examples(identifier)] + examples(address)
        missed += [(label, t) for t in texts if label not in labels(t).split(",")]
    assert not missed
    assert labels("SPDX-License-Identifier: AGPL-3.0-only") == "agpl-3.0"
    assert labels("https://creativecommons.org/publicdomain/zero/1.0/") == "cc0-1.0"


def test_rows(spark):
    rows = [(1, "MIT License", "x"), (1, "MIT License", "x"), (2, None, None), (None, "word " * 300_000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string")
    found = docs.select("doc_id", licenses.scan(docs.text).alias("s")).select("doc_id", "s.*").collect()
    assert [tuple(r)[:5] for r in found] == [(1, 2, 1, 0, 0), (1, 2, 1, 0, 0), (2, 0, 0, None, None), (None, 300_000, 0, None, None)]
    assert docs.limit(0).select(licenses.scan(docs.text)).count() == 0


def test_intervals_inside_others_are_found():
    rng = random.Random(9)
    for _ in range(300):
        covered, known = licenses.Covered(), []
        for _ in range(5):
            found = [(s, s + rng.randint(1, 12)) for s in rng.sample(range(60), rng.randint(0, 4))]
            for start, end in found:
                assert covered.holds(start, end) == any(a <= start and end <= b for a, b in known)
            covered.merge(found)
            known += found
