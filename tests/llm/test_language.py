"""Language identification on made-up sentences and odd rows."""

import random

import numpy as np

from tickvault.llm import language

WORDS = {
    "en": "the of and with that this which have from they were their would there what",
    "de": "der die und mit dass das ist nicht von sie waren ihre würde dort schön",
    "fr": "le la et avec que cette qui ont dans ils étaient leurs serait où très",
    "es": "el los y con que esta cual han desde ellos eran sus sería allí qué",
}
SCHEMA = "doc_id long, text string, lang string, score string"


def rows(n, seed):
    rng = random.Random(seed)
    return [
        (i, " ".join(rng.choices(WORDS[lang].split(), k=rng.randint(6, 60))).capitalize() + ".", lang, "x")
        for i, lang in enumerate(rng.choices(list(WORDS), k=n))
    ]


def test_families():
    assert language.family_of("pt-BR") == language.family_of("fr") == "romance"
    assert language.family_of("xx") == "xx"


def test_features_do_not_depend_on_chunks(monkeypatch):
    text = " ".join(WORDS["fr"].split() * 9) + " 12 \U00020000a"
    whole = language.trigram_features(text)
    monkeypatch.setattr(language, "CHUNK", 5)
    assert np.allclose(language.trigram_features(text), whole)
    assert not language.trigram_features("12 %%").any() and not language.trigram_features(None).any()


def test_held_out_accuracy_and_odd_rows(spark):
    model = language.fit(spark.createDataFrame(rows(400, 1), SCHEMA), sample_per_language=60)
    odd = [(900, None, "en", None), (901, "", None, None), (902, "123 !!", None, None), (903, "der " * 300_000, "de", None)]
    docs = spark.createDataFrame(rows(400, 2) + odd, SCHEMA)
    found = docs.select("doc_id", "lang", language.predict(docs.text, model).alias("p")).collect()
    assert [(r.p.lang, r.p.score) for r in found if 900 <= r.doc_id < 903] == [("und", 0.0)] * 3
    known = [r for r in found if r.doc_id < 900 or r.doc_id == 903]
    assert all(0 <= r.p.score <= 1 for r in known)
    assert sum(r.p.lang == r.lang for r in known) >= 0.98 * len(known)


def test_without_labels_or_with_one(spark):
    docs = spark.createDataFrame([(1, "some text", None, None), (2, "more", "en", None)], SCHEMA)
    none = language.fit(docs.where("lang IS NULL"))
    assert docs.select(language.predict(docs.text, none).alias("p")).first().p.lang == "und"
    one = language.fit(docs)
    assert tuple(docs.select(language.predict(docs.text, one).alias("p")).first().p) == ("en", 1.0)
