"""The corpus pipeline on made-up documents; the credential is made up for the test."""

import os
from collections import Counter

import pytest

from tickvault.llm import packing
from tickvault.llm.queries import tokenizer_definition

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect(spark, scratch_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    english, german = "the cat and the dog went with them to that house ", "der Hund und die Katze gehen nicht mit das Haus "
    rows = [(i, f"{english}{i} {i * 7} item", "en", "a", 0) for i in range(20)]
    rows += [(20 + i, f"{german}{i} {i * 5} Ding", "de", "b", 0) for i in range(20)]
    rows += [(50, rows[0][1], "en", "a", 0), (51, "123 456", None, "b", 0), (52, None, None, None, None)]
    rows += [(53, english + "token = abcdefabcdefabcdef0123", "en", None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{scratch_dir}/{len(kept)}"
        stage(spark, docs, scratch_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = docs.collect()
    ids = {name: {r.doc_id for r in found} for name, found in kept.items()}
    assert ids["language identification"] == {r[0] for r in rows} - {51, 52}
    assert 50 not in ids["near-duplicate removal"]
    redacted = {r.doc_id: r for r in kept["secret redaction"]}
    assert set(redacted) == ids["near-duplicate removal"]
    assert redacted[53].text == english + "[secret]" and redacted[53].n_chars == len(redacted[53].text)
    packed = corpus_pipeline.pack_sequences(spark, docs, scratch_dir).collect()
    assert len(packed) == len(kept["source mixing"])
    words = packing.WordEncoder(tokenizer_definition())
    expected = Counter((r.doc_id, words.encode(r.text) + (1).to_bytes(4, "little")) for r in kept["source mixing"])
    assert Counter((p.doc_id, bytes(p.ids)) for p in packed) == expected
