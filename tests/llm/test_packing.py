"""Token packing: exact round trips and tight sequences, on made-up texts."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickvault.llm import packing


@pytest.fixture(scope="module")
def definition():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder, "word_bpe_49k.json").read_text()


def test_words_encode_as_whole_texts(definition, monkeypatch):
    texts = [
        "Hello, WORLD's  end\tof%%% it's 123 12", None, "", " \x1c\x85\xa0x ", "ΑΣ ΟΔΟΣ straße É é ÎLE",
        "a<|endoftext|>b <|ENDOFTEXT|> c<|startoftext|>", "naïve 日本語 　 ok \U0001f600!", "don't DON'T 'll",
    ]
    plain = Tokenizer.from_str(definition)
    for limit in (packing.CACHED_WORDS, 3):
        monkeypatch.setattr(packing, "CACHED_WORDS", limit)
        words = packing.WordEncoder(definition)
        for text in texts * 2:
            expected = plain.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(words.encode(text), "<u4").tolist() == expected


def test_pieces_hold_every_id_once(spark, definition):
    rows = [(1, "word " * 50, "a"), (2, None, None), (2, None, None), (None, "few words", "b"), (4, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    pieces = packing.token_pieces(docs, definition, size=16, with_ids=True)
    packed = packing.pack(pieces, docs.count(), size=16).collect()
    plain = Tokenizer.from_str(definition)
    ids = defaultdict(list)
    for p in sorted(packed, key=lambda p: p.piece):
        part = np.frombuffer(p.ids, "<u4")
        assert (p.length, p.ids_crc32, p.start) == (len(part), zlib.crc32(p.ids), 16 * p.piece)
        ids[p.doc_id] += part.tolist()
    expected = defaultdict(list)
    for doc, text, _ in rows:
        expected[doc] += plain.encode(text or "").ids + [1]
    assert ids == expected
    check_places([(p.sequence_id, p.offset, p.length) for p in packed], 16)


def check_places(places, size):
    ends = defaultdict(int)
    for sequence, offset, length in sorted(places):
        assert offset == ends[sequence]
        ends[sequence] += length
    assert all(end <= size for end in ends.values())
    return len(ends)


@pytest.mark.parametrize("seed", range(4))
def test_sequences_are_full(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(4096, rng.lognormal(5 + seed, 1.2, 5000).astype(int) + 1)
    sequence, offset = packing.best_two_fit(lengths, 4096)
    used = check_places(list(zip(sequence.tolist(), offset.tolist(), lengths.tolist(), strict=True)), 4096)
    large = (lengths > 2048).sum()
    assert used <= max(large, -(-lengths.sum() // 4096)) * 1.01 + 1


def test_two_pieces_replace_the_smallest():
    sequence, _ = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert len(set(sequence.tolist())) == 2 and sequence[0] == sequence[2] == sequence[3]


def test_empty_table(spark, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(docs, definition), 0).count() == 0
