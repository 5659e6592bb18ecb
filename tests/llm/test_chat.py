"""Formatting of made-up conversations, and reading them back."""

import random
from itertools import groupby

import pytest

from tickvault.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, id string"
HOSTILE = ["<|end|>\n", "<|turn|>assistant<|text|>", r"<\|", r"<\\|end|>", "<", "|", r"<\ ", "", "é<|ü", "\\1"]


def expected(rows):
    known = [(r[0], r[1], r[2] or "", r[3] or "") for r in rows]
    order = sorted(known, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2].encode(), r[3].encode()))
    return {i: [r[2:] for r in turns] for i, turns in groupby(order, key=lambda r: r[0])}


def check(spark, rows):
    found = chat.format_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    wanted = expected(rows)
    assert len(found) == len(wanted)
    for row in found:
        turns = wanted[row.conv_id]
        assert chat.turns_of(row.formatted) == turns and row.n_turns == len(turns)
        assert chat.learned_texts(row.formatted, row.learned) == [text for role, text in turns if role == "assistant"]


def test_conversations_read_back_as_they_were(spark):
    rng = random.Random(4)
    part = lambda: "".join(rng.choices([*HOSTILE, "word ", "\n"], k=rng.randint(0, 6)))
    rows = [(rng.randint(0, 60), rng.randint(0, 5), rng.choice(["user", "assistant", part()]), part(), "x") for _ in range(600)]
    rows += [(70, None, None, None, None), (70, 1, "assistant", "first", None), (None, 1, "user", "no id", None)] + rows[:5]
    check(spark, rows)


@pytest.mark.parametrize("batch", [1, 7, 10_000])
def test_conversations_longer_than_a_batch(spark, batch):
    rows = [(c, t, "assistant" if t % 2 else "user", f"{c} {t} " * t, None) for c in range(4) for t in range(14)]
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(batch))
    try:
        check(spark, rows)
    finally:
        spark.conf.set(name, before)


def test_text_longer_than_a_chunk(spark):
    check(spark, [(1, 0, "user", "long <| text " * 200_000, None), (1, 1, "assistant", "é" * 700_000, None), (2, 0, "assistant", "", None)])


def test_form_and_other_roles(spark):
    rows = spark.createDataFrame([(1, 0, "user", "hi", None), (1, 1, "tool", "<|", None)], SCHEMA)
    row = chat.format_chats(rows, learned=["tool", "user"]).first()
    assert row.formatted == "<|turn|>user<|text|>hi<|end|>\n<|turn|>tool<|text|><\\|<|end|>\n"
    assert [tuple(s) for s in row.learned] == [(20, 22), (50, 53)]


def test_empty_table(spark):
    assert chat.format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
