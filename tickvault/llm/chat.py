"""Format conversations as training texts, with a mask over what is learned.

A conversation becomes one text, each turn of it ``<|turn|>role<|text|>text<|end|>``
and a line break.  In roles and texts a backslash goes between ``<`` and ``|``, and
one more where backslashes stand there already, so no text can end a turn or begin
one, and ``turns_of`` gives back what was put in.

Texts are put together by columns: the lengths of all segments give their places in
one buffer, and every column is copied there at once through an index of places.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
#: Bytes copied at a time, which bounds the index of places.
CHUNK = 1 << 20
ESCAPED = re.compile(r"<\\(\\*)\|")


def bytes_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column on end, and where each string begins and ends there."""
    strings = pc.cast(column, pa.large_string()).combine_chunks()
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[strings.offset : strings.offset + len(strings) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def escaped(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return pc.replace_substring_regex(pc.fill_null(column, ""), r"<(\\*)\|", r"<\\\1|")


def scatter(out: np.ndarray, data: np.ndarray, bounds: np.ndarray, places: np.ndarray) -> None:
    """Copy the strings between ``bounds`` in ``data`` to their ``places`` in ``out``."""
    moves = places - bounds[:-1]
    for start in range(int(bounds[0]), int(bounds[-1]), CHUNK):
        stop = min(start + CHUNK, int(bounds[-1]))
        of_each = np.diff(np.clip(bounds, start, stop))
        out[np.repeat(moves, of_each) + np.arange(start, stop)] = data[start:stop]


def assemble(turns: pa.Table, learned: Sequence[str]) -> pa.RecordBatch:
    """One row for each conversation of ``turns``, whose rows are in order."""
    columns = [bytes_of(escaped(turns[name])) for name in ("role", "text")]
    (_, roles), (_, texts) = columns
    n = len(turns)
    fixed = [np.frombuffer(mark.encode(), np.uint8) for mark in (TURN, TEXT, END)]
    lengths = np.empty((n, 5), np.int64)
    lengths[:, 0], lengths[:, 2], lengths[:, 4] = map(len, fixed)
    lengths[:, 1], lengths[:, 3] = np.diff(roles), np.diff(texts)
    ends = np.cumsum(lengths).reshape(n, 5)
    places = ends - lengths
    buffer = pa.allocate_buffer(int(ends[-1, -1]))
    out = np.frombuffer(buffer, np.uint8)
    for segment, mark in zip((0, 2, 4), fixed, strict=True):
        out[places[:, segment, None] + np.arange(len(mark))] = mark
    for segment, (data, bounds) in zip((1, 3), columns, strict=True):
        scatter(out, data, bounds, places[:, segment])

    ids = turns["id"].combine_chunks()
    first = np.flatnonzero(np.diff(pc.dictionary_encode(ids, "encode").indices.to_numpy(), prepend=-1))
    offsets = np.append(places[first, 0], len(out)).astype(np.int32)
    trained = np.flatnonzero(pc.is_in(turns["role"], pa.array(learned, pa.string())).to_numpy())
    begin = places[first, 0][np.searchsorted(first, trained, "right") - 1]
    spans = pa.StructArray.from_arrays([places[trained, 3] - begin, ends[trained, 3] - begin], ["start", "end"])
    return pa.RecordBatch.from_pydict({
        "id": ids.take(pa.array(first)),
        "n_turns": np.diff(first, append=n),
        "formatted": pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), buffer),
        "learned": pa.ListArray.from_arrays(np.append(np.searchsorted(trained, first), len(trained)).astype(np.int32), spans),
    })


def whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows again, in tables that each hold all rows of their conversations."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("id")
        if held and held[-1].column("id")[-1].as_py() != ids[0].as_py():
            yield pa.Table.from_batches(held)
            held = []
        codes = pc.dictionary_encode(ids, "encode").indices.to_numpy()
        last = int(np.searchsorted(codes, codes[-1]))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def format_chats(
    turns: DataFrame, learned: Sequence[str] = ("assistant",),
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``(id_col, n_turns, formatted, learned)``.

    ``learned`` lists the texts of the roles to learn from, as ``start`` and ``end`` in
    bytes of ``formatted`` in UTF-8.  Turns go by number, those without one first; equal
    numbers go by role and text, and repeated rows are repeated turns.  Null roles and
    texts count as empty, and rows with a null id are one conversation.
    """
    kind = turns.schema[id_col].dataType.simpleString()
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
    )
    in_order = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text")
    roles = list(learned)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_conversations(batches):
            yield assemble(table, roles)

    schema = f"id {kind}, n_turns long, formatted string, learned array<struct<start:long,end:long>>"
    return in_order.mapInArrow(build, schema).withColumnRenamed("id", id_col)


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    turns = (turn.removeprefix(TURN).split(TEXT) for turn in formatted.split(END)[:-1])
    return [(unescaped(role), unescaped(text)) for role, text in turns]


def learned_texts(formatted: str, spans) -> list[str]:
    """The texts that the mask covers, as they were before formatting."""
    data = formatted.encode()
    return [unescaped(data[s["start"] : s["end"]].decode()) for s in spans]
