r"""Conversations as single training strings, with the spans that count towards the loss.

Each turn becomes ``<s>role``, a line break, the text, ``</s>`` and a line break.  Strings in a text that
look like control strings (``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) get a backslash after their first
character, and one more if they already have some, so that taking one away restores the text.

Strings are assembled by column: segment lengths give offsets, offsets give the place of every byte, and
headers and texts are copied into one buffer that Arrow then reads as strings.  Conversations are taken a few
megabytes at a time, so a task needs memory for its longest conversation, whatever their number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickwatch.llm.arrays import blocks, text_bytes

OPEN, CLOSE = "<s>", "</s>\n"
CONTROLS = ((r"<(\\*/?s>)", "<"), (r"\[(\\*/?INST\])", "["))
ASSISTANT = "assistant"
#: Bytes whose places are worked out at once.
COPY_BYTES = 1 << 20


def _escape(texts: pa.Array) -> pa.Array:
    for pattern, first in CONTROLS:
        texts = pc.replace_substring_regex(texts, pattern, first + r"\\\1")
    return texts


def unescape(text: str) -> str:
    if "\\" in text:
        text = re.sub(r"<\\(\\*/?s>)", r"<\1", text)
        text = re.sub(r"\[\\(\\*/?INST\])", r"[\1", text)
    return text


def _role_header(role: str | None) -> bytes:
    plain = (role or "").replace("\\", r"\\").replace("\n", r"\n")
    return f"{OPEN}{plain}\n".encode()


def _read_role(header: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], header)


def _copy(target: np.ndarray, to: np.ndarray, source: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
    """Copy ``size[i]`` bytes from ``source[start[i]]`` to ``target[to[i]]`` for all i."""
    ends = np.cumsum(size)
    at = 0
    while at < len(size):
        # The places of as many segments as fit at once; a longer one is copied as it stands.
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + COPY_BYTES, "right")))
        if stop == at + 1:
            target[to[at] : to[at] + size[at]] = source[start[at] : start[at] + size[at]]
        else:
            some = size[at:stop]
            within = np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some)
            target[np.repeat(to[at:stop], some) + within] = source[np.repeat(start[at:stop], some) + within]
        at = stop


def _starts(keys: pa.Array) -> np.ndarray:
    """The rows whose key differs from the one before; null is a key like any other."""
    here, before = keys[1:], keys[:-1]
    none, was_none = pc.is_null(here), pc.is_null(before)
    new = pc.if_else(pc.or_(none, was_none), pc.xor(none, was_none), pc.not_equal(here, before))
    return np.flatnonzero(np.append(len(keys) > 0, new.to_numpy(zero_copy_only=False)))


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables in which every key is complete; equal keys come one after the other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key)
        if held and keys[0].as_py() != held[-1].column(key)[-1].as_py():
            yield pa.Table.from_batches(held)
            held = []
        cut = int(_starts(keys)[-1])
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_groups(blocks(batches, "text"), "conv_id"):
        table = table.combine_chunks()
        columns = {c: table.column(c).chunk(0) for c in table.column_names}
        roles = pc.fill_null(columns["role"], "").dictionary_encode()
        headers = [_role_header(r) for r in roles.dictionary.to_pylist()]
        head_size = np.array([len(h) for h in headers], np.int64)
        head_at = np.cumsum(head_size) - head_size
        role = roles.indices.to_numpy()
        texts, text_at = text_bytes(_escape(pc.fill_null(columns["text"], "")))
        text_size = np.diff(text_at)

        size = head_size[role] + text_size + len(CLOSE)
        end = np.cumsum(size)
        begin = end - size
        out = np.empty(end[-1], np.uint8)
        _copy(out, begin, np.frombuffer(b"".join(headers), np.uint8), head_at[role], head_size[role])
        content = begin + head_size[role]
        _copy(out, content, texts, text_at[:-1], text_size)
        out[(end[:, None] - len(CLOSE) + np.arange(len(CLOSE))).ravel()] = np.tile(np.frombuffer(CLOSE.encode(), np.uint8), len(size))

        conv = columns["conv_id"]
        first = _starts(conv)
        offsets = np.append(begin[first], end[-1])
        learned = np.flatnonzero(np.array([r == ASSISTANT for r in roles.dictionary.to_pylist()])[role])
        home = np.searchsorted(first, learned, "right") - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(content[learned] - offsets[home]), pa.array(content[learned] + text_size[learned] - offsets[home])], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "conv_id": conv.take(pa.array(first)),
                "formatted": pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out)]),
                "loss": pa.ListArray.from_arrays(pa.array(np.searchsorted(home, np.arange(len(first) + 1)), pa.int32()), spans),
            }
        )


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss`` for each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are put in order of ``turn``, and
    equal ones in order of role and text.  ``loss`` lists the byte spans of ``formatted`` that hold
    what the assistant says.  A null text or role is empty.  Turns without a ``conv_id`` are one conversation.  All turns of a conversation are gathered
    where its string is built, as the string itself must be.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(_format, f"conv_id {kind}, formatted string, loss array<struct<start:bigint,end:bigint>>")
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = re.compile(r"<s>([^\n]*)\n(.*?)</s>\n", re.DOTALL)
    kind = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
    for batch in batches:
        turns, learned = [], []
        for text, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist(), strict=True):
            turns.append([{"role": _read_role(r), "text": unescape(t)} for r, t in turn.findall(text)])
            raw = text.encode()
            learned.append("".join(unescape(raw[s["start"] : s["end"]].decode()) for s in loss))
        yield pa.record_batch(
            {
                "conv_id": batch.column("conv_id"),
                "formatted": batch.column("formatted"),
                "turns": pa.array(turns, kind),
                "loss_text": pa.array(learned, pa.string()),
            }
        )


def read_chats(formatted: DataFrame) -> DataFrame:
    """The turns (``role``, ``text``) read back from formatted strings, and the text under the loss mask."""
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        _read, f"conv_id {kind}, formatted string, turns array<struct<role:string,text:string>>, loss_text string"
    )
