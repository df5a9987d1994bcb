"""Format conversations as training windows of limited length.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Control strings of this and other
common templates inside a text get a backslash after their first character, which
``unescape`` takes out again. Prefix sums of the turns' words choose the windows: whole turns up to the
budget. A later window begins with the system turn and the last few turns before it,
as context. Only assistant texts that are new in a window are targets of the loss.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUDGET_WORDS = 512
HISTORY_TURNS = 2
_TAIL = r"(?=\||/?s>|/?INST\]|/?SYS>)"
_CONTROL = re.compile(rf"([<\[])(\\*){_TAIL}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_TAIL}")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)
WINDOW_SCHEMA = "conv_id long, window long, text string, n_repeated long, loss array<struct<start:long,end:long>>"
SUMMARY_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                  "formatted_chars long, n_windows long")


def escape(text: str) -> str:
    """``text`` without control strings."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def windows(turns: Iterator[tuple[str, str]], budget: int, history: int) -> Iterator[dict[str, Any]]:
    """Cut one conversation, given as (role, text) turns, into windows; it keeps one window in memory."""
    system: list[tuple] = []
    past: deque[tuple] = deque(maxlen=history)
    kept: list[tuple] = []
    n_kept = number = reached = start = 0
    for position, (role, text) in enumerate(turns):
        turn = (role, escape(text), len(text.split()))
        if len(kept) > n_kept and reached + turn[2] - start > budget:
            yield _window(number, kept, n_kept)
            number += 1
            context = [t for t in past if t not in system]
            while context and sum(t[2] for t in (*system, *context, turn)) > budget:
                context.pop(0)
            kept, n_kept = [*system, *context], len(system) + len(context)
            start = reached - sum(t[2] for t in kept)
        if position == 0 and role == "system":
            system = [turn]
        kept.append(turn)
        past.append(turn)
        reached += turn[2]
    if len(kept) > n_kept:
        yield _window(number, kept, n_kept)


def _window(number: int, turns: list[tuple], n_repeated: int) -> dict[str, Any]:
    parts, loss, length = [], [], 0
    for i, (role, text, _) in enumerate(turns):
        head = f"<|turn|>{escape(role)}<|text|>"
        if role == "assistant" and i >= n_repeated:
            loss.append({"start": length + len(head), "end": length + len(head) + len(text)})
        parts.append(f"{head}{text}<|end|>")
        length += len(parts[-1])
    return {"window": number, "text": "".join(parts), "n_repeated": n_repeated, "loss": loss}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            yield from batch.slice(first, 256).to_pylist()


def _batches(rows: Iterator[dict[str, Any]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("text", "")) + 100
        if size > 1 << 22:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(turns: DataFrame, budget: int = BUDGET_WORDS, history: int = HISTORY_TURNS) -> DataFrame:
    """Windows of all conversations (conv_id, turn, role, text), in the columns of ``WINDOW_SCHEMA``.

    ``loss`` has the spans of ``text`` to learn from, in code points, and ``n_repeated`` the number of turns at
    the start that earlier windows have too. A turn longer than the budget gets a window of its own. NULL roles and
    texts count as empty. Turns with the same number are ordered by role and text. A task reads its
    conversations turn by turn, so one of any length needs memory for one window only.
    """
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("n_repeated", pa.int64()), ("loss", span)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grouped = groupby(_rows(batches), key=lambda r: r["conv_id"])
        return _batches(({"conv_id": key} | w for key, rows in grouped
                         for w in windows(((r["role"] or "", r["text"] or "") for r in rows), budget, history)), schema)

    return turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text").mapInArrow(cut, WINDOW_SCHEMA)


def summarize_windows(formatted: DataFrame) -> DataFrame:
    """Read conversations back from their windows and sum them up, in the columns of ``SUMMARY_SCHEMA``.

    ``turns_sha256`` covers role, line break, text and line break of each turn, and ``loss_sha256`` all
    text under the loss mask. ``formatted`` has each conversation's windows together and in order, as ``format_conversations`` gives them.
    """
    kinds = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, SUMMARY_SCHEMA.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((summary(key, rows) for key, rows in groupby(_rows(batches), key=lambda r: r["conv_id"])), schema)

    def summary(key: int | None, rows: Iterator[dict[str, Any]]) -> dict[str, Any]:
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_windows = 0
        for row in rows:
            n_windows += 1
            formatted_chars += len(row["text"])
            for role, text in _TURN.findall(row["text"])[row["n_repeated"] :]:
                n_turns += 1
                turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            for span in row["loss"]:
                target = unescape(row["text"][span["start"] : span["end"]])
                loss_chars += len(target)
                loss.update(target.encode())
        return {"conv_id": key, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                "loss_sha256": loss.hexdigest(), "formatted_chars": formatted_chars, "n_windows": n_windows}

    return formatted.mapInArrow(read, SUMMARY_SCHEMA)
