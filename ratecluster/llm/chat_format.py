"""Conversations as single training texts.

A turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control strings within
roles and texts get a backslash after their first character, or one more where they
have some already. So no text can pose as a mark, other texts stay as they are, and
taking one backslash away gives back the original.

Texts are put together by columns. For a whole batch of turns, the places of all marks,
roles and texts follow from their lengths, and the bytes are copied there at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What tokenizers for chats take for marks rather than text.
CONTROLS = [START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
FIRST = "|".join(sorted({re.escape(control[0]) for control in CONTROLS}))
REST = "|".join(re.escape(control[1:]) for control in CONTROLS)
ESCAPED = re.compile(rf"({FIRST})\\(\\*(?:{REST}))")
FORMATTED = "conv_id long, text string, loss array<struct<start: long, end: long>>"
#: Bytes for which places are held in memory at once.
BLOCK = 1 << 22


def escape(texts: pa.Array) -> pa.Array:
    """Add a backslash to every control string."""
    return pc.replace_substring_regex(texts, pattern=rf"({FIRST})(\\*(?:{REST}))", replacement=r"\1\\\2")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def scatter(out: np.ndarray, at: np.ndarray, texts: pa.Array) -> None:
    """Copy every text to its place in ``out``."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    source = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(texts):
        after = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK, "right")) - 1)
        first, last = offsets[row], offsets[after]
        if after == row + 1:
            out[at[row] : at[row] + last - first] = source[first:last]
        else:
            places = np.repeat(at[row:after] - offsets[row:after], np.diff(offsets[row : after + 1]))
            out[places + np.arange(first, last)] = source[first:last]
        row = after


def assemble(n_turns: np.ndarray, roles: pa.Array, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The formatted conversations of so many turns each, and where each turn's text
    starts and ends within its conversation, in bytes."""
    parts = [np.full(len(roles), len(START)), None, np.full(len(roles), len(MIDDLE)), None, np.full(len(roles), len(END))]
    parts[1], parts[3] = (pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) for column in (roles, texts))
    ends = np.cumsum(np.column_stack(parts).ravel(), dtype=np.int64).reshape(-1, 5)
    starts = ends - np.column_stack(parts)
    out = np.empty(int(ends[-1, -1]) if len(ends) else 0, np.uint8)
    for part, mark in ((0, START), (2, MIDDLE), (4, END)):
        for place, byte in enumerate(mark.encode()):
            out[starts[:, part] + place] = byte
    scatter(out, starts[:, 1], roles)
    scatter(out, starts[:, 3], texts)
    bounds = np.append(0, ends[:, -1])[np.append(0, np.cumsum(n_turns))]
    before = np.repeat(bounds[:-1], n_turns)
    formatted = pa.LargeStringArray.from_buffers(len(n_turns), pa.py_buffer(bounds), pa.py_buffer(out))
    return formatted, starts[:, 3] - before, ends[:, 3] - before


def format_chats(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``loss`` has, in order, where the texts of ``learned_role`` start and end in the
    formatted ``text``, in UTF-8 bytes: the part that a model is to learn. Turns go by
    ``turn``, null first, then by role and text. A null role or text is empty. Repeated
    rows are turns of their own. Rows without ``conv_id`` are left out.
    """
    role, text = (F.coalesce(turns[name].cast("string"), F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(turns["conv_id"].cast("long").alias("conv_id"), F.struct(turns["turn"].cast("long").alias("turn"), role, text).alias("made"))
    chats = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("made")).alias("made"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_turns = pc.list_value_length(batch["roles"]).to_numpy().astype(np.int64)
            roles, texts = (batch[name].flatten().cast(pa.large_string()) for name in ("roles", "texts"))
            formatted, starts, ends = assemble(n_turns, escape(roles), escape(texts))
            learned = pc.equal(roles, learned_role).to_numpy(zero_copy_only=False)
            spans = pa.StructArray.from_arrays([pa.array(starts[learned]), pa.array(ends[learned])], names=["start", "end"])
            bounds = np.append(0, np.cumsum(learned))[np.append(0, np.cumsum(n_turns))].astype(np.int32)
            loss = pa.ListArray.from_arrays(pa.array(bounds), spans)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], formatted.cast(pa.string()), loss], names=["conv_id", "text", "loss"])

    return chats.select("conv_id", F.col("made.role").alias("roles"), F.col("made.text").alias("texts")).mapInArrow(run, FORMATTED)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns = [turn.removeprefix(START).split(MIDDLE) for turn in text.split(END)[:-1]]
    return [(unescape(role), unescape(said)) for role, said in turns]


def read_back(chats: DataFrame) -> DataFrame:
    """What a reader finds in formatted conversations, as counts and digests.

    ``turns_sha256`` covers every role and text, each with a line break after it, and
    ``loss_sha256`` the unescaped text that is to be learned."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv, text, loss in zip(batch["conv_id"], batch["text"], batch["loss"]):
                turns, data = read_turns(text), text.encode()
                learned = "".join(unescape(data[span["start"] : span["end"]].decode()) for span in loss)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                digests = [hashlib.sha256(part.encode()).hexdigest() for part in (said, learned)]
                rows.append((conv, len(turns), digests[0], len(learned), digests[1], len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return chats.mapInPandas(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
