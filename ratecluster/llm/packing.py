"""Packing tokenized documents into as few fixed-length sequences as possible.

Only lengths matter for the plan, and there are at most as many lengths as a
sequence has tokens. So the plan is made on a histogram, for all pieces of one
length at a time, and its size doesn't depend on the corpus:

1. Of pieces longer than a third of a sequence, at most two fit together. From
   the longest down, each is paired with the longest piece that still fits.
2. Shorter pieces, again from the longest down, go where the least room is left
   after them. New sequences are opened only when no gap is large enough.

Then every piece finds its place by its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecluster.llm.pretokens import load, text_ids, word_ids
from ratecluster.llm.text import ids_and_bytes
from ratecluster.storage import materialize

END_ID = 1
SALTS = 256
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Plan:
    """Rows ``(length, first, last, sequence, each, offset)``: of the pieces of a
    length, those numbered ``first`` to ``last`` fill sequences from ``sequence``
    on, ``each`` to a sequence, starting at ``offset``."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.rows: list[tuple[int, int, int, int, int, int]] = []
        self.sequences = 0
        self.left = dict(counts)
        self.done: dict[int, int] = defaultdict(int)
        #: Sequences by the room left in them, as (first, number), and these rooms in order.
        self.rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.sizes: list[int] = []
        self.pair_large()
        for length in sorted((x for x in self.left if 3 * x <= capacity), reverse=True):
            self.fill_gaps(length)

    def put(self, length: int, pieces: int, sequence: int, each: int, room: int) -> None:
        first = self.done[length]
        self.rows.append((length, first, first + pieces - 1, sequence, each, self.capacity - room))
        self.done[length] += pieces
        self.left[length] -= pieces

    def leave(self, room: int, first: int, number: int) -> None:
        if room and number:
            if room not in self.rooms:
                insort(self.sizes, room)
            self.rooms[room].append((first, number))

    def open(self, number: int) -> int:
        self.sequences += number
        return self.sequences - number

    def pair_large(self) -> None:
        large = sorted(x for x in self.left if 3 * x > self.capacity)
        while large:
            length = large[-1]
            room = self.capacity - length
            at = bisect_right(large, room) - 1
            partner = large[at] if at >= 0 else None
            if partner == length and self.left[length] == 1:
                partner = large[at - 1] if at else None
            if partner is None:
                number = self.left[length]
                first = self.open(number)
                self.put(length, number, first, 1, self.capacity)
                self.leave(room, first, number)
            elif partner == length:
                number = self.left[length] // 2
                first = self.open(number)
                self.put(length, 2 * number, first, 2, self.capacity)
                self.leave(room - length, first, number)
            else:
                number = min(self.left[length], self.left[partner])
                first = self.open(number)
                self.put(length, number, first, 1, self.capacity)
                self.put(partner, number, first, 1, room)
                self.leave(room - partner, first, number)
                if not self.left[partner]:
                    large.remove(partner)
            if not self.left[length]:
                large.pop()

    def fill_gaps(self, length: int) -> None:
        while pieces := self.left[length]:
            at = bisect_left(self.sizes, length)
            if at == len(self.sizes):
                number = -(-pieces // (self.capacity // length))
                self.leave(self.capacity, self.open(number), number)
                continue
            room = self.sizes[at]
            first, number = self.rooms[room].pop()
            if not self.rooms[room]:
                del self.rooms[room], self.sizes[at]
            each = room // length
            full = min(number, pieces // each)
            if full:
                self.put(length, full * each, first, each, room)
                self.leave(room - each * length, first, full)
            elif number:
                self.put(length, pieces, first, pieces, room)
                self.leave(room - pieces * length, first, 1)
                full = 1
            self.leave(room, first + full, number - full)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, with_ids: bool = False) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece`` (from 0), ``start``,
    ``length`` and ``ids_crc32``; ``ids`` too if asked for.

    A document is its ids and then the end id. Only documents longer than
    ``capacity`` are cut, and only their last piece may be shorter than that. A
    null text is an empty one, whose piece is the end id alone.
    """
    definition = load(tokenizer_path)
    end = np.array([END_ID], "<u4").tobytes()

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int32())] * with_ids
    names = [column.split()[0] for column in PIECE.split(", ")] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = batch["text"].cast(pa.binary())
            for doc_id, found in zip(batch["doc_id"].to_pylist(), text_ids(texts, word_ids(definition))):
                ids = b"".join([found, end])
                for number, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    kept = (np.frombuffer(part, "<u4").astype(np.int32),) if with_ids else ()
                    rows.append((doc_id, number, start // 4, len(part) // 4, zlib.crc32(part), *kept))
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names=names)

    return ids_and_bytes(docs).mapInArrow(run, PIECE + ", ids array<int>" * with_ids)


def place(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    The plan takes one number for each length to the driver. Pieces of a common
    length are numbered in many groups, so that no task has them all.
    """
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int")
    salted = pieces.withColumn("salt", salt)
    counts = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        Plan(histogram, capacity).rows, "length long, first long, last long, sequence long, each long, at long"
    )
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "start", "ids_crc32")
    numbered = salted.withColumn("place", F.row_number().over(within) - 1).join(bases, ["length", "salt"])
    numbered = numbered.withColumn("number", F.col("place") + F.col("base"))
    # The plan's size depends on the capacity, not on the corpus. Pieces of a common length stay where they are.
    found = numbered.join(F.broadcast(plan.withColumnRenamed("length", "of")), (F.col("length") == F.col("of")) & F.col("number").between(F.col("first"), F.col("last")))
    turn = F.col("number") - F.col("first")
    return found.select(
        *pieces.columns,
        (F.col("sequence") + F.floor(turn / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("at") + turn % F.col("each") * F.col("length")).cast("long").alias("offset"),
    )


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents and where each lies: its ``sequence_id`` and
    its ``offset`` there. See :func:`tokenized_pieces` for the other columns."""
    pieces = tokenized_pieces(docs, tokenizer_path, capacity, with_ids)
    return place(materialize(docs.sparkSession, pieces, "token-pieces"), capacity)
