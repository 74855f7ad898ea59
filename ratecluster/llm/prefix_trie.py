"""The tree of all beginnings that conversations share.

A node stands for a sequence of turns. Its members are the conversations that begin
with it. The tree is never held in one place. Subtrees with few turns below them are
laid out whole, many to a task; what is left above them is a small tree of its own.

Each task keeps its nodes in flat arrays. The distinct digests of its nodes get slots
from a minimal perfect hash, where each slot is checked for the digest it was given
to. Counts are scattered into the slots, and every node's totals are added to its
parent's slot, the deepest nodes first.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecluster.storage import materialize

ROOT = bytes(16)
#: Turns that a task may hold, even where the whole tree has few.
FEW = 200_000
#: Stands for the parent of the root.
NOTHING = b"\xff" * 16
PATHS = "conv_id long, nodes array<binary>, sizes array<long>"
ROWS = "task long, node binary, parent binary, depth long, conv_id long, size long"
ROW_NAMES = [column.split()[0] for column in ROWS.split(", ")]
NODES = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved long, top boolean"


class Slots:
    """A minimal perfect hash of distinct 16-byte digests, given as two numbers each.

    Every digest that is alone in its place of a table takes it. The others try again
    in another, smaller table. Slots are the places taken, counted through."""

    def __init__(self, digests: np.ndarray):
        self.tables: list[np.ndarray] = []
        self.first: list[int] = []
        self.digests = np.zeros_like(digests)
        left, used = digests, 0
        while len(left):
            place = self.place(left, len(self.tables), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.tables.append(np.where(alone, np.cumsum(alone) - 1, -1))
            self.first.append(used)
            taken = alone[place]
            self.digests[used + self.tables[-1][place[taken]]] = left[taken]
            used, left = used + int(taken.sum()), left[~taken]

    @staticmethod
    def place(digests: np.ndarray, table: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] ^ np.uint64(table * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= (mixed >> np.uint64(29)) ^ digests[:, 1] * np.uint64(2 * table + 1)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that have none."""
        found, left = np.full(len(digests), -1), np.arange(len(digests))
        for number, table in enumerate(self.tables):
            at = table[self.place(digests[left], number, len(table))]
            found[left[at >= 0]] = at[at >= 0] + self.first[number]
            left = left[at < 0]
        same = (self.digests[found] == digests).all(axis=1) if len(self.digests) else np.zeros(len(found), bool)
        return np.where((found >= 0) & same, found, -1)


def numbers(digests: pa.ChunkedArray) -> np.ndarray:
    """16-byte digests as rows of two numbers."""
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 2)


def add_up(rows: pa.Table) -> pa.Table:
    """The nodes that these rows belong to, with totals over all nodes among them.

    A node may have many rows. ``n_convs`` and what is known of nodes elsewhere
    (``n_children``, ``n_leaves``, ``saved``) add up; the smallest ``conv_id`` counts."""
    node, parent = numbers(rows["node"]), numbers(rows["parent"])
    depth, conv, size, n = (rows[name].to_numpy() for name in ("depth", "conv_id", "size", "n_convs"))
    slots = Slots(np.unique(node, axis=0))
    count, slot = len(slots.digests), slots.find(node)
    row, convs, least = np.zeros(count, np.int64), np.zeros(count, np.int64), np.full(count, np.iinfo(np.int64).max)
    row[slot] = np.arange(len(node))
    np.add.at(convs, slot, n)
    np.minimum.at(least, slot, conv)
    children, leaves, saved = (np.zeros(count, np.int64) for _ in range(3))
    for total, name in ((children, "n_children"), (leaves, "n_leaves"), (saved, "saved")):
        np.add.at(total, slot, rows[name].to_numpy())
    above, level = slots.find(parent[row]), depth[row]
    np.add.at(children, above[above >= 0], 1)
    leaves[children == 0] = 1
    saved += (convs - 1) * size[row]
    deepest_first = np.argsort(-level, kind="stable")
    for same_depth in np.split(deepest_first, np.flatnonzero(np.diff(level[deepest_first])) + 1):
        inner = same_depth[above[same_depth] >= 0]
        np.add.at(leaves, above[inner], leaves[inner])
        np.add.at(saved, above[inner], saved[inner])
    totals = {"depth": level, "conv_id": least, "n_convs": convs, "n_children": children, "n_leaves": leaves, "saved": saved, "top": above < 0}
    return pa.table({"node": rows["node"].take(row), "parent": rows["parent"].take(row)} | totals)


def turn_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Per conversation, the digests of its beginnings, the empty one first, and the
    bytes of the last text of each. Only digests of the turns are shuffled."""
    role, text = (F.coalesce(turns[name].cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)))
    rows = turns.select(
        turns["conv_id"].cast("long").alias("conv_id"), F.struct(turns["turn"].cast("long").alias("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("made")
    )
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.select(conv_ids["conv_id"].cast("long").alias("conv_id")), allowMissingColumns=True)
    listed = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("made")).alias("made"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = []
            for digests in batch["digests"]:
                path = [ROOT]
                for one in digests:
                    path.append(hashlib.blake2b(path[-1] + one, digest_size=16).digest())
                paths.append(path)
            yield pd.DataFrame({"conv_id": batch["conv_id"], "nodes": paths, "sizes": [np.append(0, sizes).astype(np.int64) for sizes in batch["sizes"]]})

    return listed.select("conv_id", F.col("made.digest").alias("digests"), F.col("made.size").alias("sizes")).mapInPandas(run, PATHS)


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, few: int = FEW) -> DataFrame:
    """All nodes of the tree of conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``node`` (a digest of its turns), ``parent`` (null for the root), ``depth``,
    ``conv_id`` (the smallest member), ``n_convs``, ``n_children``, ``n_leaves`` below or
    at the node, and ``saved``: the bytes of text below or at the node that needn't be
    computed again when what conversations share is kept.

    Turns go by ``turn``, null first; equal ones by a digest of role and text. A null
    role or text is empty. Rows without ``conv_id`` are left out. ``conv_ids`` may name
    conversations that have no turns. Without any conversation there is no node.
    A conversation's turns are held by one task.
    """
    return trie_of_paths(materialize(turns.sparkSession, turn_paths(turns, conv_ids), "conversation-paths"), few)


def trie_of_paths(paths: DataFrame, few: int = FEW) -> DataFrame:
    """The tree of the result of :func:`turn_paths`."""
    spark, length = paths.sparkSession, F.size("nodes")
    total, longest = (value or 0 for value in paths.agg(F.sum(length), F.max(length)).first())
    # At each depth, at most total / most nodes have over ``most`` turns below them. So with
    # this choice, neither a task nor the upper tree grows faster than the square root of
    # the turns.
    most = max(few, math.isqrt(total * longest))
    parents = F.concat(F.array(F.lit(NOTHING)), F.slice("nodes", F.lit(1), length - 1)).alias("parents")
    each = paths.select("conv_id", length.alias("length"), F.arrays_zip("nodes", "sizes", parents).alias("made"))
    upper = each.select("conv_id", "length", F.posexplode("made").alias("depth", "made")).groupBy(F.col("made.nodes").alias("node")).agg(
        F.max("made.parents").alias("parent"), F.max("depth").cast("long").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.max("made.sizes").alias("size"), F.count("*").alias("n_convs"), F.sum(F.col("length") - F.col("depth")).alias("below"),
    ).where(F.col("below") > most)
    upper = materialize(spark, upper, "upper-nodes")
    upper_nodes = frozenset(upper.select("node").toArrow()["node"].to_pylist())
    tasks = total // most + 1

    def lower_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path in batch.to_pylist():
                nodes, parents = path["nodes"], [NOTHING, *path["nodes"]]
                top = sum(node in upper_nodes for node in nodes)
                task = int.from_bytes(nodes[top][:7]) % tasks if top < len(nodes) else 0
                for depth in range(top, len(nodes)):
                    rows.append((task, nodes[depth], parents[depth], depth, path["conv_id"], path["sizes"][depth]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=ROW_NAMES)

    new = {"n_convs": F.lit(1).cast("long")} | {name: F.lit(0).cast("long") for name in ("n_children", "n_leaves", "saved")}
    rows = paths.mapInArrow(lower_rows, ROWS).withColumns(new)
    lower = materialize(spark, rows.groupBy("task").applyInArrow(add_up, NODES), "lower-nodes")
    known = lower.where("top").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")
    )
    upper = upper.join(known, "node", "left").fillna(0, ["n_children", "n_leaves", "saved"])
    nodes = lower.unionByName(upper.groupBy().applyInArrow(add_up, NODES))
    return nodes.withColumn("parent", F.when(F.col("depth") > 0, F.col("parent"))).drop("top")


def digests_of_ends(paths: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids in order, with
    commas between. Sorted ids run through the tasks, so no group is held in memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            found = []
            for now, conv in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                if now == node:
                    digest.update(b",%d" % conv)
                    continue
                if node is not None:
                    found.append((node, digest.hexdigest()))
                node, digest = now, hashlib.sha256(b"%d" % conv)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], names=["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    ends = paths.select(F.element_at("nodes", -1).alias("node"), "conv_id")
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node binary, ends_sha256 string")


def conversation_tree(turns: DataFrame, conv_ids: DataFrame | None = None, few: int = FEW) -> DataFrame:
    """:func:`prefix_trie` with nodes named by their smallest member and depth, and the
    digest of the ids that end at each, to compare trees of different runs."""
    paths = materialize(turns.sparkSession, turn_paths(turns, conv_ids), "conversation-paths")
    nodes = trie_of_paths(paths, few)
    # A node's smallest member is known where the node is, its parent's where the parent is.
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = digests_of_ends(paths)
    return nodes.join(parents, "parent", "left").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
