import hashlib
import random

import numpy as np
import pytest

from ratecluster.llm.prefix_trie import Slots, conversation_tree


def plain_tree(conversations):
    """Every node by its whole sequence of turns, and its subtree by comparing all nodes."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(len(other) == len(leaf) + 1 and other[:-1] == leaf for other in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(conv) for conv in sorted(convs) if len(conversations[conv]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_conversations():
    """Invented turns from few choices, so that many beginnings are shared."""
    chance, found = random.Random(3), {}
    for conv in range(150):
        found[conv] = [(chance.choice(["user", "assistant", ""]), chance.choice(["hi", "", "é"])) for _ in range(chance.randrange(7))]
    return found | {conv: [("user", "the same")] * 5 for conv in range(200, 260)} | {-4: [("user", "x")] * 40, 999: []}


@pytest.mark.parametrize("few", [1, 30, 100_000])
def test_same_as_comparing_all_nodes(spark, few):
    conversations = made_up_conversations()
    rows = [(conv, turn or None, role or None, text or None, "x") for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "x")], "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(conv, "x") for conv in conversations], "conv_id long, made string")
    found = conversation_tree(turns, ids, few)
    assert {tuple(row) for row in found.collect()} == plain_tree(conversations)
    assert found.count() == len(plain_tree(conversations))


def test_upper_tree_stays_small(spark, monkeypatch):
    # With few turns to a task, both kinds of nodes occur.
    monkeypatch.setattr("math.isqrt", lambda number: 0)
    conversations = made_up_conversations()
    rows = [(conv, turn, role, text) for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    assert {tuple(row) for row in conversation_tree(turns, ids, 20).collect()} == plain_tree(conversations)


def test_no_conversations(spark):
    assert conversation_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_slots_are_gapless_and_refuse_strangers():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    slots = Slots(digests[:4000])
    assert sorted(slots.find(digests[:4000])) == list(range(4000))
    assert set(slots.find(digests[4000:])) == {-1}
    assert list(Slots(digests[:0]).find(digests[:2])) == [-1, -1]
