import hashlib
import random

import pytest

from ratecluster.llm import chat_format
from ratecluster.llm.chat_format import CONTROLS, END, MIDDLE, START, format_chats, read_back, read_turns


def made_up_chats():
    """Invented turns, many with marks, backslashes and halves of marks in them."""
    chance = random.Random(2)
    bits = [*CONTROLS, "\\", "<", "[", "<\\s>", "<\\\\|im_end|>", "s>", "|im_sep|>", "é", "日本", "\n", " ", "plain words", ""]
    chats = {1: [("user", "hello"), ("assistant", "hi")], 2: [(None, None)], 3: [("assistant", "word " * 20_000), ("assistant", "")]}
    for conv in range(10, 90):
        chats[conv] = [
            (chance.choice(["user", "assistant", None, "a<|im_sep|>b\n"]), "".join(chance.choices(bits, k=chance.randrange(9))))
            for _ in range(chance.randrange(1, 6))
        ]
    return chats


@pytest.mark.parametrize("block", [40, chat_format.BLOCK])
def test_round_trip(spark, monkeypatch, block):
    monkeypatch.setattr(chat_format, "BLOCK", block)
    chats = made_up_chats()
    rows = [(conv, number or None, role, text, "x") for conv, turns in chats.items() for number, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, loss string")
    formatted = format_chats(turns)
    found = {row.conv_id: row for row in formatted.collect()}
    assert found.keys() == chats.keys()
    for conv, turns in chats.items():
        turns = [(role or "", text or "") for role, text in turns]
        row = found[conv]
        assert read_turns(row.text) == turns
        assert [row.text.count(mark) for mark in (START, MIDDLE, END, "</s>", "[INST]")] == [len(turns)] * 3 + [0, 0]
        learned = [chat_format.unescape(row.text.encode()[start:end].decode()) for start, end in row.loss]
        assert learned == [text for role, text in turns if role == "assistant"]
    for row in read_back(formatted).collect():
        turns = [(role or "", text or "") for role, text in chats[row.conv_id]]
        learned = "".join(text for role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (row.n_turns, row.loss_chars, row.formatted_chars) == (len(turns), len(learned), len(found[row.conv_id].text))
        assert (row.turns_sha256, row.loss_sha256) == tuple(hashlib.sha256(part.encode()).hexdigest() for part in (said, learned))
    assert found[1].text == "<|im_start|>user<|im_sep|>hello<|im_end|><|im_start|>assistant<|im_sep|>hi<|im_end|>"


def test_no_conversations(spark):
    assert read_back(format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
