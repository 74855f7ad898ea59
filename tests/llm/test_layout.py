import random
import sys
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ratecluster.llm import pretokens
from ratecluster.llm.packing import Plan, pack
from ratecluster.llm.sharding import shard_documents
from ratecluster.llm.token_counts import token_counts
from ratecluster.llm.url_filters import judge_urls
from ratecluster.storage import VersionedTable, fresh_folder

TEXTS = [
    None, "", " \n", "Don't stop, it's 1234½!", "a<|endoftext|>b <|ENDOFTEXT|>", "ΟΔΟΣ, İ. Straße x\x1cy é", "日本語 👩‍👧",
    "word " * 5000, "word " * 5000, *[f"n{i} words, here" for i in range(60)],
]


def test_token_counts_match_the_library(make_docs, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for row in token_counts(make_docs(TEXTS), tokenizer_path).collect():
        text = TEXTS[row.doc_id] or ""
        count = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), count, count > 2048)


def test_packed_pieces_give_back_all_ids(make_docs, tokenizer_path):
    tokenizer, found, places = Tokenizer.from_file(tokenizer_path), defaultdict(dict), defaultdict(list)
    for row in pack(make_docs(TEXTS), tokenizer_path, with_ids=True).collect():
        assert zlib.crc32(np.array(row.ids, "<u4").tobytes()) == row.ids_crc32 and len(row.ids) == row.length
        found[row.doc_id][row.start] = row.ids
        places[row.sequence_id].append((row.offset, row.length))
    for number, text in enumerate(TEXTS):
        ids = [token for start in sorted(found[number]) for token in found[number][start]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in places.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert pack(make_docs(TEXTS).limit(0), tokenizer_path).count() == 0


def test_a_block_looks_up_each_word_once(tokenizer_path, monkeypatch):
    asked = []

    class Words(pretokens.WordIds):
        def __getitem__(self, word):
            asked.append(word)
            return super().__getitem__(word)

    # Made-up words: each letter alone, between others and before a mark.
    letters = [f"{letter} x{letter}É {letter.upper()}." for letter in map(chr, range(0x41, 0x250)) if letter.isalpha()]
    texts = [text or "" for text in TEXTS] + letters
    tokenizer, packed = Tokenizer.from_file(tokenizer_path), pa.array([text.encode() for text in texts], pa.binary())
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for block in (pretokens.BLOCK, 10):
        monkeypatch.setattr(pretokens, "BLOCK", block)
        found = pretokens.text_ids(packed, pretokens.WordIds(pretokens.load(tokenizer_path)))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected
    monkeypatch.undo()
    list(pretokens.text_ids(pa.array([b"some word some"] * 1000, pa.binary()), Words(pretokens.load(tokenizer_path))))
    assert sorted(asked) == [b"some", b"word"]


def test_memory_of_the_word_table_is_bounded(tokenizer_path):
    table = pretokens.WordIds(pretokens.load(tokenizer_path))
    # Made-up words, each of them once.
    texts = pa.array([" ".join(map(str, range(start, start + 10_000))).encode() for start in range(0, 590_000, 10_000)], pa.binary())
    assert all(len(ids) for ids in pretokens.text_ids(texts, table))
    assert sum(map(sys.getsizeof, [table, *table, *table.values()])) < 55e6


def test_plans_place_every_piece_once():
    rng = random.Random(2)
    for _ in range(150):
        capacity = rng.choice([9, 10, 64, 100])
        counts = {length: rng.randint(1, 30) for length in rng.sample(range(1, capacity + 1), rng.randint(0, 8))}
        plan, parts = Plan(counts, capacity), defaultdict(list)
        for length, first, last, sequence, each, offset in plan.rows:
            for turn in range(last - first + 1):
                parts[sequence + turn // each].append((offset + turn % each * length, length))
        assert sum(map(len, parts.values())) == sum(counts.values()) and len(parts) == plan.sequences
        for found in parts.values():
            ends = np.cumsum([length for _, length in sorted(found)])
            assert [offset for offset, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_shards_are_even_and_few_bytes_move(spark, make_docs):
    docs = make_docs([None, "", "same", "same", *["x" * (i % 90) for i in range(900)]])
    slot_map = VersionedTable(spark, fresh_folder(spark, "slot-map"))
    before = shard_documents(docs, 6, slot_map).toPandas()
    after = shard_documents(docs, 7, slot_map).toPandas()
    for found, shards in ((before, 6), (after, 7)):
        sizes = found.groupby("shard")["size"].sum()
        assert len(sizes) == shards and sizes.max() - sizes.min() < 200 and len(found) == docs.count()
        assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard")["slot"])
    both = before.merge(after, on="doc_id")
    moved = both[both["shard_x"] != both["shard_y"]]
    assert moved["size_x"].sum() < 0.2 * both["size_x"].sum()  # a seventh has to move
    assert shard_documents(docs.limit(0)).count() == 0


RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("a.example.org", "/en/", "allow"), ("b.a.example.org", "/", "block"), ("com", "/fr/", "allow"),
]


@pytest.mark.parametrize("rules", [RULES, []])
def test_url_rules_match_a_check_of_all_rules(spark, rules):
    hosts = ["org", "ORG", "Example.org", "a.example.org", "c.b.a.example.org", "myexample.org", "x.com", "", "example.org.", "net"]
    urls = [f"https://{host}{path}" for host in hosts for path in ("", "/", "/es/", "/en/12?q=/es/", "/fr/#x", "?/", "/en/2")]
    urls += [None, "", "example.org/es/", *["http://a.example.org/en/1"] * 300]
    pages = spark.createDataFrame([(i, url, "k") for i, url in enumerate(urls)], "page_id long, url string, key string")
    given = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {row.page_id: row for row in judge_urls(pages, given).collect()}
    assert len(found) == len(urls)
    for number, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = rest.split("?")[0].split("#")[0].split("/")[0]
        path = rest[len(host) :].split("?")[0].split("#")[0]
        host = host.lower()
        fitting = [(len(h + p), len(h), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        rule, verdict = max(fitting)[2:] if fitting else (None, "allow")
        assert (found[number].host, found[number].path, found[number].rule, found[number].verdict) == (host, path, rule, verdict)
