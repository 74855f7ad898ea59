import hashlib
import random

import numpy as np
import xxhash

from ratecluster.llm.components import components
from ratecluster.llm.simhash import fingerprint, keep_one_of_each_group, linked_fingerprints, near_duplicates, search_keys
from ratecluster.llm.substring_dedup import remove_repeated_passages, repeated_passages

ODD = [None, "", " \n\t", "word", "two words", " é x y z", "same " * 400]


def flipped(value: int, places) -> int:
    for place in places:
        value ^= 1 << place
    return value - (1 << 64) if value >= 1 << 63 else value


def test_fingerprint_matches_its_definition():
    text = "A b C d a B c é"
    words = text.replace("A", "a").replace("B", "b").replace("C", "c").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    bits = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) % (1 << 64) == bits
    assert fingerprint(b"") == fingerprint(b" \n") == 0
    assert fingerprint(b"One two") % (1 << 64) == xxhash.xxh64_intdigest(b"one two", 42)


def test_lookup_keys_meet_stored_keys_up_to_three_bits():
    rng = random.Random(5)
    for distance in (0, 1, 2, 3) * 60:
        value = rng.getrandbits(64)
        a = np.array([flipped(value, [])], np.int64)
        b = np.array([flipped(value, rng.sample(range(64), distance))], np.int64)
        assert set(search_keys(a, True)[0]) & set(search_keys(b, False)[0])


def test_links_and_components_match_all_pairs(spark):
    rng = random.Random(8)
    values = {rng.getrandbits(64) for _ in range(40)}
    for value in list(values):
        for _ in range(8):  # chains, so that components are larger than links reach
            value = flipped(value, rng.sample(range(64), rng.randint(1, 4))) % (1 << 64)
            values.add(value)
    values = [flipped(value, []) for value in values]
    frame = spark.createDataFrame([(value,) for value in values], "bits long")
    wanted = {(a, b) for a in values for b in values if a > b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    links = linked_fingerprints(frame)
    assert {tuple(row) for row in links.collect()} == wanted

    root = {value: value for value in values}
    for _ in values:
        for a, b in wanted:
            root[a] = root[b] = min(root[a], root[b])
    linked = {value for pair in wanted for value in pair}
    found = {row.node: row.root for row in components(links).collect()}
    assert found == {value: root[value] for value in linked if root[value] != value}


def test_copies_share_a_group_and_one_stays(spark, make_docs):
    long = " ".join(f"w{i * i % 997}" for i in range(300))
    docs = make_docs([*ODD, long, long + " tail", "quite another text with other words", long])
    found = {row.doc_id: row for row in near_duplicates(docs).collect()}
    assert len(found) == docs.count()
    assert found[0].component_id == found[1].component_id == found[2].component_id == 0
    assert found[0].fingerprint == "0" * 16
    assert found[len(ODD)].component_id == found[len(ODD) + 3].component_id == len(ODD)
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {row.component_id for row in found.values()}
    assert near_duplicates(docs.limit(0)).count() == 0


def covered_words(texts: dict[int, str | None], window: int) -> dict[int, list[bytes]]:
    """Words that stay, by comparing all windows of all texts."""
    first: dict[bytes, int] = {}
    words = {number: (text or "").encode().split() for number, text in texts.items()}
    key = lambda found, i: hashlib.md5(b" ".join(found[i : i + window])).digest()
    for number, found in words.items():
        for i in range(len(found) - window + 1):
            first[key(found, i)] = min(number, first.get(key(found, i), number))
    rest = {}
    for number, found in words.items():
        gone = set()
        for i in range(len(found) - window + 1):
            if first[key(found, i)] < number:
                gone |= set(range(i, i + window))
        if gone:
            rest[number] = [word for i, word in enumerate(found) if i not in gone]
    return rest


def test_repeated_passages_match_all_windows(make_docs):
    rng = random.Random(2)
    text = lambda n: [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(n)]
    shared = [text(n) for n in (49, 50, 51, 70, 200)]
    texts = [*ODD, "same " * 450, "same " * 49]
    for _ in range(60):
        parts = [*text(rng.randint(0, 60)), *rng.choice(shared), *text(rng.randint(0, 60)), *rng.choice(shared)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    texts += [texts[-1], texts[-1] + " more"]
    docs = make_docs(texts)
    wanted = covered_words(dict(enumerate(texts)), 50)
    found = {row.doc_id: row for row in repeated_passages(docs).collect()}
    assert {number: row.text.encode().split() for number, row in found.items()} == wanted
    assert all(row.n_removed == len((texts[number] or "").encode().split()) - len(wanted[number]) for number, row in found.items())

    rest = {row.doc_id: row for row in remove_repeated_passages(docs).collect()}
    assert set(rest) == {number for number in range(len(texts)) if wanted.get(number, [1])}
    assert all(rest[number].text == texts[number] for number in rest if number not in wanted)
    assert all(rest[number].n_chars == len(rest[number].text) for number in rest if number in wanted)


def test_repeated_rows_do_not_remove_each_other(spark, make_docs):
    docs = make_docs([" ".join(f"w{i}" for i in range(80))])
    twice = docs.union(docs)
    assert repeated_passages(twice).count() == 0
    assert remove_repeated_passages(twice).count() == 2
    assert repeated_passages(docs.limit(0)).count() == 0
