"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Two 64-bit fingerprints within three bits of each other are found without
comparing all pairs:

* One 32-bit half differs in at most one bit. That half is cut into 23 bits and
  a tail of 9. Golay's perfect code puts every 23-bit word within three bits of
  exactly one codeword. If a word lies exactly three bits away, five more
  codewords lie four bits away, and a word with one more wrong bit can decode to
  one of those. So a fingerprint is stored under its own codeword's index and
  looked up under all (at most six).
* The other half then differs in at most two bits, so one of its three blocks
  is equal and joins the key. Only where the first half is equal may the other
  differ in three; that half is a key by itself.

Candidates are verified by their real distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecluster.llm.components import components
from ratecluster.llm.text import ids_and_bytes, per_text
from ratecluster.storage import materialize

CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number.

    A-Z count as a-z. A bit is set if it is set in over half of the XXH64 values
    (seed 42) of the shingles, repeats included. A text with fewer words than a
    shingle has one shingle; one without words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, count).astype("<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, count, CHUNK):
        octets = hashes[start : start + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a long) of every document."""
    return ids_and_bytes(docs).mapInPandas(
        per_text(lambda text: (fingerprint(text, shingle),), ["bits"]), "doc_id long, bits long"
    )


def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and by remainder of a whole word: the
    error pattern to its codeword, and the five patterns of weight four of the
    words that are three bits from theirs (else the first pattern again)."""
    generator = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
    upper = np.zeros(1 << 12, np.int64)
    for value in range(1 << 12):
        rest = value << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= generator << (bit - 11)
        upper[value] = rest
    nearest, further = np.zeros(1 << 11, np.int64), [[] for _ in range(1 << 11)]
    for weight in range(1, 5):
        for places in combinations(range(23), weight):
            pattern = sum(1 << place for place in places)
            remainder = upper[pattern >> 11] ^ (pattern & 0x7FF)
            if weight < 4:
                nearest[remainder] = pattern
            else:
                further[remainder].append(pattern)
    fives = np.array([found or [own] * 5 for found, own in zip(further, nearest)], np.int64)
    return upper, nearest, fives


UPPER, NEAREST, FURTHER = _golay_tables()


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word, the indices of its codeword (first column) and of
    the others at most four bits away (the first again where there are none)."""
    remainder = UPPER[words >> 11] ^ (words & 0x7FF)
    return np.column_stack([words ^ NEAREST[remainder], words[:, None] ^ FURTHER[remainder]]) >> 11


def search_keys(bits: np.ndarray, lookup: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys of distinct fingerprints, and the fingerprint of each key.

    Of two fingerprints at most three bits apart, a lookup key of either equals
    a stored key of the other.
    """
    keys, owners = [], []

    def add(kind: int, values: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        keys.append(values | (kind << 48))
        owners.append(bits[rows])

    unsigned = bits.view(np.uint64)
    halves = [(unsigned >> np.uint64(32)).astype(np.int64), (unsigned & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    for side in (0, 1):
        half, other = halves[side], halves[1 - side]
        word, tail = half >> 9, half & 0x1FF
        indices = codeword_indices(word)
        add(side, half)
        for number, block in enumerate((other >> 21, other >> 10 & 0x7FF, other & 0x3FF)):
            kind = 2 + side * 6 + number * 2
            add(kind, word << 11 | block)
            add(kind + 1, indices[:, 0] << 20 | tail << 11 | block)
            for column in range(1, 6) if lookup else ():
                rows = np.flatnonzero(indices[:, column] != indices[:, 0])
                add(kind + 1, indices[rows, column] << 20 | tail[rows] << 11 | block[rows], rows)
    return np.concatenate(keys), np.concatenate(owners)


def _keyed(distinct: DataFrame, lookup: bool) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, owners = search_keys(batch["bits"].to_numpy(np.int64), lookup)
            yield pd.DataFrame({"key": keys, "bits": owners})

    return distinct.select("bits").mapInPandas(run, "key long, bits long")


def linked_fingerprints(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``a > b`` of distinct fingerprints at most ``max_distance`` (up to
    three) bits apart, each once."""
    if not 0 <= max_distance <= 3:
        raise ValueError("the keys find distances up to 3")
    looked, stored = _keyed(distinct, True).alias("looked"), _keyed(distinct, False).alias("stored")
    a, b = F.col("looked.bits"), F.col("stored.bits")
    near = (F.col("looked.key") == F.col("stored.key")) & (a != b) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance)
    return looked.join(stored, near).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    A component holds the documents that links of at most ``max_distance`` bits
    connect, directly or through others; its id is the smallest ``doc_id`` in
    it. Copies share a fingerprint and are linked once, not in pairs. Texts
    that are null or have no word have the fingerprint 0 and are linked like any
    others. A null ``doc_id`` names no component unless all its members lack one.
    """
    spark = docs.sparkSession
    marked = materialize(spark, fingerprints(docs, shingle), "fingerprints")
    distinct = materialize(spark, marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = materialize(spark, linked_fingerprints(distinct, max_distance), "fingerprint-links")
    roots = components(links).withColumnsRenamed({"node": "bits"})
    named = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    # A written table leaves Spark free to split the rows of a very common fingerprint in the last join.
    groups = materialize(spark, named.join(names, "root").select("bits", "component_id"), "fingerprint-groups")
    return marked.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents without near-duplicates of one with a smaller ``doc_id``.
    Rows that share a ``doc_id`` stay or go together; rows without one stay."""
    found = near_duplicates(docs, shingle, max_distance)
    extra = found.where("doc_id != component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["copy_id"], "left_anti")
