"""The language of a text, by prediction by partial matching.

For each language, a tree of byte contexts up to three bytes long holds what
followed each context in the training texts. The chance of the next byte is its
share after the longest known context. A byte not seen there is reached by an
escape to the next shorter context, where the bytes already ruled out don't count,
down to equal chances for all bytes. So the chances after any context add up to one.
The statistics are frozen after training, so a text's code length in a language is a
sum of table entries, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecluster.llm.text import ids_and_bytes

LETTER = regex.compile(r"\p{L}")
START = b"   "
CHUNK = 1 << 18


def folded(text: bytes) -> bytes:
    return START + b" ".join(text.decode().lower().encode().split())


@dataclass
class ContextTrees:
    """``symbols`` maps bytes to the symbols of the trees, and ``nodes`` any three
    symbols to their longest known context. ``entries`` says, by context and next
    symbol, which row of ``bits`` has the code lengths by language; it is -1 where no
    language has that symbol. Then the escape to the context ``shorter`` takes
    ``escapes`` bits. All contexts lead to the empty one, which knows every symbol."""

    languages: list[str]
    symbols: np.ndarray
    nodes: np.ndarray
    entries: np.ndarray
    bits: np.ndarray
    shorter: np.ndarray
    escapes: np.ndarray

    def bits_of(self, node: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Bits, by language, for all of the symbols, each after its context."""
        entry = self.entries[node, symbol]
        total = np.zeros(len(self.languages))
        while (new := entry < 0).any():
            total += self.bits[entry[~new]].sum(axis=0, dtype=float) + self.escapes[node[new]].sum(axis=0, dtype=float)
            node, symbol = self.shorter[node[new]], symbol[new]
            entry = self.entries[node, symbol]
        return total + self.bits[entry].sum(axis=0, dtype=float)

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that the text takes in each language."""
        coded = self.symbols[np.frombuffer(folded(text), np.uint8)]
        total = np.zeros(len(self.languages))
        for start in range(0, len(coded) - 3, CHUNK):
            part = coded[start : start + CHUNK + 3]
            total += self.bits_of(self.nodes[part[:-3], part[1:-2], part[2:-1]], part[3:])
        return total

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language and its chance among the known ones; ``und`` with 0 for a
        text without letters. Ties go to the first language by name."""
        if not self.languages or not LETTER.search(text.decode()):
            return "und", 0.0
        lengths = self.code_lengths(text)
        best = int(lengths.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(lengths[best] - lengths, -1000)).sum())


@dataclass
class Level:
    """Contexts of one length, numbered from ``first``, and what followed them: for
    each entry its context, its symbol and the entry of that symbol one level below.
    ``seen`` gives the entry of every counted gram, -1 if its context isn't known."""

    first: int
    contexts: int
    context: np.ndarray
    below: np.ndarray
    seen: np.ndarray


def grow(counts: pd.DataFrame, least: int = 20, table_bytes: int = 150_000_000) -> ContextTrees:
    """Trees from the numbers ``n`` of every four bytes ``gram`` by ``lang``.

    Contexts of three bytes are kept if seen ``least`` times in all, the most frequent
    first, as long as their code lengths take at most ``table_bytes``."""
    languages = sorted(counts["lang"].unique())
    grams, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(float)
    parts = [grams >> shift & 0xFF for shift in (24, 16, 8, 0)]
    present = np.unique(np.concatenate(parts))
    symbols = np.zeros(256, np.int32)
    symbols[present] = np.arange(1, len(present) + 1)
    size = len(present) + 1
    *before, symbol = (symbols[part].astype(np.int64) for part in parts)
    context = (before[0] * size + before[1]) * size + before[2]

    def often(keys: np.ndarray) -> np.ndarray:
        """The contexts of three bytes worth keeping."""
        found, places = np.unique(keys, return_inverse=True)
        total = np.bincount(places, n, len(found))
        followers = np.bincount(np.unique(places * size + symbol) // size, minlength=len(found))
        order = np.argsort(-total, kind="stable")
        fits = np.cumsum(followers[order]) * 4 * max(1, len(languages)) <= table_bytes
        return np.sort(found[order[fits & (total[order] >= least)]])

    nodes, shorter, entries, levels, n_entries = np.zeros(size**3, np.int32), [], [], [], 0
    for length in range(4):
        keys = context % size**length
        known = np.zeros(1, np.int64) if length == 0 else often(keys) if length == 3 else np.unique(keys)
        first = sum(map(len, shorter))
        shorter.append(nodes[known])
        nodes.reshape(-1, size**length)[:, known] = first + np.arange(len(known))
        place = nodes[keys] - first
        used = place >= 0
        follows = np.arange(size) if length == 0 else np.unique(place[used] * size + symbol[used])
        table = np.full((len(known), size), -1, np.int32)
        table.reshape(-1)[follows] = n_entries + np.arange(len(follows))
        below = np.concatenate(entries)[shorter[-1][follows // size], follows % size] if length else np.full(size, -1)
        seen = np.where(used, table[np.where(used, place, 0), symbol], -1) if len(known) else np.full(len(place), -1)
        levels.append(Level(first, len(known), follows // size, below, seen))
        entries.append(table)
        n_entries += len(follows)

    bits = np.empty((n_entries, len(languages)), np.float32)
    escapes = np.zeros((sum(map(len, shorter)), len(languages)), np.float32)
    for number, lang in enumerate(languages):
        rows, chances = (counts["lang"] == lang).to_numpy(), np.zeros(0)
        for level in levels:
            seen, count = level.seen[rows], len(level.context)
            found = np.bincount(seen[seen >= 0] - len(chances), n[rows][seen >= 0], count)
            total, kinds = (np.bincount(level.context, x, level.contexts) for x in (found, found > 0))
            below = chances[level.below] if len(chances) else np.full(count, 1 / size)
            # An escape says that none of the symbols seen here follows, so their chances below go to the others.
            others = 1 - np.bincount(level.context, below * (found > 0), level.contexts)
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1) / others, 1.0)
            here = np.where(found > 0, found / np.maximum(total + kinds, 1)[level.context], escape[level.context] * below)
            chances = np.concatenate([chances, here])
            escapes[level.first : level.first + level.contexts, number] = -np.log2(escape)
        bits[:, number] = -np.log2(chances)
    return ContextTrees(languages, symbols, nodes.reshape(size, size, size), np.concatenate(entries), bits, np.concatenate(shorter), escapes)


def train(docs: DataFrame, usable: Column, rows_per_language: int = 300) -> ContextTrees:
    """Learn from the whole texts of at most ``rows_per_language`` documents of
    each language, those with the smallest hash of their id. ``usable`` says
    which documents may be learned from, by ``doc_id``."""
    named = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["lang"].cast("string").alias("lang"))
    named = named.where(usable & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    # The smallest of each part first, so that no task gets rows from everywhere for a common language.
    sample = named.withColumn("order", F.xxhash64("doc_id")).withColumn("part", F.col("order") % 64)
    for keys in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("order", "doc_id"))
        sample = sample.withColumn("place", place).where(F.col("place") <= rows_per_language)
    sample = sample.select("doc_id", "lang")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = [np.frombuffer(folded(text), np.uint8).astype(np.int64) for text in texts]
                grams = np.concatenate([x[:-3] << 24 | x[1:-2] << 16 | x[2:-1] << 8 | x[3:] for x in found])
                values, counts = np.unique(grams, return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": values, "n": counts})

    # The sample is bounded by rows_per_language, so it can be sent to every executor.
    texts = ids_and_bytes(docs).join(F.broadcast(sample), "doc_id").select("lang", "text")
    counts = texts.mapInPandas(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return grow(counts.toPandas())


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's chance) of every
    document. Null texts and texts without letters are ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([shared.value.predict(text) for text in batch["text"]], columns=["lang_pred", "score"])
            yield found.assign(doc_id=batch["doc_id"].array)

    return ids_and_bytes(docs).mapInPandas(run, "doc_id long, lang_pred string, score double")
