"""Documents that hold items of a benchmark.

The items are put into an inverted index with BM25 weights. Every passage of
every document is a query to it, answered by block-max WAND: cursors move along
the postings of the passage's words, and items that can't reach the threshold
are skipped by upper bounds, first those of whole postings lists, then those of
blocks. Weights are divided by the item's score for its own text, so a threshold
means the same for every item. Common words add little to any item, so a passage
is searched only if its rarer words could lift some item over the threshold. Each
match is then checked word for word: enough of the question and of the answer
must be in the passage.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecluster.llm.text import ids_and_bytes

BLOCK = 64
#: Sections of a text whose words are looked up at once. Memory grows with this, not with the text.
SECTIONS = 64
SHINGLE = 5
MARKS = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.decode().lower().encode().translate(MARKS).split()


def shingles(words: list[bytes], width: int = SHINGLE) -> set[tuple[bytes, ...]]:
    """All runs of ``width`` words; of fewer words, the one run that they are."""
    width = min(width, len(words))
    return set(zip(*(words[i:] for i in range(width)))) if words else set()


def share_held(part: set[tuple[bytes, ...]], words: list[bytes], held: dict[int, set[tuple[bytes, ...]]]) -> float:
    """The share of a part's shingles that are in a passage's ``words``, whose
    shingles ``held`` keeps by width. A part without words is held."""
    if not part:
        return 1.0
    width = len(next(iter(part)))
    if width not in held:
        held[width] = shingles(words, width)
    return len(part & held[width]) / len(part)


class Postings:
    """A word's items in order, its weight in each, and the blocks' highest weights."""

    def __init__(self, found: list[tuple[int, float]]):
        self.items = np.array([item for item, _ in found], np.int64)
        self.weights = np.array([weight for _, weight in found])
        self.tops = np.maximum.reduceat(self.weights, np.arange(0, len(found), BLOCK))
        self.top = float(self.tops.max())


Item = tuple[int, str | None, str | None]


class Benchmark:
    """What scores need to know of all items: how many have words, their total and
    greatest length, and the number of items with each word."""

    def __init__(self):
        self.items, self.words, self.longest, self.spread = 0, 0, 1, Counter()

    def add(self, items: Iterable[Item]) -> Benchmark:
        for _, question, answer in items:
            words = plain_words((question or "").encode()) + plain_words((answer or "").encode())
            self.items += bool(words)
            self.words += len(words)
            self.longest = max(self.longest, len(words))
            self.spread.update(set(words))
        return self


class ItemIndex:
    """BM25 postings of the items, given as ``(item_id, question, answer)``, for
    searches with one ``threshold``. If they are a part of a benchmark, ``whole``
    describes all of it, and scores are the same in whatever part an item is."""

    def __init__(self, items: list[Item], threshold: float, k1: float = 1.2, b: float = 0.75, whole: Benchmark | None = None):
        whole = whole or Benchmark().add(items)
        self.threshold = threshold - 1e-9
        parts = [(item, plain_words((q or "").encode()), plain_words((a or "").encode())) for item, q, a in items]
        parts = [part for part in parts if part[1] or part[2]]
        self.ids = [item for item, _, _ in parts]
        self.questions = [shingles(question) for _, question, _ in parts]
        self.answers = [shingles(answer) for _, _, answer in parts]
        counts = [Counter(question + answer) for _, question, answer in parts]
        lengths = [sum(count.values()) for count in counts]
        self.longest = whole.longest
        mean, spread = whole.words / max(1, whole.items), whole.spread
        found: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        for item, (count, length) in enumerate(zip(counts, lengths)):
            weights = {
                word: np.log(1 + (whole.items - spread[word] + 0.5) / (spread[word] + 0.5)) * n * (k1 + 1) / (n + k1 * (1 - b + b * length / mean))
                for word, n in count.items()
            }
            total = sum(weights.values())
            for word, weight in weights.items():
                found[word].append((item, weight / total))
        self.numbers = {word: number for number, word in enumerate(found)}
        self.postings = [Postings(found[word]) for word in found]
        #: What common words can add to each item, less than half the threshold.
        self.common = np.zeros(len(parts))
        rare = np.zeros(len(found), bool)
        for word in sorted(range(len(found)), key=lambda word: -len(self.postings[word].items)):
            items_of, weights_of = self.postings[word].items, self.postings[word].weights
            if (self.common[items_of] + weights_of).max() < self.threshold / 2:
                self.common[items_of] += weights_of
            else:
                rare[word] = True
        lists = [p if keep else None for p, keep in zip(self.postings, rare)]
        self.sizes = np.array([len(p.items) if p else 0 for p in lists], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.items = np.concatenate([np.zeros(0, np.int64), *(p.items for p in lists if p)])
        self.weights = np.concatenate([np.zeros(0), *(p.weights for p in lists if p)])

    def passages(self, sections: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Sections that, with the next one, may hold enough for some item."""
        sizes = self.sizes[terms]
        total = int(sizes.sum())
        if not total:
            return np.zeros(0, np.int64)
        at = np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(total)
        cells = np.repeat(sections, sizes) * len(self.ids) + self.items[at]
        # A section belongs to the passage that starts with it and to the one before.
        cells, inverse = np.unique(np.concatenate([cells + len(self.ids), cells]), return_inverse=True)
        reach = np.bincount(inverse, np.tile(self.weights[at], 2)) + self.common[cells % len(self.ids)]
        return np.unique(np.maximum(cells[reach >= self.threshold] // len(self.ids) - 1, 0))

    def all_passages(self, sections: np.ndarray, terms: np.ndarray) -> Iterator[int]:
        """The passages of a text of any length, a few sections at a time. Each part also
        looks at the section after it, where its last passage ends."""
        for first in range(0, int(sections[-1]) + 1, SECTIONS):
            low, high = np.searchsorted(sections, [first, first + SECTIONS + 1])
            found = self.passages(sections[low:high], terms[low:high])
            yield from found[(found >= first) & (found < first + SECTIONS)]

    def search(self, words: np.ndarray) -> list[tuple[int, float]]:
        """All items whose score for the distinct ``words`` reaches the threshold."""
        end, found, threshold = len(self.ids), [], self.threshold
        cursors = [[int(p.items[0]), 0, p] for p in (self.postings[word] for word in words)]

        def move(cursor: list, item: int) -> None:
            at = cursor[1] + int(np.searchsorted(cursor[2].items[cursor[1] :], item))
            cursor[:2] = int(cursor[2].items[at]) if at < len(cursor[2].items) else end, at

        while True:
            cursors = sorted((c for c in cursors if c[0] < end), key=lambda c: c[0])
            reach, pivot = 0.0, None
            for number, cursor in enumerate(cursors):
                reach += cursor[2].top
                if reach >= threshold:
                    pivot = number
                    break
            if pivot is None:
                return found
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            ahead = cursors[: pivot + 1]
            for cursor in ahead:
                move(cursor, item)
            blocks = [(c[1] // BLOCK, c[2]) for c in ahead if c[0] < end]
            if sum(p.tops[block] for block, p in blocks) < threshold:
                # No item before the nearest end of these blocks, or before the next cursor, can reach the threshold.
                ends = [int(p.items[(block + 1) * BLOCK]) if (block + 1) * BLOCK < len(p.items) else end for block, p in blocks]
                following = min([*ends, *(c[0] for c in cursors[pivot + 1 : pivot + 2]), end])
                for cursor in ahead:
                    move(cursor, max(item + 1, following))
                continue
            score = sum(float(c[2].weights[c[1]]) for c in ahead if c[0] == item)
            if score >= threshold:
                found.append((item, score))
            for cursor in ahead:
                move(cursor, item + 1)

    def matches(self, text: bytes, overlap: float) -> dict[int, tuple[float, float, float]]:
        """By item number, the best score, question overlap and answer overlap in a text.

        Passages are twice as long as the longest item and start at every whole
        length of it, so any item lies within one.
        """
        words = plain_words(text)
        terms = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        places = np.flatnonzero(terms >= 0)
        if not len(places):
            return {}
        pairs = np.unique(places // self.longest * len(self.postings) + terms[places])
        sections, terms = np.divmod(pairs, len(self.postings))
        best: dict[int, tuple[float, float, float]] = {}
        for section in self.all_passages(sections, terms):
            low, high = np.searchsorted(sections, [section, section + 2])
            passage, held = words[section * self.longest : (section + 2) * self.longest], {}
            for item, score in self.search(np.unique(terms[low:high])):
                shares = [share_held(part, passage, held) for part in (self.questions[item], self.answers[item])]
                if min(shares) >= overlap:
                    best[item] = max(best.get(item, (0.0, 0.0, 0.0)), (score, *shares))
        return best


def halves(text: Column) -> tuple[Column, Column]:
    """Question and answer of items kept as one text: its first and second half by words."""
    words = F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+")
    middle = F.ceil(F.size(words) / 2).cast("int")
    return F.array_join(F.slice(words, 1, middle), " "), F.array_join(F.slice(words, middle + 1, F.size(words)), " ")


def contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.5, items_per_index: int = 50_000
) -> DataFrame:
    """``doc_id``, ``item_id``, ``score``, ``question_overlap`` and
    ``answer_overlap`` for each benchmark item found in a document.

    ``items`` has ``item_id``, ``question`` and ``answer``. Overlaps are shares of
    the item's 5-word shingles; a question or answer of fewer words is one shingle,
    found where all its words stand in a row. Null and empty texts match nothing,
    nor do items without words; an item without an answer is judged by its question.
    Indexes hold ``items_per_index`` items at most, which bounds what a task keeps in
    memory; more items mean more passes over the documents, with the same result.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    numbered = items.select(F.col("item_id").cast("long").alias("item_id"), "question", "answer").distinct()
    parts = max(1, -(-numbered.count() // items_per_index))
    in_parts = numbered.withColumn("part", F.pmod(F.xxhash64("question", "answer"), F.lit(parts)))
    whole = Benchmark().add(numbered.toLocalIterator()) if parts > 1 else None
    texts = ids_and_bytes(docs)
    found = []
    for part in range(parts):
        rows = in_parts.where(F.col("part") == part).orderBy("item_id", "question", "answer").drop("part").collect()
        index = spark.sparkContext.broadcast(ItemIndex([tuple(row) for row in rows], threshold, whole=whole))

        def run(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            ids = index.value.ids
            for batch in batches:
                rows = [
                    (doc_id, ids[item], *values)
                    for doc_id, text in zip(batch["doc_id"].array, batch["text"])
                    for item, values in index.value.matches(text, overlap).items()
                ]
                yield pd.DataFrame(rows, columns=[column.split()[0] for column in schema.split(", ")])

        found.append(texts.mapInPandas(run, schema))
    matches = found[0]
    for more in found[1:]:
        matches = matches.union(more)
    return matches


def remove_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """The documents in which no benchmark item is found. Rows without a ``doc_id`` stay."""
    leaked = contaminated(docs, items, threshold, overlap).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["leaked_id"], "left_anti")
