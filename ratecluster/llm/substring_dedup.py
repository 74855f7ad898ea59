"""Removal of long passages that an earlier document already has.

A word goes if it lies in a window of 50 consecutive words that also starts in a
document with a smaller ``doc_id``. The search narrows down in steps:

1. Copies of whole texts are settled by their digest.
2. From every window, its phrase of eight words with the smallest hash is taken.
   Equal windows take equal phrases, so only about one phrase in 22 words has to
   be compared across documents. Phrases found in two different texts recur.
3. Documents with recurring phrases are read in blocks. Each block compiles its
   own phrases into an Aho-Corasick automaton and streams its texts through it,
   which gives every occurrence. A window can be shared only if the phrase taken
   from it is at one of these.
4. Only such windows are compared, each by a 64-bit hash of its 50 words.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecluster.llm.text import window_hashes, word_array
from ratecluster.storage import materialize

PHRASE = 8
BLOCK_BYTES = 2_000_000


def taken_phrases(phrases: np.ndarray, window: int) -> np.ndarray:
    """For each window, the position of its phrase with the smallest hash."""
    inside = np.lib.stride_tricks.sliding_window_view(phrases, window - PHRASE + 1)
    step = BLOCK_BYTES // window
    least = [inside[i : i + step].argmin(axis=1) + np.arange(i, min(i + step, len(inside))) for i in range(0, len(inside), step)]
    return np.concatenate(least)


def _phrases_of_texts(texts: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_phrases(text) for text in batch["text"]]
            owners = np.repeat(batch["owner"].to_numpy(), [len(x) for x in found])
            yield pd.DataFrame({"owner": owners, "phrase": np.concatenate([*found, np.zeros(0, np.int64)])})

    def text_phrases(text: bytes) -> np.ndarray:
        words = text.split()
        if len(words) < window:
            return np.zeros(0, np.int64)
        (phrases,) = window_hashes(words, PHRASE)
        return np.unique(phrases[taken_phrases(phrases, window)]).view(np.int64)

    return texts.select("owner", "text").mapInPandas(run, "owner long, phrase long")


def _shared_windows(texts: DataFrame, window: int) -> DataFrame:
    """Windows whose taken phrase recurs, by hash, document and first word."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["text"].str.len().cumsum()
            for _, block in batch.groupby(sizes // BLOCK_BYTES):
                yield block_windows(block)

    def block_windows(block: pd.DataFrame) -> pd.DataFrame:
        automaton, read = ahocorasick.Automaton(ahocorasick.STORE_LENGTH), []
        for doc_id, digest, text, recurring in zip(block["doc_id"], block["digest"], block["text"], block["phrases"]):
            words = text.split()
            phrases, windows = window_hashes(words, PHRASE, window)
            taken = taken_phrases(phrases, window)
            places = np.unique(taken)
            for at in places[np.isin(phrases[places].view(np.int64), recurring)]:
                automaton.add_word((b" %b " % b" ".join(words[at : at + PHRASE])).decode("latin-1"))
            read.append((doc_id, digest, words, taken, windows))
        automaton.make_automaton()
        found_in = []
        for doc_id, digest, words, taken, windows in read:
            # One character for each byte, so that the automaton's places are byte offsets.
            line = (b" %b " % b" ".join(words)).decode("latin-1")
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            found = np.fromiter((end for end, _ in automaton.iter(line)), np.int64)
            recurs = np.zeros(len(words), bool)
            recurs[np.searchsorted(ends, found) - PHRASE + 1] = True
            starts = np.flatnonzero(recurs[taken])
            found_in.append((windows[starts].view(np.int64), starts.astype(np.int32), doc_id, digest))
        counts = [len(x[0]) for x in found_in]
        return pd.DataFrame(
            {
                "window": np.concatenate([x[0] for x in found_in]),
                "doc_id": np.repeat([x[2] for x in found_in], counts),
                "digest": np.repeat([x[3] for x in found_in], counts),
                "start": np.concatenate([x[1] for x in found_in]),
            }
        )

    return texts.mapInPandas(run, "window long, doc_id long, digest string, start int")


def cut(text: bytes, starts: np.ndarray, window: int) -> tuple[str, int]:
    """The text without the words of the windows at ``starts``, and how many
    words that are. What stays keeps its white space."""
    words = text.split()
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    kept, place, word = [], 0, 0
    offsets = np.zeros(len(words) + 1, np.int64)
    for word, value in enumerate(words):
        offsets[word] = place = text.index(value, place)
        place += len(value)
    offsets[-1], place = len(text), 0
    for first, last in edges.reshape(-1, 2):
        kept.append(text[place : offsets[first]])
        place = offsets[last]
    return b"".join([*kept, text[place:]]).decode(), int(gone.sum())


def _cut_texts(texts: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [cut(text, np.asarray(starts), window) for text, starts in zip(batch["text"], batch["starts"])]
            found = pd.DataFrame(done, columns=["text", "n_removed"])
            yield found.assign(doc_id=batch["doc_id"].array, digest=batch["digest"].array)

    return texts.mapInPandas(run, "text string, n_removed long, doc_id long, digest string")


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every document that loses words: ``doc_id``, the md5 ``digest`` of its
    text, the ``text`` that is left and ``n_removed``, its number of removed words.

    Texts that are null, empty or shorter than the window lose nothing, nor do
    rows without a ``doc_id``. Repeated rows with the same ``doc_id`` don't
    count against each other.
    """
    if window < 2 * PHRASE:
        raise ValueError(f"a window has at least {2 * PHRASE} words")
    spark = docs.sparkSession
    text = F.coalesce(docs["text"], F.lit(""))
    texts = docs.where(docs["doc_id"].isNotNull()).select(
        docs["doc_id"].cast("long").alias("doc_id"), F.md5(text).alias("digest"), F.xxhash64(text).alias("owner"), text.cast("binary").alias("text")
    )
    phrases = materialize(spark, _phrases_of_texts(texts, window), "phrases")
    # Written tables, unlike aggregates, leave Spark free to split the rows of a very common key in the joins below.
    recurring = phrases.groupBy("phrase").agg(F.min("owner").alias("a"), F.max("owner").alias("b")).where("a != b")
    recurring = materialize(spark, recurring.select("phrase"), "recurring-phrases")
    of_texts = phrases.join(recurring, "phrase").groupBy("owner").agg(F.collect_set("phrase").alias("phrases"))

    n_words = F.size(word_array(F.decode("text", "UTF-8"))).cast("long")
    marked = materialize(spark, texts.select("doc_id", "digest", "owner", n_words.alias("n_removed")), "text-digests")
    firsts = materialize(spark, marked.groupBy("digest", "owner").agg(F.min("doc_id").alias("doc_id")), "distinct-texts")
    sought = firsts.join(of_texts, "owner").select("doc_id", "digest", "phrases")
    candidates = materialize(
        spark, texts.select("doc_id", "digest", "text").join(sought, ["doc_id", "digest"]), "texts-with-recurring-phrases"
    )
    windows = materialize(spark, _shared_windows(candidates, window), "shared-windows")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    earliest = materialize(spark, earliest.select("window", "first"), "earliest-windows")
    covered = (
        windows.join(earliest, "window")
        .where("first < doc_id")
        .groupBy("doc_id", "digest")
        .agg(F.collect_set("start").alias("starts"))
    )
    parts = _cut_texts(candidates.select("doc_id", "digest", "text").join(covered, ["doc_id", "digest"]), window)

    copies = (
        marked.drop("owner")
        .join(firsts.select("digest", F.col("doc_id").alias("first")), "digest")
        .where((F.col("first") < F.col("doc_id")) & (F.col("n_removed") >= window))
        .select(F.lit("").alias("text"), "n_removed", "doc_id", "digest")
    )
    return parts.unionByName(copies).dropDuplicates(["doc_id", "digest"])


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """The documents without their repeated passages. Those of which no word is
    left go; so a text that is repeated as a whole stays once. An ``n_chars``
    column is brought up to date."""
    found = repeated_passages(docs, window)
    changed = found.select(F.col("doc_id").alias("changed_id"), F.col("digest").alias("changed_digest"), F.col("text").alias("rest"))
    same = (docs["doc_id"] == changed["changed_id"]) & (F.md5(docs["text"]) == changed["changed_digest"])
    # Columns of the documents may have any name, this one too.
    rest = changed["rest"]
    joined = docs.join(changed, same, "left").where(rest.isNull() | rest.rlike(r"[^\x20\x09-\x0D]"))
    now = {"text": F.coalesce(rest, docs["text"])}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        now["n_chars"] = F.when(rest.isNull(), docs["n_chars"]).otherwise(F.char_length(rest).cast(kind))
    return joined.select(*[now[name].alias(name) if name in now else docs[name] for name in docs.columns])
