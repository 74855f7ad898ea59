"""Phrases that occur often and whose words belong together.

Occurrences are counted in cyclic scans. The texts are dealt over a few shards,
and each step counts one shard. Words count from the first step on. A longer
phrase starts to count in the step after both phrases one word shorter reached
the threshold, in whatever shard that is, and stops after one full cycle. So
phrases of all lengths are counted side by side, each exactly once per text.

Nearly all phrases are rare, so these scans count hashes, not words. Hashes that
fall together can only make a phrase look more frequent. A last scan counts the words
of the phrases that are left, and drops those below the threshold.

Tasks learn which phrases reached the threshold, and when, from a filter of fixed
size. It too may only take a rare phrase for a frequent one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecluster.llm.text import mix
from ratecluster.storage import drop_folder, fresh_folder, materialize

BREAKS = re.compile(rb"[.,;:!?\n-\r]+")
BREAK = b"."
AFTER_WORD = re.compile(rb"[ .,;:!?\t-\r]")
#: Bytes of text whose words are held in memory at once.
BLOCK = 1 << 22
NEVER = 1 << 14
SPREAD = np.uint64(0x9E3779B97F4A7C15)
HASHES = "hash long, size int, began int, n long"
PHRASES = "lang string, phrase binary, size int, n long"
PHRASE_NAMES = ["lang", "phrase", "size", "n"]
CODED = "lang string, old long, kinds binary, hashes binary, codes binary"
CODED_NAMES = ["lang", "old", "kinds", "hashes", "codes"]


class Reached:
    """The step in which phrases reached the threshold, by two places of their hash."""

    def __init__(self, slots: int):
        if slots < 64 or slots & (slots - 1):
            raise ValueError("slots must be a power of two, 64 or more")
        self.steps = np.full(slots, NEVER, np.int16)

    def since(self, hashes: np.ndarray) -> np.ndarray:
        mask = np.uint64(len(self.steps) - 1)
        return np.maximum(self.steps[hashes & mask], self.steps[(hashes >> np.uint64(32)) & mask]).astype(np.int64)

    def add(self, phrases: DataFrame, step: int) -> bool:
        """Mark the places of these phrases; whether there are any. They come as bits, 64
        to a number, so the driver gets ``slots / 64`` rows at most."""
        mask = len(self.steps) - 1
        place = F.explode(F.array(F.expr(f"hash & {mask}L"), F.expr(f"shiftrightunsigned(hash, 32) & {mask}L")))
        bits = phrases.select(place.alias("place")).groupBy(F.expr("place div 64").alias("at"))
        found = bits.agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toArrow()
        at, values = found["at"].to_numpy(), found["bits"].to_numpy().astype("<i8")
        marked = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, bit = np.nonzero(marked)
        places = at[row] * 64 + bit
        self.steps[places] = np.minimum(self.steps[places], step)
        return len(places) > 0


def blocks(text: bytes) -> Iterator[bytes]:
    """The text in parts of about BLOCK bytes, cut only where words end."""
    start = 0
    while start < len(text):
        cut = AFTER_WORD.search(text, start + BLOCK)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def coded_texts(texts: DataFrame, longest: int) -> DataFrame:
    """The texts of ``lang`` and ``text`` as numbered words, in rows of about BLOCK bytes.

    ``kinds`` has the distinct words, with a space between, ``hashes`` their hashes and
    ``codes`` the words' numbers. The first ``old`` words are the last ones of the row
    before, so that no phrase is lost where a text is cut."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                of_lang = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                seed, before = xxhash.xxh3_64_intdigest(lang), []
                for block in blocks(b"\n".join(of_lang).lower()):
                    words = before + BREAKS.sub(b" . ", block).split()
                    coded = pa.array(words, pa.binary()).dictionary_encode()
                    kinds = coded.dictionary.to_pylist()
                    hashes = np.fromiter((xxhash.xxh3_64_intdigest(word, seed) for word in kinds), np.uint64, len(kinds))
                    row = lang, len(before), b" ".join(kinds), hashes.tobytes(), coded.indices.to_numpy().tobytes()
                    yield pa.RecordBatch.from_arrays([pa.array([value]) for value in row], names=CODED_NAMES)
                    before = words[-(longest - 1) :]

    return texts.mapInArrow(run, CODED)


def longer_phrases(hashes: np.ndarray, codes: np.ndarray, since: np.ndarray, reached: Reached, step: int, longest: int) -> Iterator[tuple]:
    """Per size from two words on: where phrases begin of which both parts, one word
    shorter, reached the threshold before ``step``; the steps they count from; their
    hashes; and the steps in which they reached the threshold themselves.

    ``hashes`` are those of the words, ``codes`` the words and ``since`` their steps."""
    of_phrases = hashes[codes]
    for size in range(2, longest + 1):
        at = np.flatnonzero((since[:-1] < step) & (since[1:] < step))
        began = np.maximum(since[at], since[at + 1]) + 1
        found = mix(of_phrases[at] * SPREAD + hashes[codes[at + size - 1]])
        # Where no such phrase begins, nothing longer does.
        of_phrases, since = np.zeros_like(of_phrases), np.full_like(since, NEVER)
        of_phrases[at], since[at] = found, np.maximum(reached.since(found), began)
        yield size, at, began, found, since[at]


def read_words(row: dict, reached: Reached) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a row of :func:`coded_texts`: the distinct words, whether each is a word and no
    break, their hashes, the text's words by number, and when these reached the threshold."""
    kinds = pa.array(row["kinds"].split(b" "), pa.binary())
    hashes, codes = np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["codes"], np.int32).astype(np.int64)
    is_word = pc.not_equal(kinds, BREAK).to_numpy(zero_copy_only=False)
    return kinds, is_word, hashes, codes, np.where(is_word[: len(hashes)], reached.since(hashes), NEVER)[codes]


def count_hashes(coded: DataFrame, reached: Reached, step: int, shards: int, longest: int) -> DataFrame:
    """Occurrences, by hash, of the phrases that count in this step."""

    def count(size: int, began: int, hashes: np.ndarray) -> pa.RecordBatch:
        found, n = np.unique(hashes, return_counts=True)
        columns = found.view(np.int64), np.full(len(found), size, np.int32), np.full(len(found), began, np.int32), n
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["hash", "size", "began", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist() if row["codes"]):
            _, is_word, hashes, codes, since = read_words(row, reached)
            if step < shards:
                new = codes[row["old"] :]
                new = new[is_word[new]]
                yield count(1, 0, hashes[new])
            for size, at, began, found, _ in longer_phrases(hashes, codes, since, reached, step, longest):
                new = at + size - 1 >= row["old"]
                for start in range(max(1, step - shards + 1), step + 1):
                    yield count(size, start, found[new & (began == start)])

    return coded.select(*CODED_NAMES).mapInArrow(run, HASHES)


def count_phrases(coded: DataFrame, reached: Reached, longest: int) -> DataFrame:
    """Occurrences, by their words, of the phrases that reached the threshold, and of all
    words as the phrase of size 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist() if row["codes"]):
            kinds, is_word, hashes, codes, since = read_words(row, reached)

            def count(size: int, at: np.ndarray) -> pa.RecordBatch:
                at = at[at + size - 1 >= row["old"]]
                ids = np.zeros(len(at), np.int64)
                for place in range(size):
                    _, first, ids, n = np.unique(ids * len(kinds) + codes[at + place], return_index=True, return_inverse=True, return_counts=True)
                phrases = pc.binary_join_element_wise(*[kinds.take(pa.array(codes[at[first] + place])) for place in range(size)], b" ")
                langs, sizes = pa.array([row["lang"]] * len(n), pa.string()), pa.array(np.full(len(n), size, np.int32))
                return pa.RecordBatch.from_arrays([langs, phrases, sizes, pa.array(n)], names=PHRASE_NAMES)

            n_words = int(is_word[codes[row["old"] :]].sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["lang"]]), pa.array([b""]), pa.array([0], pa.int32()), pa.array([n_words])], names=PHRASE_NAMES
            )
            yield count(1, np.flatnonzero(since < NEVER))
            for size, at, _, _, reached_at in longer_phrases(hashes, codes, since, reached, NEVER, longest):
                yield count(size, at[reached_at < NEVER])

    return coded.select(*CODED_NAMES).mapInArrow(run, PHRASES)


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, shards: int = 2, slots: int = 1 << 22) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n`` of all phrases of up to ``longest`` words
    that occur ``least`` times or more in their language.

    The row of size 0 of a language has its number of words. A null text is empty, a
    null language is ``und``, and repeated rows count each time. More ``slots`` (4
    bytes for every two) keep the filter sharp where more phrases are frequent.
    """
    if longest < 2:
        raise ValueError("longest must be at least 2")
    spark = docs.sparkSession
    folder = fresh_folder(spark, "phrase-counts")
    texts = docs.select(
        F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(docs["text"].cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    dealt = coded_texts(texts, longest).withColumn("shard", F.floor(F.rand(0) * shards).cast("int"))
    dealt.write.partitionBy("shard").parquet(f"{folder}/texts")
    coded = spark.read.schema(CODED + ", shard int").parquet(f"{folder}/texts")

    def table(step: int) -> str:
        return f"{folder}/counts/step={step}"

    reached, last_new, step = Reached(slots), -1, 0
    while step <= last_new + shards:
        counts = count_hashes(coded.where(F.col("shard") == step % shards), reached, step, shards, longest)
        counts = counts.withColumn("reached", F.lit(None).cast("int"))
        if step:
            counts = counts.union(spark.read.schema(f"{HASHES}, reached int, open boolean").parquet(table(step - 1)).where("open").drop("open"))
        total = counts.groupBy("hash", "size", "began").agg(F.sum("n").alias("n"), F.min("reached").alias("reached"))
        total = total.withColumn("reached", F.coalesce("reached", F.when(F.col("n") >= least, step)))
        kept = total.withColumn("open", F.col("began") + shards > step + 1).where(f"open or reached = {step}")
        kept.write.partitionBy("open").parquet(table(step))
        if step:
            drop_folder(spark, table(step - 1))
        now = spark.read.schema(f"{HASHES}, reached int").parquet(table(step)).where(F.col("reached") == step)
        if reached.add(now.where(F.col("size") < longest), step):
            last_new = step
        reached.add(now.where(F.col("size") == longest), step)
        step += 1
    found = count_phrases(coded, reached, longest).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    found = found.where((F.col("n") >= least) | (F.col("size") == 0))
    found = materialize(spark, found.select("lang", F.col("phrase").cast("string").alias("phrase"), "size", "n"), "frequent-phrases")
    drop_folder(spark, folder)
    return found


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, most: int = 2000, shards: int = 2) -> DataFrame:
    """The ``most`` phrases of each language whose words belong together the most.

    A phrase that occurs ``a`` times in a language of ``n`` words, and whose first
    words occur ``l`` and the rest ``r`` times, scores ``floor(1000 a n / (l r))`` at
    the cut that gives the least. Phrases that only occur within one longer phrase are
    left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``; equal scores go by ``a``, then by the phrase's bytes.
    """
    return score_phrases(frequent_phrases(docs, least, longest, shards), most)


def score_phrases(found: DataFrame, most: int) -> DataFrame:
    """Score and rank the result of :func:`frequent_phrases`."""
    words = F.split("phrase", " ")
    part = found.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("count"))
    phrases = found.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ").alias("rest"),
    )
    total = found.where("size = 0").select("lang", "n")
    counted = (
        cuts.join(part.withColumnsRenamed({"part": "first", "count": "l"}), ["lang", "first"])
        .join(part.withColumnsRenamed({"part": "rest", "count": "r"}), ["lang", "rest"])
        .join(total, "lang")
    )
    # Decimals of 38 digits hold the products exactly.
    score = F.expr("(1000 * cast(a as decimal(17)) * cast(n as decimal(17))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = counted.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A phrase within a longer one is also within one that is longer by one word and no rarer.
    longer = phrases.where("size > 2").select(
        "lang", "a", F.explode(F.array(*[F.array_join(F.slice(words, F.lit(start), F.col("size") - 1), " ") for start in (1, 2)])).alias("phrase")
    )
    alone = scored.join(longer, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "n", "cut.*")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    few = alone.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    few = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= most)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
