"""Quality rules whose limits adapt to each language and source.

Fixed cutoffs suit one kind of text and throw out another. Here each measure of
a text is compared with the usual spread of that measure among documents of the
same language and source, read from quantile sketches. Sketches merge, so a
language's sketch is made from those of its sources; the fewer documents a source
has, the more its language's counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecluster.llm.text import window_hashes
from ratecluster.storage import materialize

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Shares that reject a text when far above what is usual. What is far follows from a
#: group's own spread; these least distances are for groups whose texts are nearly
#: alike. Most groups have no repeated lines, so there it is what decides.
SHARES = {"punctuation_share": 0.05, "capital_share": 0.05, "dup_line_share": 0.4}


def count_in(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside windows of consecutive words that occur twice or more."""
    if len(words) <= window:
        return 0
    (hashes,) = window_hashes(words, window)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return int((np.cumsum(change) > 0).sum())


def measures(text: bytes) -> tuple:
    """The counts in COUNTS, then the shares in SHARES."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    letters = b"".join(words)
    repeats, dup_lines = repeated_words(words), len(lines) - len(set(lines))
    size = max(1, len(letters))
    return (
        len(words), len(letters.decode()), count_in(letters, SYMBOLS), dup_lines, repeats,
        count_in(letters, PUNCTUATION) / size, count_in(letters, CAPITALS) / size,
        dup_lines / max(1, len(lines)),
    )


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the measures of every document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([measures(text) for text in batch.pop("text")], columns=[*COUNTS, *SHARES])
            yield pd.concat([batch, found], axis=1)

    chosen = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), docs["lang"].cast("string").alias("lang"), docs["source"].cast("string").alias("source"),
        F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"),
    )
    columns = [f"{name} long" for name in COUNTS] + [f"{name} double" for name in SHARES]
    return chosen.mapInPandas(run, f"doc_id long, lang string, source string, {', '.join(columns)}")


def limits(found: DataFrame, distance: float = 20.0, wide_distance: float = 6.0, half_docs: int = 20, most_above: float = 2.0, sketch_size: int = 800) -> DataFrame:
    """The highest usual share of each kind, by ``lang`` and ``source``.

    A limit is the median plus ``distance`` times the way to it from the lower
    quartile, at least the measure's own least distance. For whole languages it is
    ``wide_distance`` times, as the styles of their sources lie apart already. Junk has high shares, so
    it hardly moves a limit until it is near half of a group. For sources with
    more junk than that, a limit is at most ``most_above`` times that of the
    language. Few documents say little about what is usual, so a source's limit is
    mixed with its language's, and that with the limit of all documents. A group's
    own part grows with its documents and is half at ``half_docs``. A language that
    is mostly junk can't be told from one with a style of its own.
    """
    by_source = found.groupBy("lang", "source").agg(
        F.count("*").alias("docs"), *[F.kll_sketch_agg_double(name, F.lit(sketch_size)).alias(name) for name in SHARES]
    )
    by_source = materialize(found.sparkSession, by_source, "quality-sketches")

    def merged(sketches: DataFrame) -> list:
        return [F.sum("docs").alias("docs"), *[F.kll_merge_agg_double(name).alias(name) for name in SHARES]]

    def named(sketches: DataFrame, prefix: str) -> DataFrame:
        return sketches.withColumnsRenamed({name: f"{prefix}_{name}" for name in ["docs", *SHARES]})

    by_lang = by_source.groupBy("lang").agg(*merged(by_source))
    overall = named(by_source.groupBy().agg(*merged(by_source)), "all")
    joined = (
        by_source.alias("s")
        .join(named(by_lang, "lang").withColumnRenamed("lang", "of_lang"), F.col("lang").eqNullSafe(F.col("of_lang")))
        .join(overall, F.lit(True))
    )

    def highest(name: str, prefix: str = "") -> Column:
        lower, middle = (F.kll_sketch_get_quantile_double(F.col(prefix + name), F.lit(at)) for at in (0.25, 0.5))
        times = wide_distance if prefix else distance
        return middle + F.greatest(times * (middle - lower), F.lit(SHARES[name]))

    def mixed(own: Column, docs: Column, wider: Column) -> Column:
        return (own * docs + wider * half_docs) / (docs + half_docs)

    def limit(name: str) -> Column:
        of_lang = mixed(highest(name, "lang_"), F.col("lang_docs"), highest(name, "all_"))
        own = F.least(highest(name), most_above * of_lang)
        return mixed(own, F.col("docs"), of_lang).alias(f"most_{name}")

    return joined.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *[limit(name) for name in SHARES])


def judge(docs: DataFrame, least_words: int = 10, most_repeats: int = 20) -> DataFrame:
    """Every document's ``doc_id``, counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeats`` percent of them in repeated 5-word windows. ``kept``: not
    that, and no share above the limit of the document's language and source.
    Null and empty texts fail; a null language or source is a group like others.
    """
    spark = docs.sparkSession
    found = materialize(spark, measured(docs), "quality-measures")
    usual = materialize(spark, limits(found), "quality-limits")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    far = F.lit(False)
    for name in SHARES:
        far = far | (F.col(name) > F.col(f"most_{name}"))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return found.join(usual, same, "left").select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & ~F.coalesce(far, F.lit(False))).alias("kept"), *SHARES
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep. Rows without a ``doc_id`` stay."""
    rejected = judge(docs).where("NOT kept").select(F.col("doc_id").alias("rejected_id")).distinct()
    return docs.join(rejected, docs["doc_id"] == rejected["rejected_id"], "left_anti")
