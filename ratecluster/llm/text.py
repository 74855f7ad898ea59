"""Words of a text and the shape in which document tables reach Python tasks.

A word is a run of characters other than the space and U+0009 to U+000D, the
separators that ``bytes.split()`` also uses, so every operator here works on
UTF-8 bytes. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"


def word_array(text: Column) -> Column:
    """The words of a text column; null gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def ids_and_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text as UTF-8 bytes, null as empty. Other columns,
    whatever their names, stay behind."""
    return docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        F.coalesce(docs[text_col].cast("string"), F.lit("")).cast("binary").alias("text"),
    )


def per_text(function: Callable[[bytes], tuple], columns: list[str]):
    """A ``mapInPandas`` function giving, for each document, its id and the
    values that ``function`` returns for its text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([function(text) for text in batch["text"]], columns=columns)
            found.insert(0, "doc_id", batch["doc_id"].array)
            yield found

    return run


def mix(values: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scramble of unsigned 64-bit numbers (splitmix64's last step)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BASE = np.uint64(0x9E3779B97F4A7C15)
#: The inverse of BASE modulo 2**64.
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))


def powers(base: np.uint64, count: int) -> np.ndarray:
    found = np.full(count, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


def window_hashes(words: list[bytes], *lengths: int) -> list[np.ndarray]:
    """For each length, the hashes of all windows of so many consecutive words."""
    count = len(words)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, count)
    sums = np.zeros(count + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, count), out=sums[1:])
    back = powers(UNBASE, count)
    return [mix((sums[n:] - sums[:-n]) * back[: count + 1 - n]) for n in lengths]
