"""Numbers of tokens without tokenizing whole texts.

Each distinct pre-token is counted once per Python worker. A text's number of
tokens is the sum, over its distinct pre-tokens, of how often each occurs times
its count. No ids are kept and nothing is shuffled.
"""

from __future__ import annotations

from collections import Counter
from operator import mul

from pyspark.sql import DataFrame

from ratecluster.llm.pretokens import load, word_counts
from ratecluster.llm.text import ids_and_bytes, per_text


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every
    document. A null text counts as empty. Strings of special tokens inside a
    text count as the tokenizer takes them by default."""
    definition = load(tokenizer_path)

    def measure(text: bytes) -> tuple[int, int, bool]:
        frequency = Counter(text.split())
        total = sum(map(mul, map(word_counts(definition).__getitem__, frequency), frequency.values()))
        return len(text), total, total > limit

    columns = ["n_bytes", "n_tokens", "over_limit"]
    return ids_and_bytes(docs).mapInPandas(per_text(measure, columns), "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
