"""The corpus operators applied to whole tables of a folder.

Every function takes ``(spark, folder)`` and returns a DataFrame with a row for
each document, page, piece or match. A third of the documents, by the CRC-32 of
their id, is never learned from and marked ``held_out``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecluster.llm import collocations, decontamination, language_id, packing, quality_classifier, quality_rules, sharding, simhash
from ratecluster.llm import substring_dedup, token_counts, url_filters
from ratecluster.llm.text import word_array
from ratecluster.sources.tables import read_table

URL_RULES = """
    SELECT * FROM VALUES
        ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'),
        ('com', '/de/', 'block')
    AS rules (host, path, verdict)
"""


def tokenizer_path() -> str:
    """The tokenizer with word ends, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    question, answer = decontamination.halves(F.col("text"))
    return read_table(spark, folder, "benchmark").select("item_id", question.alias("question"), answer.alias("answer"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is of good quality."""
    docs = read_table(spark, folder, "documents")
    model = quality_classifier.train(docs, read_table(spark, folder, "labels"), ~held_out())
    return quality_classifier.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 24 shards of nearly equal bytes."""
    found = sharding.shard_documents(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document is in."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_path())


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filters.judge_urls(read_table(spark, folder, "pages"), spark.sql(URL_RULES))


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), benchmark_items(spark, folder))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    docs = read_table(spark, folder, "documents")
    found = language_id.identify(docs, language_id.train(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts behind that."""
    return quality_rules.judge(read_table(spark, folder, "documents"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of the rest."""
    docs = read_table(spark, folder, "documents")
    words = word_array(F.col("text"))
    whole = docs.select(
        "doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"), F.size(words).cast("long").alias("n_words"),
        F.sha2(F.array_join(words, " "), 256).alias("whole_sha256"),
    )
    rest = substring_dedup.repeated_passages(docs).select(
        "doc_id", "digest", "n_removed", F.sha2(F.array_join(word_array(F.col("text")), " "), 256).alias("rest_sha256")
    )
    return whole.join(rest, ["doc_id", "digest"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("rest_sha256", "whole_sha256").alias("kept_sha256"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenized documents packed into sequences of 4096 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_path())


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together the most."""
    return collocations.collocations(read_table(spark, folder, "documents"))
