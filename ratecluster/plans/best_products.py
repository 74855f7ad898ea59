"""The whole ratings job: normalize by user means, score products, report the best.

Each review's normalized rating and each product's score are written as tables
under the checkpoint folder, and the top list is taken from the stored scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecluster import storage
from ratecluster.operators import ratings as ops
from ratecluster.sources import lines as line_sources
from ratecluster.sources import tables


@dataclass
class RatingsReport:
    n_reviews: int
    normalized: DataFrame
    scores: DataFrame
    top: DataFrame
    n_lines: int | None = None
    rejected: DataFrame | None = None


def best_products_from_reviews(reviews: DataFrame, t: int = 10) -> RatingsReport:
    """Run the ratings job on typed reviews (invalid rows are left out)."""
    spark = reviews.sparkSession
    normalized = ops.normalize_ratings(ops.valid_reviews(reviews))
    normalized = storage.materialize(spark, normalized, "normalized_ratings")
    scores = storage.materialize(spark, ops.max_normalized_rating(normalized), "product_scores")
    return RatingsReport(normalized.count(), normalized, scores, ops.top_products(scores, t))


def best_products_from_line_table(lines: DataFrame, t: int = 10) -> RatingsReport:
    """Run the ratings job on raw review lines (``value`` column)."""
    n_lines = lines.count()
    parsed = line_sources.parse_review_lines(lines)
    # Parsing is the costly per-row step; parse once and reuse the typed rows.
    accepted = storage.materialize(lines.sparkSession, parsed.accepted, "parsed_reviews")
    report = best_products_from_reviews(accepted, t)
    report.n_lines = n_lines
    report.rejected = parsed.rejected
    return report


def best_products_from_lines(spark: SparkSession, folder: str, t: int = 10,
                             quarantine: str | None = None) -> DataFrame:
    """Top t products from the ``review_lines`` table, with the number of lines
    read; rejected lines are written with their reason to ``quarantine``."""
    lines = tables.read_table(spark, folder, "review_lines")
    report = best_products_from_line_table(lines, t)
    storage.write_table(report.rejected,
                        quarantine or storage.fresh_folder(spark, "review_line_quarantine"))
    return report.top.withColumn("n_lines", F.lit(report.n_lines).cast("bigint"))
