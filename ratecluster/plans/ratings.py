"""Ratings jobs over a folder of tables (``product_reviews``).

Each function takes a session and the folder holding the tables, reads what it
needs and returns the result DataFrame. Parameters have the defaults a user of
the reports would expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecluster import storage
from ratecluster.operators import ratings as ops
from ratecluster.operators import sketches
from ratecluster.sources import tables


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return ops.valid_reviews(tables.product_reviews(spark, folder))


def count_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """All rows and valid rows of the review table."""
    return ops.count_reviews(tables.product_reviews(spark, folder))


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user rating sum, count and mean over valid reviews."""
    return ops.user_rating_stats(_valid(spark, folder))


def attach_user_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid review with its user's rating statistics."""
    return ops.attach_user_stats(_valid(spark, folder))


def normalize_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid review with its rating minus its user's mean."""
    return ops.normalize_ratings(_valid(spark, folder))


def max_normalized_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Every product scored by its largest normalized rating."""
    return ops.max_normalized_rating(ops.normalize_ratings(_valid(spark, folder)))


def top_products(spark: SparkSession, folder: str, t: int = 10) -> DataFrame:
    """The t products with the largest maximum normalized rating."""
    scores = ops.max_normalized_rating(ops.normalize_ratings(_valid(spark, folder)))
    return ops.top_products(scores, t)


def top_products_with_ties(spark: SparkSession, folder: str, t: int = 10) -> DataFrame:
    """The t best products and every product tied with the t-th.

    The per-product scores are read three times (threshold, products above it,
    products at it), so they are written once as a table in the shared
    checkpoint folder: one row per product, and the normalization runs once.
    """
    scores = ops.max_normalized_rating(ops.normalize_ratings(_valid(spark, folder)))
    return ops.top_products_with_ties(storage.materialize(spark, scores, "product_scores"), t)


def product_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product review count, reviewers, mean rating and normalized range."""
    return ops.product_rating_summary(ops.normalize_ratings(_valid(spark, folder)))


def top_reviewers(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n users with the most valid reviews."""
    return ops.top_reviewers(_valid(spark, folder), n)


def duplicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows and repeat reviews of one product by one user."""
    return ops.duplicate_reviews(tables.product_reviews(spark, folder))


def top_products_deduplicated(spark: SparkSession, folder: str, t: int = 10) -> DataFrame:
    """Top t products after exact repeated rows are collapsed."""
    collapsed = ops.valid_reviews(ops.collapse_repeats(tables.product_reviews(spark, folder)))
    scores = ops.max_normalized_rating(ops.normalize_ratings(collapsed))
    return ops.top_products(scores, t)


def latest_reviews(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Writes the newest review of every (product, user) pair as a cleaned table
    and returns the table read back."""
    if out_path is None:
        out_path = storage.fresh_folder(spark, "latest_reviews")
    storage.write_table(ops.latest_reviews(_valid(spark, folder)), out_path)
    return spark.read.parquet(out_path)


def top_products_by_year(spark: SparkSession, folder: str, t: int = 10) -> DataFrame:
    """Per calendar year, the t products reaching the largest normalized rating."""
    return ops.top_products_by_year(ops.normalize_ratings(_valid(spark, folder)), t)


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reviewers and exact rows per product."""
    return sketches.approx_distinct_reviewers(tables.product_reviews(spark, folder))


def approx_norm_rating_quantiles(spark: SparkSession, folder: str,
                                 probabilities: tuple[float, ...] = sketches.DEFAULT_QUANTILES
                                 ) -> DataFrame:
    """Approximate quantiles of user-normalized ratings."""
    normalized = ops.normalize_ratings(_valid(spark, folder))
    return sketches.approx_quantiles(normalized, "norm_rating", probabilities)


def approx_most_reviewed_products(spark: SparkSession, folder: str, s: float = 0.001) -> DataFrame:
    """Products with at least a share s of all reviews, with estimated counts."""
    return sketches.heavy_hitters(tables.product_reviews(spark, folder), "product_id", s,
                                  count_name="approx_rows")


def best_products(spark: SparkSession, folder: str, t: int = 10) -> DataFrame:
    """The whole ratings job on typed reviews; see :mod:`ratecluster.plans.best_products`."""
    from ratecluster.plans.best_products import best_products_from_reviews

    report = best_products_from_reviews(tables.product_reviews(spark, folder), t)
    return report.top.withColumn("n_reviews", F.lit(report.n_reviews).cast("bigint"))


def best_products_support(spark: SparkSession, folder: str, t: int = 10) -> DataFrame:
    """The t best products with the reviewers behind them and their score without the top one."""
    normalized = storage.materialize(spark, ops.normalize_ratings(_valid(spark, folder)), "normalized_ratings")
    return ops.best_products_support(normalized, t)


def product_score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's best normalized rating so far, month by month."""
    return ops.product_score_history(ops.normalize_ratings(_valid(spark, folder)))


def best_products_backtest(spark: SparkSession, folder: str, t: int = 10) -> DataFrame:
    """Each year's t best products by what was known then, and their ratings in the year after."""
    return ops.best_products_backtest(_valid(spark, folder), t)


def rating_prediction_error(spark: SparkSession, folder: str, share: float = 0.1, seed: int = 42) -> DataFrame:
    """Error of four simple predictors on ratings held out from their means."""
    return ops.rating_prediction_error(_valid(spark, folder), share, seed)
