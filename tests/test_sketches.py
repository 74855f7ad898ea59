"""Approximate summaries against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from ratecluster.operators import ratings, sketches
from ratecluster.sources import tables


def test_distinct_reviewers_within_bounds(spark, sf001):
    reviews = tables.product_reviews(spark, sf001)
    approx = sketches.approx_distinct_reviewers(reviews)
    exact = reviews.where(F.col("user_id").isNotNull()).groupBy("product_id").agg(
        F.countDistinct("user_id").alias("exact"), F.count(F.lit(1)).alias("rows"))
    rows = approx.join(exact, "product_id").collect()
    assert len(rows) == exact.count()
    far = 0
    for r in rows:
        assert r["n_rows"] == r["rows"]
        err = abs(r["approx_users"] - r["exact"])
        assert err <= max(1, 0.15 * r["exact"])
        if r["exact"] < 20:
            assert err <= 1
        elif err > 0.05 * r["exact"]:
            far += 1
    assert far <= 0.01 * len(rows)


def test_quantiles_meet_the_rank_bound(spark, sf001):
    norm = ratings.normalize_ratings(ratings.valid_reviews(tables.product_reviews(spark, sf001)))
    values = sorted(r[0] for r in norm.select("norm_rating").collect())
    n = len(values)
    present = set(values)
    for r in sketches.approx_quantiles(norm, "norm_rating").collect():
        below = sum(1 for v in values if v < r["value"])
        at_or_below = sum(1 for v in values if v <= r["value"])
        assert r["value"] in present
        assert below <= (r["q"] + 0.01) * n and at_or_below >= (r["q"] - 0.01) * n


@pytest.mark.parametrize("s", [0.001, 0.01, 0.05])
def test_heavy_hitters_against_exact_counts(spark, sf001, s):
    reviews = tables.product_reviews(spark, sf001).repartition(5)
    n = reviews.count()
    exact = {r["product_id"]: r["c"] for r in reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["product_id"]: r["approx_rows"] for r in sketches.heavy_hitters(reviews, "product_id", s, "approx_rows").collect()}
    for product, count in exact.items():
        if count > s * n:
            assert product in got
    for product, est in got.items():
        assert exact[product] > s * n / 2
        assert abs(est - exact[product]) <= 0.1 * s * n


def test_heavy_hitters_with_a_tiny_capacity(spark):
    # Made-up skewed values: one value holds a third of the rows.
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 5000).cast("string")).alias("v")
    ).repartition(6)
    got = {r["v"]: r["approx_count"] for r in sketches.heavy_hitters(df, "v", 0.2).collect()}
    assert set(got) == {"hot"}
    assert math.isclose(got["hot"], 10000, abs_tol=0.1 * 0.2 * 30000)
