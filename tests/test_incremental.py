"""The incremental product score store equals a recomputation from scratch."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ratecluster.operators import ratings
from ratecluster.plans import incremental
from ratecluster.plans.incremental import ProductScoreStore
from ratecluster.sources import tables


def test_batches_merge_to_the_full_result(spark, sf001):
    reviews = tables.product_reviews(spark, sf001)
    store = ProductScoreStore(spark, tempfile.mkdtemp(prefix="scores-") + "/store", buckets=4)
    bucket = F.pmod(F.xxhash64(*reviews.columns), F.lit(3))
    batches = [reviews.where(bucket == i) for i in range(3)]
    assert store.merge(batches[0], "a")
    assert store.merge(batches[1], "b")
    assert not store.merge(batches[0], "a")
    assert store.merge(batches[2], "c")
    got = store.products()
    valid = ratings.valid_reviews(reviews)
    norm = ratings.normalize_ratings(valid)
    expected = norm.groupBy("product_id").agg(
        F.max("norm_rating").alias("max_norm_rating"), F.count(F.lit(1)).alias("n_reviews"))
    joined = got.join(expected, "product_id", "full_outer")
    assert joined.count() == expected.count() == got.count()
    bad = joined.where((F.abs(got["max_norm_rating"] - expected["max_norm_rating"]) > 1e-9)
                       | (got["n_reviews"] != expected["n_reviews"]))
    assert bad.count() == 0
    assert store.committed() == 3


@pytest.mark.parametrize("share", [0.0, 2.0])
def test_all_products_or_only_touched_ones(spark, monkeypatch, share):
    monkeypatch.setattr(incremental, "SMALL_SHARE", share)
    schema = "product_id STRING, user_id STRING, rating DOUBLE, ts BIGINT"
    store = ProductScoreStore(spark, tempfile.mkdtemp(prefix="scores-") + "/store", buckets=4)
    store.merge(spark.createDataFrame([("p", "u", 5.0, 1), ("q", "u", 3.0, 1), ("q", "v", 3.0, 1), ("r", "w", 2.0, 1)], schema), "a")
    store.merge(spark.createDataFrame([("p", "u", 1.0, 2), ("s", None, 1.0, 2)], schema), "b")
    assert {tuple(row) for row in store.products().collect()} == {("p", 2.0, 2), ("q", 0.0, 2), ("r", 0.0, 1)}


def test_reapplying_changes_nothing(spark, sf0001):
    reviews = tables.product_reviews(spark, sf0001)
    store = ProductScoreStore(spark, tempfile.mkdtemp(prefix="scores-") + "/store", buckets=4)
    store.merge(reviews, "only")
    before = store.products().collect()
    assert not store.merge(reviews, "only")
    assert sorted(before) == sorted(store.products().collect())
