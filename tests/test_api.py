"""File readers, the sweep over any point set, and plan shapes."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from ratecluster.operators import kmeans, ratings, selection, silhouette
from ratecluster.plans import clustering, ratings as rating_jobs
from ratecluster.sources import tables


def test_sweep_on_any_points(spark, sf0001):
    points = kmeans.valid_points(tables.pickup_points(spark, sf0001))
    sweep = selection.silhouette_sweep(points, 2, 3, 3, 60, init="first", timings=True)
    rows = sweep.orderBy("k").collect()
    assert [r["k"] for r in rows] == [2, 3, 4] and [r["t"] for r in rows] == [30, 20, 15]
    assert all(r["clustering_ms"] >= 0 and r["silhouette_ms"] >= 0 for r in rows)
    best = selection.select_k(sweep).first()
    assert best["silhouette"] == max(r["silhouette"] for r in rows)


def test_fit_kmeans_with_initial_centers(spark, sf0001):
    points = kmeans.valid_points(tables.pickup_points(spark, sf0001))
    start = kmeans.first_point_centers(points, 3)
    fitted = kmeans.fit_kmeans(points, 3, 2, initial_centers=start)
    # Means are sums in partition order, so they agree to rounding across layouts.
    for got, want in zip(fitted.centers, kmeans.lloyd(points, start, 2)):
        assert got == pytest.approx(want, rel=1e-12)
    assert fitted.frame.agg(F.sum("size")).first()[0] == points.count()


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_cartesian_product_or_row_at_a_time_udf(spark, sf001):
    for df in [rating_jobs.top_products(spark, sf001), rating_jobs.product_rating_summary(spark, sf001),
               clustering.approx_silhouette(spark, sf001), clustering.exact_silhouette(spark, sf001)]:
        text = plan_text(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "BatchEvalPython" not in text


def test_silhouette_plans_do_not_grow_with_clusters_and_coordinates(spark):
    def plan_length(k, d):
        rows = [(i, [float(i % k + j) for j in range(d)], i % k) for i in range(2 * k)]
        cl = spark.createDataFrame(rows, "point_id BIGINT, features ARRAY<DOUBLE>, cluster INT")
        return len(re.sub(r"map\(keys: \[.*?\]\)|#\d+", "", plan_text(silhouette.exact_silhouette(cl))))

    assert plan_length(50, 64) < 1.1 * plan_length(2, 2)


def test_top_products_plan_is_a_top_k(spark, sf001):
    df = rating_jobs.top_products(spark, sf001)
    df.collect()
    assert "TakeOrderedAndProject" in plan_text(df)


def test_filters_reach_the_scan(spark, sf001):
    valid = ratings.valid_reviews(tables.product_reviews(spark, sf001)).select("user_id")
    text = valid._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(product_id), IsNotNull(user_id), IsNotNull(rating)]" in text
    assert "ReadSchema: struct<product_id:string,user_id:string,rating:double>" in text


def test_hot_users_reviews_are_not_shuffled(spark):
    # One made-up account gives the same rating again and again.
    rows = [("p", "bot", 5.0, 1)] * 5000 + [("p", f"u{i}", 3.0, i) for i in range(500)]
    valid = spark.createDataFrame(rows, "product_id STRING, user_id STRING, rating DOUBLE, ts BIGINT").repartition(8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        attached = ratings.attach_user_stats(valid, max_hot_users=100)
        placed = attached.groupBy("user_id", F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(row["n"] for row in placed) == len(rows)
    assert max(row["n"] for row in placed if row["user_id"] == "bot") < 1000
