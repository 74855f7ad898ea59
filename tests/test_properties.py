"""Laws the operators must obey, checked on the shared tables and on generated blobs."""

import pytest
from pyspark.sql import functions as F

from ratecluster.operators import kmeans, ratings, sampling, silhouette
from ratecluster.sources import tables


def test_normalized_ratings_sum_to_zero_per_user(spark, sf001):
    norm = ratings.normalize_ratings(ratings.valid_reviews(tables.product_reviews(spark, sf001)))
    worst = norm.groupBy("user_id").agg(F.abs(F.sum("norm_rating")).alias("s")).agg(F.max("s")).first()[0]
    assert worst < 1e-9


def test_sample_ignores_partitioning(spark, sf001):
    cl = tables.clustered_pickups(spark, sf001)
    one = sampling.sample_clusters(cl.coalesce(1), 20).select("point_id")
    many = sampling.sample_clusters(cl.repartition(7), 20).select("point_id")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_sample_sizes_average_to_expected(spark, sf001):
    cl = tables.clustered_pickups(spark, sf001)
    profile = sampling.clustering_profile(cl)
    draws = [(20, seed) for seed in range(30)]
    mean_drawn = silhouette.evaluate_draws(cl, draws, profile=profile).agg(F.avg("n_sampled")).first()[0]
    expected = sum(min(size, 20) for size in profile.sizes.values())
    assert abs(mean_drawn - expected) < 0.05 * expected


def test_scores_survive_relabel_translate_scale(spark, sf001):
    cl = tables.clustered_pickups(spark, sf001)
    base = silhouette.approx_silhouette(cl, 20).first()["silhouette"]
    moved = cl.select(
        "point_id",
        F.transform("features", lambda x: x * 3.0 + 100.0).alias("features"),
        ((F.col("cluster") * 7 + 3) % 97).alias("cluster"),
    )
    assert silhouette.approx_silhouette(moved, 20).first()["silhouette"] == pytest.approx(base, abs=1e-9)
    exact = silhouette.exact_silhouette(cl).first()["silhouette"]
    assert silhouette.exact_silhouette(moved).first()["silhouette"] == pytest.approx(exact, abs=1e-9)


def test_scores_lie_in_range(spark, sf001):
    scores = silhouette.point_silhouettes(tables.clustered_pickups(spark, sf001), 20)
    lo, hi = scores.agg(F.min("silhouette"), F.max("silhouette")).first()
    assert -1.0 <= lo <= hi <= 1.0


def test_per_cluster_weighted_mean_is_approx(spark, sf001):
    cl = tables.clustered_pickups(spark, sf001)
    per = silhouette.per_cluster_silhouette(cl, 20)
    weighted = per.agg(F.sum(F.col("silhouette") * F.col("size")) / F.sum("size")).first()[0]
    assert weighted == pytest.approx(silhouette.approx_silhouette(cl, 20).first()["silhouette"])


def test_without_self_matches_clustering_evaluator(spark, sf001):
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.functions import array_to_vector

    cl = tables.clustered_pickups(spark, sf001)
    ours = silhouette.exact_silhouette(cl, include_self=False).first()["silhouette"]
    vectors = cl.select(array_to_vector("features").alias("features"),
                        F.col("cluster").cast("double").alias("prediction"))
    theirs = ClusteringEvaluator(distanceMeasure="squaredEuclidean").evaluate(vectors)
    # The evaluator expands |p - q|^2 into n|p|^2 - 2 p.sum(q) + sum |q|^2, which
    # cancels digits for coordinates near (40, -74); agreement is to about 1e-8.
    assert ours == pytest.approx(theirs, abs=1e-7)


def blobs(spark, n=4000, spread=0.5):
    """Made-up points around the four corners of a 10 x 10 square."""
    corner = F.col("id") % 4
    x = F.when(corner < 2, F.lit(0.0)).otherwise(F.lit(10.0)) + F.randn(1) * spread
    y = F.when(corner % 2 == 0, F.lit(0.0)).otherwise(F.lit(10.0)) + F.randn(2) * spread
    return spark.range(n).select(F.col("id").alias("point_id"), F.array(x, y).alias("features"))


def test_assignment_matches_mllib_predictions(spark):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    points = blobs(spark)
    model = KMeans(k=4, seed=1, maxIter=5).fit(points.select(array_to_vector("features").alias("features")))
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    ours = kmeans.assign_clusters(points, centers).select("point_id", "cluster")
    theirs = model.transform(points.withColumn("features", array_to_vector("features"))).select(
        "point_id", F.col("prediction").cast("int").alias("cluster"))
    assert ours.exceptAll(theirs).count() == 0


def test_sweep_recovers_four_blobs(spark):
    points = kmeans.persist_for_iterations(blobs(spark))
    scores = {}
    for k in range(2, 7):
        centers = kmeans.fit_kmeans_parallel(points, k, 10, seed=42)
        cl = kmeans.assign_clusters(points, centers).select("point_id", "features", "cluster")
        scores[k] = silhouette.approx_silhouette(cl, 1000 // k).first()["silhouette"]
    points.unpersist()
    assert max(scores, key=scores.get) == 4
