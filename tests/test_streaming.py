"""Streaming jobs: final results equal the batch results, across stops and restarts."""

import tempfile

from pyspark.sql import functions as F

from ratecluster.operators import kmeans, ratings
from ratecluster.sources import tables
from ratecluster.sources.tables import POINTS_SCHEMA, REVIEWS_SCHEMA
from ratecluster.streaming import assignment_stream, ratings_stream


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files in a folder, one file per write, and return their paths."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = f"{folder}/staging/{i}"
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_in(spark, paths, folder):
    """Publish staged files into the stream's source folder."""
    for i, path in enumerate(paths):
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(folder)


def test_user_stats_survive_a_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-users-")
    reviews = tables.product_reviews(spark, sf001)
    staged = split_into_files(reviews, work, 4)
    source = f"{work}/source"
    move_in(spark, staged[:2], source)
    stream = spark.readStream.schema(REVIEWS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    ratings_stream.run_user_rating_stats(stream, f"{work}/table", f"{work}/ck").awaitTermination()
    move_in(spark, staged[2:], source)
    stream = spark.readStream.schema(REVIEWS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    ratings_stream.run_user_rating_stats(stream, f"{work}/table", f"{work}/ck").awaitTermination()
    got = ratings_stream.user_stats_table(spark, f"{work}/table").read()
    expected = ratings.user_rating_stats(ratings.valid_reviews(reviews))
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(got.columns)).count() == 0


def test_top_products_survive_a_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-top-")
    reviews = tables.product_reviews(spark, sf001)
    staged = split_into_files(reviews, work, 3)
    source = f"{work}/source"
    move_in(spark, staged[:1], source)
    stream = spark.readStream.schema(REVIEWS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    ratings_stream.run_top_products(stream, f"{work}/state", f"{work}/ck", 10).awaitTermination()
    move_in(spark, staged[1:], source)
    stream = spark.readStream.schema(REVIEWS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    ratings_stream.run_top_products(stream, f"{work}/state", f"{work}/ck", 10).awaitTermination()
    got = [tuple(r) for r in ratings_stream.latest_table(
        spark, f"{work}/state/top", ratings_stream.TOP_SCHEMA).orderBy("position").collect()]
    scores = ratings.max_normalized_rating(ratings.normalize_ratings(ratings.valid_reviews(reviews)))
    expected = [tuple(r) for r in ratings.top_products(scores, 10).collect()]
    assert [g[1] for g in got] == [e[1] for e in expected]
    for g, e in zip(got, expected):
        assert abs(g[2] - e[2]) < 1e-9


def test_cluster_counts_survive_a_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-assign-")
    points = tables.pickup_points(spark, sf001)
    centers = kmeans.seed_centers(tables.center_seeds(spark, sf001), 4)
    staged = split_into_files(points, work, 3)
    source = f"{work}/source"
    move_in(spark, staged[:2], source)
    stream = spark.readStream.schema(POINTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    for query in assignment_stream.run_cluster_assignment(stream, centers, f"{work}/out"):
        query.awaitTermination()
    move_in(spark, staged[2:], source)
    stream = spark.readStream.schema(POINTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    for query in assignment_stream.run_cluster_assignment(stream, centers, f"{work}/out"):
        query.awaitTermination()
    got = assignment_stream.current_counts(spark, f"{work}/out", 4)
    expected = kmeans.assign_clusters(kmeans.valid_points(points), centers).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("sq_distance").alias("sum_sq_distance"))
    got_rows = {r["cluster"]: (r["size"], r["sum_sq_distance"]) for r in got.collect()}
    exp_rows = {r["cluster"]: (r["size"], r["sum_sq_distance"]) for r in expected.collect()}
    assert set(got_rows) == set(range(4))
    for c in range(4):
        size, total = exp_rows.get(c, (0, 0.0))
        assert got_rows[c][0] == size and abs(got_rows[c][1] - total) < 1e-9
    assignments = spark.read.parquet(f"{work}/out/assignments")
    assert assignments.count() == kmeans.valid_points(points).count()


def test_registered_stream_jobs_match_batch(spark, sf0001):
    got = ratings_stream.streaming_user_rating_stats(spark, sf0001)
    expected = ratings.user_rating_stats(ratings.valid_reviews(tables.product_reviews(spark, sf0001)))
    assert got.exceptAll(expected.select(got.columns)).count() == 0
    counts = assignment_stream.streaming_cluster_assignment(spark, sf0001, k=3)
    assert counts.count() == 3
