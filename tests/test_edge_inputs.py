"""Inputs at the edge of what the jobs accept, and sweeps over changed tables."""

import pytest

from ratecluster import storage
from ratecluster.operators import kmeans, ratings, silhouette
from ratecluster.plans import kmeans_jobs
from ratecluster.plans.best_products import best_products_from_reviews

POINTS = "point_id BIGINT, features ARRAY<DOUBLE>"


def write_points(spark, folder, points, mode="append"):
    rows = [(number, [float(x), float(y)]) for number, (x, y) in points]
    spark.createDataFrame(rows, POINTS).coalesce(1).write.mode(mode).parquet(f"{folder}/pickup_points.parquet")


@pytest.fixture
def small_tables(spark, tmp_path):
    folder = str(tmp_path)
    write_points(spark, folder, enumerate([(0, 0), (0, 0), (9, 9), (9, 9)]))
    seeds = [(k, c, [9.0 * c, 9.0 * c]) for k in (2, 3, 4) for c in range(k)]
    spark.createDataFrame(seeds, "k INT, cluster INT, center ARRAY<DOUBLE>").write.parquet(f"{folder}/center_seeds.parquet")
    return folder


def test_empty_clustering_has_no_distance_sums(spark):
    empty = spark.createDataFrame([], POINTS + ", cluster INT")
    found = silhouette.cluster_distance_sums(empty, 5)
    assert found.columns == ["point_id", "cluster", "target_cluster", "dist_sum", "n_sampled"] and found.count() == 0


def test_fit_without_points_has_no_centers(spark):
    fitted = kmeans.fit_kmeans(spark.createDataFrame([], POINTS), 3)
    assert fitted.centers == [] and fitted.frame.count() == 0


def test_cost_sweep_after_a_zero_cost(spark, small_tables):
    rows = kmeans_jobs.cost_sweep(spark, small_tables, kstart=2, h=3, iterations=1).orderBy("k").collect()
    assert [row["cost"] for row in rows] == [0.0, 0.0, 0.0] and rows[1]["drop"] is None


def test_sweep_follows_its_tables(spark, small_tables):
    sweep = lambda h: {r["k"]: r["n_points"] for r in kmeans_jobs.silhouette_sweep(spark, small_tables, h=h, iterations=1, m=20).collect()}
    assert sweep(1) == {2: 4} and sweep(2) == {2: 4, 3: 4}
    write_points(spark, small_tables, ((10 + i, (i, i)) for i in range(6)))
    assert sweep(2) == {2: 10, 3: 10}


def test_job_folders_outlive_the_session(spark):
    own = storage.checkpoint_dir(spark)
    assert own not in storage.job_folder(spark, "sweep", 1)
    assert storage.job_folder(spark, "sweep", 1) == storage.job_folder(spark, "sweep", 1)


def test_plans_do_not_sort_all_rows(spark):
    reviews = spark.createDataFrame(
        [("p", "u", 3.0, 5), ("p", "u", 4.0, 5), ("p", "u", 5.0, None), ("q", "u", 2.0, None)],
        "product_id STRING, user_id STRING, rating DOUBLE, ts BIGINT",
    )
    latest = ratings.latest_reviews(reviews)
    assert {tuple(row) for row in latest.collect()} == {("p", "u", 4.0, 5, 3), ("q", "u", 2.0, None, 1)}
    clustering = spark.createDataFrame([(1, [0.0, 1.0], 0), (2, [2.0, 1.0], 0)], POINTS + ", cluster INT")
    for frame in (latest, silhouette.cluster_summary(clustering)):
        assert "SortAggregate" not in frame._jdf.queryExecution().executedPlan().toString()


def test_ratings_job_delivers_both_tables(spark):
    reviews = spark.createDataFrame(
        [("p", "u", 5.0, 1), ("q", "u", 1.0, 2), ("q", "v", 4.0, 3)], "product_id STRING, user_id STRING, rating DOUBLE, ts BIGINT"
    )
    report = best_products_from_reviews(reviews)
    stored = [spark.read.parquet(*frame.inputFiles()).count() for frame in (report.normalized, report.scores)]
    assert stored == [3, 2] and report.n_reviews == 3


def test_latest_reviews_keep_their_partitions(spark):
    reviews = spark.createDataFrame([("p", "u", 1.0, 1), ("p", "u", 2.0, 1)], "product_id STRING, user_id STRING, rating DOUBLE, ts BIGINT")
    assert ratings.latest_reviews(reviews).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
