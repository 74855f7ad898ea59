"""Small hand-checked cases for the ratings and clustering operators."""

import math

import pytest
from pyspark.sql import functions as F

from ratecluster.operators import kmeans, ratings, sampling, silhouette

REVIEWS = [
    ("P1", "U1", 5.0, 1), ("P2", "U1", 3.0, 2), ("P3", "U1", 1.0, 3), ("P1", "U2", 2.0, 4),
    ("P2", "U2", 4.0, 5), ("P4", "U3", 5.0, 6), ("P5", "U4", 5.0, 7), ("P5", "U4", 3.0, 8),
]
REVIEW_SCHEMA = "product_id STRING, user_id STRING, rating DOUBLE, ts BIGINT"
CL_SCHEMA = "point_id BIGINT, features ARRAY<DOUBLE>, cluster INT"
FOUR = [(0, [0.0, 0.0], 0), (1, [2.0, 0.0], 0), (2, [10.0, 0.0], 1), (3, [12.0, 0.0], 1)]


@pytest.fixture()
def reviews(spark):
    return spark.createDataFrame(REVIEWS, REVIEW_SCHEMA)


def clustering(spark, rows):
    return spark.createDataFrame(rows, CL_SCHEMA)


def test_count_and_user_stats(reviews):
    assert ratings.count_reviews(reviews).first().asDict() == {"n_rows": 8, "n_valid": 8}
    stats = {r["user_id"]: (r["rating_sum"], r["n_ratings"], r["avg_rating"])
             for r in ratings.user_rating_stats(reviews).collect()}
    assert stats == {"U1": (9.0, 3, 3.0), "U2": (6.0, 2, 3.0), "U3": (5.0, 1, 5.0), "U4": (8.0, 2, 4.0)}


@pytest.mark.parametrize("max_hot_users", [1, 3, 10_000])
def test_normalized_ratings_in_both_join_paths(reviews, max_hot_users):
    norm = ratings.normalize_ratings(reviews, max_hot_users=max_hot_users)
    got = sorted((r["ts"], r["norm_rating"]) for r in norm.collect())
    assert [n for _, n in got] == [2.0, 0.0, -2.0, -1.0, 1.0, 0.0, 1.0, -1.0]


def test_reviews_are_not_sorted_to_find_their_user(spark, reviews):
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, "-1")  # as if there were too many users to send to all tasks
    try:
        plan = ratings.normalize_ratings(ratings.valid_reviews(reviews))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(size, before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_product_scores_and_top(reviews):
    scores = ratings.max_normalized_rating(ratings.normalize_ratings(reviews))
    assert {r["product_id"]: r["max_norm_rating"] for r in scores.collect()} == {
        "P1": 2.0, "P2": 1.0, "P3": -2.0, "P4": 0.0, "P5": 1.0}
    top = ratings.top_products(scores, 2).collect()
    assert [(r["position"], r["product_id"]) for r in top] == [(1, "P1"), (2, "P2")]
    ties = {r["product_id"]: r["rank"] for r in ratings.top_products_with_ties(scores, 2).collect()}
    assert ties == {"P1": 1, "P2": 2, "P5": 2}


def test_invalid_reviews_are_left_out(spark):
    # Made-up rows with a missing user, a NULL rating and a NaN rating.
    rows = REVIEWS + [("P1", None, 5.0, 9), ("P1", "U1", None, 10), ("P1", "U1", float("nan"), 11)]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    assert ratings.count_reviews(df).first().asDict() == {"n_rows": 11, "n_valid": 8}
    assert ratings.normalize_ratings(ratings.valid_reviews(df)).count() == 8


def test_ids_compare_exactly(spark):
    rows = [("P1", "U1", 5.0, 1), ("P2", "u1", 1.0, 2), ("P3", " U1", 3.0, 3)]
    stats = ratings.user_rating_stats(spark.createDataFrame(rows, REVIEW_SCHEMA))
    assert stats.count() == 3


def test_exact_silhouette_four_points(spark):
    cl = clustering(spark, FOUR)
    with_self = silhouette.exact_silhouette(cl).first()
    assert with_self["silhouette"] == pytest.approx((60 / 61 + 40 / 41) / 2, abs=1e-12)
    assert with_self["n_points"] == 4
    without = silhouette.exact_silhouette(cl, include_self=False).first()["silhouette"]
    assert without == pytest.approx((59 / 61 + 39 / 41) / 2, abs=1e-12)


def test_sampled_scores_equal_exact_when_t_covers_clusters(spark):
    cl = clustering(spark, FOUR)
    exact = silhouette.exact_silhouette(cl).first()["silhouette"]
    assert silhouette.approx_silhouette(cl, 2).first()["silhouette"] == pytest.approx(exact)
    assert silhouette.sample_silhouette(cl, 5).first()["silhouette"] == pytest.approx(exact)
    assert silhouette.exact_silhouette_of_sample(cl, 5).first()["silhouette"] == pytest.approx(exact)


def test_exact_silhouette_of_three_points(spark):
    cl = clustering(spark, FOUR[:3])
    got = silhouette.exact_silhouette(cl).first()["silhouette"]
    assert got == pytest.approx((49 / 50 + 31 / 32 + 1) / 3, abs=1e-12)


def test_identical_points_score_zero(spark):
    cl = clustering(spark, [(0, [1.0, 1.0], 0), (1, [1.0, 1.0], 1)])
    assert silhouette.exact_silhouette(cl).first()["silhouette"] == 0.0
    rows = [(i, [0.1, 0.1], 0) for i in range(2)] + [(i, [0.1, 0.1], 1) for i in range(2, 5)]
    scores = silhouette.point_silhouettes(clustering(spark, rows), 10).collect()
    assert {r["silhouette"] for r in scores} == {0.0}


def test_one_cluster_gives_null(spark):
    cl = clustering(spark, [(0, [0.0, 0.0], 3), (1, [1.0, 0.0], 3)])
    assert silhouette.exact_silhouette(cl).first()["silhouette"] is None
    row = silhouette.approx_silhouette(cl, 5).first()
    assert row["silhouette"] is None and row["n_points"] == 2


def test_cluster_ids_need_not_be_contiguous(spark):
    relabelled = [(i, f, 2 * c) for i, f, c in FOUR]
    a = silhouette.exact_silhouette(clustering(spark, FOUR)).first()["silhouette"]
    b = silhouette.exact_silhouette(clustering(spark, relabelled)).first()["silhouette"]
    assert a == pytest.approx(b)


def test_empty_clustering(spark):
    cl = clustering(spark, [])
    row = silhouette.approx_silhouette(cl, 5).first()
    assert row["silhouette"] is None and row["n_points"] == 0


def test_mixed_dimensions_fail(spark):
    cl = clustering(spark, [(0, [0.0, 0.0], 0), (1, [1.0, 0.0, 2.0], 1)])
    with pytest.raises(ValueError):
        silhouette.approx_silhouette(cl, 5)


def test_unsampled_cluster_counts_as_zero_distance(spark):
    # With t = 1 the draw may leave a cluster empty; its m is then 0, so
    # outsiders score -1 and insiders +1, as the sampled estimator defines.
    cl = clustering(spark, FOUR)
    sums = silhouette.cluster_distance_sums(cl, 1, seed=7).collect()
    for r in sums:
        if r["n_sampled"] == 0:
            assert r["dist_sum"] == 0.0
    assert len(sums) == 8


def test_lloyd_two_updates(spark):
    points = spark.createDataFrame([(i, f) for i, f, _ in FOUR], "point_id BIGINT, features ARRAY<DOUBLE>")
    assert kmeans.lloyd(points, [[0.0, 0.0], [2.0, 0.0]], 2) == [[1.0, 0.0], [11.0, 0.0]]
    assert kmeans.lloyd(points, [[0.0, 0.0], [2.0, 0.0]], 0) == [[0.0, 0.0], [2.0, 0.0]]


def test_final_sizes_need_no_other_kind_of_python_worker(spark, monkeypatch):
    points = spark.createDataFrame([(1, [0.0]), (2, [1.0]), (3, [10.0])], "point_id BIGINT, features ARRAY<DOUBLE>")
    monkeypatch.setattr(kmeans, "assign_clusters", None)
    monkeypatch.setattr(type(spark.sparkContext), "parallelize", None)
    frame = kmeans.fit_from_centers(points, [[0.0], [9.0], [99.0]], 1).frame
    assert [tuple(row) for row in frame.orderBy("cluster").collect()] == [(0, [0.5], 2), (1, [10.0], 1), (2, [99.0], 0)]
    assert kmeans.centers_frame(points, []).count() == 0


def test_one_center_is_the_mean(spark):
    points = spark.createDataFrame([(i, f) for i, f, _ in FOUR], "point_id BIGINT, features ARRAY<DOUBLE>")
    start = kmeans.first_point_centers(points, 1)
    assert kmeans.lloyd(points, start, 1) == [[6.0, 0.0]]


def test_empty_center_keeps_its_place(spark):
    points = spark.createDataFrame([(i, f) for i, f, _ in FOUR], "point_id BIGINT, features ARRAY<DOUBLE>")
    fitted = kmeans.fit_from_centers(points, [[0.0, 0.0], [12.0, 0.0], [100.0, 100.0]], 3)
    assert fitted.centers[2] == [100.0, 100.0]
    sizes = {r["cluster"]: r["size"] for r in fitted.frame.collect()}
    assert sizes == {0: 2, 1: 2, 2: 0}


def test_assignment_ties_go_to_lower_index(spark):
    points = spark.createDataFrame([(0, [1.0, 0.0])], "point_id BIGINT, features ARRAY<DOUBLE>")
    row = kmeans.assign_clusters(points, [[0.0, 0.0], [2.0, 0.0]]).first()
    assert row["cluster"] == 0 and row["sq_distance"] == 1.0


def test_t_must_be_positive(spark):
    with pytest.raises(ValueError):
        sampling.sample_clusters(clustering(spark, FOUR), 0)


def test_uniform_draw_matches_the_documented_hash(spark):
    from ratecluster.functions.hashing import uniform_draw

    u = spark.range(1).select(uniform_draw(42, F.col("id"))).first()[0]
    assert u == pytest.approx(2836948935 / 2 ** 32, abs=0)
    assert 0 <= u < 1 and not math.isnan(u)
