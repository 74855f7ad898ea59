"""Jobs that fit and score several clusterings, against plain loops over the points."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecluster.functions.vectors import nearest, sq_distances
from ratecluster.operators import kmeans, labellings, merging, refinement, sampling, selection, silhouette
from ratecluster.operators.labellings import Labelling
from ratecluster.plans import kmeans_jobs
from ratecluster.sources import tables
from test_brute_force import brute

POINTS = "point_id BIGINT, features ARRAY<DOUBLE>"


def plain_fit(points, centers, iterations):
    """Lloyd's rounds and the final assignment, center by center."""
    centers = np.array(centers, float)
    for round_no in range(iterations + 1):
        labels = ((points[:, None] - centers) ** 2).sum(-1).argmin(1)
        if round_no < iterations:
            centers = np.array([points[labels == c].mean(0) if (labels == c).any() else center for c, center in enumerate(centers)])
    return labels, centers


def made_up_points(n=90, d=2, seed=4):
    chance = np.random.default_rng(seed)
    points = chance.integers(0, 4, (n, 1)) * 10 + chance.normal(size=(n, d)).round(3)
    points[: n // 10] = points[0]
    return points


def frame(spark, points, *labels):
    rows = [(i, [float(x) for x in p], *(int(label[i]) for label in labels)) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, POINTS + ", cluster INT" * len(labels)).repartition(3)


def test_start_sensitivity(spark):
    points, m, sets = made_up_points(), 40, 4
    runs = {}
    for r in range(1, sets + 1):
        order = sorted(range(len(points)), key=lambda i: hashlib.md5(f"{r}:{i}".encode()).hexdigest())
        for k in (2, 3, 4):
            labels, centers = plain_fit(points, points[order[:k]], 2)
            score = brute(points, labels, range(len(points)), m // k, 42)["approx"]
            runs[k, r] = score, ((points - centers[labels]) ** 2).sum()
    best = [max((2, 3, 4), key=lambda k: (runs[k, r][0], -k)) for r in range(1, sets + 1)]
    for row in selection.start_sensitivity(frame(spark, points), 2, 3, 2, m, sets=sets).collect():
        scores, costs = zip(*(runs[row.k, r] for r in range(1, sets + 1)))
        expected = [min(scores), np.mean(scores), max(scores), min(costs), np.mean(costs), max(costs), best.count(row.k)]
        assert list(row[1:]) == pytest.approx(expected, rel=1e-9)
    with pytest.raises(ValueError, match="as many points"):
        selection.start_sensitivity(frame(spark, points[:2]), 2, 3, 2, m)


def test_distances_to_a_center_lie_together():
    rows, centers = np.random.default_rng(1).normal(size=(50, 2)), np.array([[0.0, 0.0], [1.0, 1.0], [0.0, 0.0]])
    found = sq_distances(rows, centers)
    assert found.T.flags.c_contiguous and np.array_equal(found, ((rows[:, None] - centers) ** 2).sum(axis=2))
    assert np.array_equal(nearest(rows, centers)[0], found.argmin(axis=1))


def test_randomized_fit_spreads_the_points(spark, sf0001, monkeypatch):
    seen = []
    monkeypatch.setattr(kmeans_jobs.kmeans, "fit_kmeans_parallel", lambda points, *_: seen.append(points.rdd.getNumPartitions()) or [[0.0, 0.0]])
    assert kmeans_jobs.fit_kmeans(spark, sf0001).count() == 1
    assert seen == [int(spark.conf.get("spark.sql.shuffle.partitions"))]


def test_number_of_passes_does_not_grow_with_the_sweep(spark, monkeypatch):
    from ratecluster.functions import partials

    passes = []
    for module in (kmeans, labellings):
        monkeypatch.setattr(module, "combined", lambda *args: passes.append(1) or partials.combined(*args))
    points = frame(spark, made_up_points())
    counts = []
    for h in (1, 5):
        passes.clear()
        selection.silhouette_sweep(points, 2, h, 3, 60, init="first").collect()
        counts.append(len(passes))
    assert counts == [6, 6]


def test_refined_clustering(spark):
    points = made_up_points()
    ids = np.array([7, -2, 30])
    given = np.random.default_rng(1).integers(0, 3, len(points))
    start = [points[given == c].mean(0) for c in np.argsort(ids)]
    labels, _ = plain_fit(points, start, 3)
    after = np.sort(ids)[labels]
    found = refinement.refine_clustering(frame(spark, points, ids[given]), 3)
    assert {row.point_id: row.cluster for row in found.clustering.collect()} == dict(enumerate(after))
    scores = {}
    for when, now in (("before", ids[given]), ("after", after)):
        cl = frame(spark, points, now)
        each = silhouette.scored(cl, [silhouette.exact_stats(cl)], keep=["cluster"]).groupBy("cluster").agg(F.avg("s_0").alias("s"))
        scores[when] = {row.cluster: row.s for row in each.collect()}
    for row in found.report.collect():
        before = ids[given] == row.cluster
        assert tuple(row[1:4]) == (before.sum(), (after == row.cluster).sum(), (before & (after == row.cluster)).sum())
        for when in scores:
            assert row[f"silhouette_{when}"] == pytest.approx(scores[when].get(row.cluster), rel=1e-9)
    one = refinement.refine_clustering(frame(spark, points, np.zeros(len(points))), 1).report.collect()
    assert [tuple(row) for row in one] == [(0, len(points), len(points), len(points), None, None)]
    assert refinement.refine_clustering(spark.createDataFrame([], POINTS + ", cluster INT"), 1).report.count() == 0


def test_merged_clusters(spark):
    rng = np.random.default_rng(5)
    spots = np.array([[0, 0], [0.5, 0], [9, 9], [9, 9.5], [-8, 4]])
    given = rng.integers(0, 5, 80)
    points, ids = spots[given] + rng.normal(0, 0.3, (80, 2)), np.array([40, 3, -2, 11, 8])[given]
    found = merging.merge_clusters(frame(spark, points, ids))

    def cost(now):
        return sum(((points[now == c] - points[now == c].mean(0)) ** 2).sum() for c in set(now))

    now, stages, rows = ids, [], sorted(found.report.collect(), key=lambda row: -row.k)
    assert [row.k for row in rows] == [5, 4, 3, 2, 1]
    for row in rows:
        if row.merged is None:
            assert row.kept is None and row.k == 5
        else:
            choices = {(a, b): cost(np.where(now == b, a, now)) for a in set(now) for b in set(now) if a < b}
            assert (row.kept, row.merged) == min(choices, key=lambda pair: (choices[pair], pair))
            now = np.where(now == row.merged, row.kept, now)
        assert row.cost == pytest.approx(cost(now))
        wanted = silhouette.exact_silhouette(frame(spark, points, now)).first().silhouette
        assert row.silhouette == (None if wanted is None else pytest.approx(wanted))
        stages.append((wanted or -2, now))
    best = max(range(5), key=lambda stage: stages[stage][0])
    assert [row.best for row in rows] == [stage == best for stage in range(5)] and best == 2
    assert {row.point_id: row.cluster for row in found.clustering.collect()} == dict(enumerate(stages[best][1]))


def test_merging_ties_single_clusters_and_no_points(spark):
    equal = np.zeros((6, 2))
    rows = merging.merge_clusters(frame(spark, equal, np.array([5, 5, 1, 1, 3, 3]))).report.collect()
    assert [tuple(row) for row in rows] == [(3, None, None, 0.0, 0.0, False), (2, 1, 3, 0.0, 0.0, True), (1, 1, 5, 0.0, None, False)]
    one = merging.merge_clusters(frame(spark, equal, np.full(6, 4)))
    assert [tuple(row) for row in one.report.collect()] == [(1, None, None, 0.0, None, False)]
    assert {row.cluster for row in one.clustering.collect()} == {4}
    assert merging.merge_clusters(spark.createDataFrame([], POINTS + ", cluster INT")).report.count() == 0


def test_many_coordinates(spark):
    points = made_up_points(60, 24)
    points[1] = points[0]  # Two equal starting centers: the first takes all their points.
    sweep = selection.silhouette_sweep(frame(spark, points), 3, 2, 2, 40, init="first").collect()
    for row in sweep:
        labels, centers = plain_fit(points, points[: row.k], 2)
        assert row.n_clusters == len(set(labels)) and row.cost == pytest.approx(((points - centers[labels]) ** 2).sum())
        assert row.silhouette == pytest.approx(brute(points, labels, range(60), row.t, 42)["approx"], rel=1e-9)
    order = np.random.default_rng(3).permutation(24)
    shuffled = selection.silhouette_sweep(frame(spark, points[:, order]), 3, 2, 2, 40, init="first").collect()
    assert [row.n_clusters for row in shuffled] == [row.n_clusters for row in sweep]
    assert [row.silhouette for row in shuffled] == pytest.approx([row.silhouette for row in sweep])


def test_ties_between_centers_of_many_coordinates():
    # Far from the origin, products of matrices alone would decide these ties by chance.
    chance = np.random.default_rng(6)
    rows, step = 1e6 + chance.integers(0, 9, (500, 20)).astype(float), np.eye(20)[0] * 64
    for row in rows:
        index, distance = nearest(row[None], np.array([row + 100, row + step, row - step, row + step]))
        assert (index[0], distance[0]) == (1, 4096.0)


@pytest.mark.parametrize("value", [None, float("nan"), float("inf")])
def test_bad_coordinates_are_an_error(spark, value):
    cl = spark.createDataFrame([(1, [0.0, 1.0], 0), (2, [value, 1.0], 1)], POINTS + ", cluster INT")
    for score in (silhouette.approx_silhouette, silhouette.sample_silhouette, silhouette.point_silhouettes, silhouette.cluster_distance_sums):
        with pytest.raises(ValueError, match=sampling.NOT_FINITE):
            score(cl, 5)
    with pytest.raises(ValueError, match=sampling.NOT_FINITE):
        silhouette.exact_silhouette(cl)
    with pytest.raises(Exception, match="finite coordinates"):
        kmeans.lloyd(cl, [[0.0, 0.0]], 1)
    with pytest.raises(Exception, match="finite coordinates"):
        labellings.score(cl, {0: Labelling([[0.0, 0.0]])})
