"""k-means sweeps: per-k results agree with the single-k jobs, stored rows are reused."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ratecluster import storage
from ratecluster.operators import kmeans, selection, silhouette
from ratecluster.plans import kmeans_jobs
from ratecluster.sources import tables


def test_sweep_rows_match_single_k_jobs(spark, sf0001):
    store = tempfile.mkdtemp(prefix="sweep-") + "/store"
    sweep = kmeans_jobs.cluster_count_sweep(spark, sf0001, kstart=3, h=2, iterations=3, m=60,
                                            store=store).orderBy("k").collect()
    assert [r["k"] for r in sweep] == [3, 4] and [r["t"] for r in sweep] == [20, 15]
    for row in sweep:
        points = kmeans.valid_points(tables.pickup_points(spark, sf0001))
        start = kmeans.seed_centers(tables.center_seeds(spark, sf0001), row["k"])
        fitted = kmeans.fit_from_centers(points, start, 3)
        cl = kmeans.assign_clusters(points, fitted.centers)
        score = silhouette.approx_silhouette(cl.select("point_id", "features", "cluster"), row["t"]).first()
        assert row["silhouette"] == pytest.approx(score["silhouette"], abs=1e-12)
        assert row["cost"] == pytest.approx(cl.agg(F.sum("sq_distance")).first()[0], rel=1e-12)
    assert sum(r["best"] for r in sweep) == 1


def test_rerun_reads_stored_rows(spark, sf0001):
    store = tempfile.mkdtemp(prefix="sweep-") + "/store"
    first = kmeans_jobs.silhouette_sweep(spark, sf0001, kstart=2, h=2, iterations=2, m=50, store=store)
    first_rows = sorted(first.collect())
    assert storage.committed(spark, f"{store}/k=2") and storage.committed(spark, f"{store}/k=3")
    # A stored row is read back, not recomputed: store a marker value for k=2
    # in a separate store and copy k=3 from the first one.
    other = tempfile.mkdtemp(prefix="sweep-") + "/store"
    storage.write_committed(spark, f"{other}/k=2", spark.createDataFrame(
        [(2, 25, -5.0, 1)], "k INT, t INT, silhouette DOUBLE, n_points BIGINT"))
    storage.write_committed(spark, f"{other}/k=3", spark.read.parquet(storage.committed(spark, f"{store}/k=3")))
    store = other
    again = {r["k"]: r["silhouette"] for r in
             kmeans_jobs.silhouette_sweep(spark, sf0001, kstart=2, h=2, iterations=2, m=50, store=store).collect()}
    assert again[2] == -5.0
    assert again[3] == [r for r in first_rows if r["k"] == 3][0]["silhouette"]


def test_t_below_one_is_an_error(spark, sf0001):
    with pytest.raises(ValueError):
        kmeans_jobs.silhouette_sweep(spark, sf0001, kstart=4, h=2, m=3)


def test_best_mark_rules(spark):
    rows = spark.createDataFrame([(2, 0.5), (3, 0.7), (4, 0.7), (5, None)], "k INT, silhouette DOUBLE")
    best = {r["k"]: r["best"] for r in selection.mark_best(rows).collect()}
    assert best == {2: False, 3: True, 4: False, 5: False}
    nulls = spark.createDataFrame([(2, None), (3, None)], "k INT, silhouette DOUBLE")
    assert not any(r["best"] for r in selection.mark_best(nulls).collect())


def test_cost_drops_with_k(spark, sf0001):
    rows = kmeans_jobs.cost_sweep(spark, sf0001, kstart=2, h=3, iterations=3,
                                  store=tempfile.mkdtemp(prefix="cost-")).orderBy("k").collect()
    assert rows[0]["drop"] is None
    for prev, cur in zip(rows, rows[1:]):
        assert cur["drop"] == pytest.approx(1 - cur["cost"] / prev["cost"])
