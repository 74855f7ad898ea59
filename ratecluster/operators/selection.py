"""Choosing the number of clusters: a silhouette sweep over k and the pick.

For each k in [kstart, kstart + h - 1] the points are clustered, labelled with
their nearest center, and the clustering is scored by the sampled silhouette
with t = M // k. All clusterings share their passes over the points, so a longer
range costs no further pass.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Hashable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecluster.operators import kmeans, labellings
from ratecluster.operators.labellings import Labelling, Scores

Starts = Callable[[DataFrame, int], list[list[float]]]


def sample_size(m: int, k: int) -> int:
    """t = M // k, the expected sample size per cluster."""
    if m // k < 1:
        raise ValueError(f"t = M // k is below 1 for k = {k}")
    return m // k


def fit_and_score(points: DataFrame, starts: Mapping[Hashable, Sequence[Sequence[float]]], iterations: int,
                  t: Mapping[Hashable, int | None], seed: int = 42, id_col: str = "point_id") -> dict[Hashable, Scores]:
    """Lloyd's rounds from every set of centers, then the scores of every clustering:
    sampled with its ``t``, exact where that is None. ``points`` should be persisted."""
    centers = kmeans.lloyd_many(points, starts, iterations)
    return labellings.score(points, {key: Labelling(centers[key], t[key]) for key in starts}, seed, id_col)


def silhouette_sweep(points: DataFrame, kstart: int, h: int, max_iter: int, m: int, seed: int = 42,
                     init: str | Starts = "parallel", timings: bool = False, partitions: int | None = None,
                     id_col: str = "point_id") -> DataFrame:
    """One row per k: k, t, silhouette, cost, n_clusters and n_points.

    ``init`` is "parallel" (MLlib k-means-parallel, max_iter a bound), "first" (the k
    lowest ids, exactly max_iter Lloyd rounds) or a function (points, k) -> starting
    centers. The points are held in ``partitions``. With ``timings`` every k runs by
    itself, and read_ms (once for all k), clustering_ms and silhouette_ms tell how long
    the finished steps took."""
    if h < 1 or kstart < 1:
        raise ValueError("kstart and h must be at least 1")
    t = {k: sample_size(m, k) for k in range(kstart, kstart + h)}
    began = time.perf_counter()
    persisted = kmeans.persist_for_iterations(points, partitions)
    try:
        if timings:
            persisted.count()
            read_ms = int((time.perf_counter() - began) * 1000)
            rows = [(*_timed_step(persisted, k, t[k], max_iter, seed, init, id_col), read_ms) for k in t]
        else:
            starts = {k: _starts(persisted, k, max_iter, seed, init, id_col) for k in t}
            scores = fit_and_score(persisted, starts, 0 if init == "parallel" else max_iter, t, seed, id_col)
            rows = [_row(k, t[k], scores[k]) for k in t]
    finally:
        persisted.unpersist()
    schema = "k INT, t INT, silhouette DOUBLE, cost DOUBLE, n_clusters INT, n_points BIGINT"
    return points.sparkSession.createDataFrame(rows, schema + (", clustering_ms BIGINT, silhouette_ms BIGINT, read_ms BIGINT" if timings else ""))


def _row(k: int, t: int, found: Scores) -> tuple:
    return k, t, found.silhouette, found.cost, found.n_clusters, int(found.sizes.sum())


def _starts(points: DataFrame, k: int, max_iter: int, seed: int, init: str | Starts, id_col: str) -> list[list[float]]:
    if init == "parallel":
        return kmeans.fit_kmeans_parallel(points, k, max_iter, seed)
    return kmeans.first_point_centers(points, k, id_col) if init == "first" else init(points, k)


def _timed_step(points: DataFrame, k: int, t: int, max_iter: int, seed: int, init: str | Starts, id_col: str) -> tuple:
    """A row of the sweep with the milliseconds of both steps. The clustering is held in
    memory at the end of the first, so the second does no work of the first."""
    began = time.perf_counter()
    centers = _starts(points, k, max_iter, seed, init, id_col)
    if init != "parallel":
        centers = kmeans.lloyd(points, centers, max_iter)
    clustering = kmeans.assign_clusters(points, centers).select(id_col, "features", "cluster").persist() if centers else points
    try:
        clustering.count()
        clustered = time.perf_counter()
        found = labellings.score(clustering, {k: Labelling(centers, t, range(len(centers)))}, seed, id_col)[k]
        scored = time.perf_counter()
    finally:
        if centers:
            clustering.unpersist()
    return *_row(k, t, found), int((clustered - began) * 1000), int((scored - clustered) * 1000)


def select_k(sweep: DataFrame) -> DataFrame:
    """The sweep row with the highest silhouette; ties and all-NULL go to the smaller k."""
    return sweep.orderBy(F.col("silhouette").desc_nulls_last(), F.col("k").asc()).limit(1).select(
        "k", "t", "silhouette")


def mark_best(rows: DataFrame) -> DataFrame:
    """Adds best: true on the row with the highest non-NULL silhouette, ties to the smaller k."""
    order = Window.orderBy(F.col("silhouette").desc_nulls_last(), F.col("k").asc())
    ranked = rows.withColumn("_rank", F.row_number().over(order))
    return ranked.select(
        *rows.columns,
        ((F.col("_rank") == 1) & F.col("silhouette").isNotNull()).alias("best"),
    ).orderBy("k")


def random_starts(points: DataFrame, sets: int, k: int, id_col: str = "point_id") -> dict[int, list[list[float]]]:
    """Per set r from 1 to ``sets``, the features of the k points whose ids come first by
    the MD5 of ``<r>:<id>``. Its first centers are a set for a smaller k."""

    def first(r: int) -> DataFrame:
        # Each task keeps its first k points, so nothing is sorted as a whole.
        hashed = points.select(F.lit(r).alias("r"), F.col(id_col).alias("id"), "features", F.md5(F.concat_ws(":", F.lit(r), id_col)).alias("digest"))
        return hashed.orderBy("digest", "id").limit(k)

    found: dict[int, list[list[float]]] = {r: [] for r in range(1, sets + 1)}
    for row in sorted(reduce(DataFrame.unionByName, map(first, found)).collect(), key=lambda row: (row["r"], row["digest"], row["id"])):
        found[row["r"]].append(row["features"])
    return found


def start_sensitivity(points: DataFrame, kstart: int, h: int, iterations: int, m: int, seed: int = 42, sets: int = 10) -> DataFrame:
    """Per k, the range of silhouette and cost over ``sets`` sets of random starting
    centers, and in how many of them this k has the highest silhouette.

    All k and sets are fitted and scored together."""
    if h < 1 or kstart < 1 or sets < 1:
        raise ValueError("kstart, h and the number of start sets must be at least 1")
    ks = range(kstart, kstart + h)
    t = {k: sample_size(m, k) for k in ks}
    persisted = kmeans.persist_for_iterations(points)
    try:
        starts = random_starts(persisted, sets, ks[-1])
        if len(starts[1]) < ks[-1]:
            raise ValueError(f"{ks[-1]} clusters need as many points, {len(starts[1])} are there")
        runs = {(k, r): starts[r][:k] for k in ks for r in starts}
        scores = fit_and_score(persisted, runs, iterations, {(k, r): t[k] for k, r in runs}, seed)
    finally:
        persisted.unpersist()
    rows = [(k, r, found.silhouette, found.cost) for (k, r), found in scores.items()]
    runs = points.sparkSession.createDataFrame(rows, "k INT, r INT, silhouette DOUBLE, cost DOUBLE")
    place = F.row_number().over(Window.partitionBy("r").orderBy(F.col("silhouette").desc_nulls_last(), "k"))
    return runs.withColumn("best", (place == 1) & F.col("silhouette").isNotNull()).groupBy("k").agg(
        F.min("silhouette").alias("min_silhouette"), F.avg("silhouette").alias("mean_silhouette"), F.max("silhouette").alias("max_silhouette"),
        F.min("cost").alias("min_cost"), F.avg("cost").alias("mean_cost"), F.max("cost").alias("max_cost"),
        F.count_if("best").cast("int").alias("n_best"),
    )
