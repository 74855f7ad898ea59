"""Lloyd's k-means and nearest-center assignment.

Centers are few (k rows of d numbers), so each Lloyd round works like MLlib's:
the current centers go to the tasks as data, one pass over the (persisted) points
assigns them and sums up each cluster within its task, and the k new means come
back to the driver for the next round. The plan never grows with the number of
rounds, centers or coordinates, and the points are never shuffled.

Randomized k-means-parallel starts come from ``pyspark.ml.clustering.KMeans``;
fixed starts (stored seeds, or the points with the lowest ids) use the plain
Lloyd loop here so that every round is exactly the documented update.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecluster import storage
from ratecluster.functions.partials import combined
from ratecluster.functions.vectors import coordinates, finite_coordinates, is_finite_point, nearest, nearest_center

Centers = list[list[float]]


def valid_points(points: DataFrame, dim: int = 2) -> DataFrame:
    """Points whose features are present, of length ``dim`` and all finite."""
    return points.where(is_finite_point(F.col("features"), dim))


def assign_clusters(points: DataFrame, centers: Sequence[Sequence[float]]) -> DataFrame:
    """Every point with its nearest center (ties to the lower index) and the
    squared distance to it; all input columns are kept."""
    if not centers:
        raise ValueError("at least one center is needed")
    nearest = nearest_center("features", centers)
    return points.withColumn("_nearest", nearest).select(
        *[F.col(c) for c in points.columns],
        F.col("_nearest.cluster").alias("cluster"),
        F.col("_nearest.sq_distance").alias("sq_distance"),
    )


def lloyd(points: DataFrame, centers: Sequence[Sequence[float]], iterations: int) -> Centers:
    """``iterations`` Lloyd updates from the given centers; a center without
    points keeps its place. ``points`` should be persisted by the caller."""
    return lloyd_many(points, {0: centers}, iterations)[0]


@dataclass
class FittedCenters:
    centers: Centers
    frame: DataFrame  # cluster, center, size


def centers_frame(points: DataFrame, centers: Centers) -> DataFrame:
    """cluster, center and the size of the final assignment (0 for an empty center).

    The points are assigned as in Lloyd's rounds, and the rows come from Arrow. Another
    kind of Python function would get workers of its own, and Spark keeps the idle ones."""
    table = np.array(centers, float)

    def count(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [np.bincount(nearest(coordinates(batch["features"], table.shape[1]), table)[0], minlength=len(table))]

    sizes = combined(points.select("features"), count, [(len(table),)])[0] if len(table) else table
    columns = pa.array(range(len(table)), pa.int32()), pa.array(table.tolist(), pa.list_(pa.float64())), pa.array(sizes.astype(np.int64))
    listed = pa.table(columns, names=["cluster", "center", "size"])
    return points.sparkSession.createDataFrame(listed, "cluster INT, center ARRAY<DOUBLE>, size BIGINT")


def persist_for_iterations(points: DataFrame, partitions: int | None = None) -> DataFrame:
    """Persist points that every Lloyd round reads, spread over ``partitions``."""
    return storage.persist_spread(points, partitions)


def fit_from_centers(points: DataFrame, centers: Sequence[Sequence[float]], iterations: int) -> FittedCenters:
    """Lloyd's k-means from fixed starting centers, then one final assignment."""
    persisted = persist_for_iterations(points)
    try:
        final = lloyd(persisted, centers, iterations)
        frame = centers_frame(persisted, final)
    finally:
        persisted.unpersist()
    return FittedCenters(final, frame)


def seed_centers(seeds: DataFrame, k: int) -> Centers:
    """The stored starting centers for k, in cluster order (k rows)."""
    if not 2 <= k <= 12:
        raise ValueError("k must lie in 2-12 for stored seeds")
    rows = seeds.where(F.col("k") == k).select("cluster", "center").dropDuplicates(["cluster"]).collect()
    ordered = sorted(rows, key=lambda r: r["cluster"])
    if [r["cluster"] for r in ordered] != list(range(k)):
        raise ValueError(f"stored seeds for k={k} do not cover clusters 0-{k - 1}")
    return [list(map(float, r["center"])) for r in ordered]


def first_point_centers(points: DataFrame, k: int, id_col: str = "point_id") -> Centers:
    """Features of the k points with the lowest ids, ascending (fewer if fewer points)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = points.orderBy(id_col).limit(k).select("features").collect()
    return [list(map(float, r["features"])) for r in rows]


def fit_kmeans_parallel(points: DataFrame, k: int, max_iter: int = 10, seed: int = 42) -> Centers:
    """MLlib k-means with randomized k-means-parallel starts, at most max_iter
    Lloyd rounds. k = 1 returns the mean of all points; no points, no centers."""
    if k < 1:
        raise ValueError("k must be at least 1")
    first = points.select("features").first()
    if first is None:
        return []
    dim = len(first["features"])
    if k == 1:
        return lloyd(points, [[0.0] * dim], 1)
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vectors = points.select(array_to_vector("features").alias("features"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, initMode="k-means||",
                   featuresCol="features").fit(vectors)
    return [list(map(float, c)) for c in model.clusterCenters()]


def cluster_costs(points: DataFrame, centers: Centers) -> DataFrame:
    """Per center index 0..k-1: size (possibly 0), share of points and cost."""
    spark = points.sparkSession
    listed = spark.range(len(centers)).select(F.col("id").cast("int").alias("cluster"))
    per = assign_clusters(points, centers).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("sq_distance").alias("cost")
    )
    total = points.agg(F.count(F.lit(1))).scalar()
    return listed.join(F.broadcast(per), "cluster", "left").select(
        "cluster",
        F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"),
        F.try_divide(F.coalesce(F.col("size"), F.lit(0)), total).alias("share"),
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
    )


def fit_kmeans(points: DataFrame, k: int, max_iter: int = 10, seed: int = 42,
               initial_centers: Sequence[Sequence[float]] | None = None) -> FittedCenters:
    """k-means centers and final sizes. Without ``initial_centers`` the starts
    are MLlib's randomized k-means-parallel and max_iter bounds the rounds;
    with them, exactly max_iter Lloyd rounds run from those centers."""
    if initial_centers is not None:
        return fit_from_centers(points, initial_centers, max_iter)
    centers = fit_kmeans_parallel(points, k, max_iter, seed)
    return FittedCenters(centers, centers_frame(points, centers))


def lloyd_many(points: DataFrame, starts: Mapping[Hashable, Sequence[Sequence[float]]], iterations: int) -> dict[Hashable, Centers]:
    """Lloyd's rounds from several sets of centers at once: each round is one pass over
    the points, which assigns every point under every set and sums up the clusters.
    So many sets cost as many passes as one. A center without points keeps its place."""
    if iterations < 0:
        raise ValueError("iter must be at least 0")
    current = {key: np.array(centers, float) for key, centers in starts.items()}
    dim = max((centers.shape[1] for centers in current.values() if len(centers)), default=0)

    for _ in range(iterations if dim else 0):
        tables = [centers for centers in current.values() if len(centers)]

        def measure(batch: pa.RecordBatch, tables: list[np.ndarray] = tables) -> list[np.ndarray]:
            rows, found = finite_coordinates(batch["features"], dim), []
            columns = np.ascontiguousarray(rows.T)
            for table in tables:
                index = nearest(rows, table)[0].astype(np.intp)
                found.append(np.column_stack([np.bincount(index, minlength=len(table)), *(np.bincount(index, values, len(table)) for values in columns)]))
            return found

        sums = iter(combined(points.select("features"), measure, [(len(table), dim + 1) for table in tables]))
        for key, centers in current.items():
            if len(centers):
                total = next(sums)
                n = total[:, :1]
                current[key] = np.where(n > 0, total[:, 1:] / np.maximum(n, 1), centers)
    return {key: centers.tolist() for key, centers in current.items()}
