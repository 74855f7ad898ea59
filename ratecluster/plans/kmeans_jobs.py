"""k-means jobs over a folder of tables (``pickup_points``, ``center_seeds``).

Sweeps over k keep one stored row per finished k under the job's folder in
the shared checkpoint location; a rerun with the same inputs reads the stored
rows and computes only the missing k.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ratecluster import storage
from ratecluster.functions.vectors import is_finite_point
from ratecluster.operators import kmeans, labellings, selection
from ratecluster.operators.labellings import Scores
from ratecluster.plans.lines import write_clustering_lines
from ratecluster.sources import lines as line_sources
from ratecluster.sources import tables

DEFAULT_K = 5
DEFAULT_ITER = 10
DEFAULT_KSTART = 2
DEFAULT_H = 5
DEFAULT_M = 1000
DEFAULT_SEED = 42


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return kmeans.valid_points(tables.pickup_points(spark, folder))


def _seeds(spark: SparkSession, folder: str) -> DataFrame:
    return tables.center_seeds(spark, folder)


def fit_kmeans(spark: SparkSession, folder: str, k: int = DEFAULT_K, max_iter: int = DEFAULT_ITER,
               seed: int = DEFAULT_SEED) -> DataFrame:
    """k centers from randomized k-means-parallel starts and at most max_iter rounds."""
    points = _with_points(spark, folder)
    try:
        centers = kmeans.fit_kmeans_parallel(points, k, max_iter, seed)
        return kmeans.centers_frame(points, centers)
    finally:
        points.unpersist()


def fit_kmeans_from_seeds(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                          iterations: int = DEFAULT_ITER) -> DataFrame:
    """Lloyd's k-means from the stored seeds for k, exactly ``iterations`` rounds."""
    points = _valid(spark, folder)
    start = kmeans.seed_centers(_seeds(spark, folder), k)
    return kmeans.fit_from_centers(points, start, iterations).frame


def fit_kmeans_from_first_points(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                                 iterations: int = DEFAULT_ITER) -> DataFrame:
    """Lloyd's k-means started from the k valid points with the lowest ids."""
    points = _valid(spark, folder)
    start = kmeans.first_point_centers(points, k)
    if not start:
        return points.select(
            F.lit(0).alias("cluster"), F.col("features").alias("center"), F.lit(0).cast("bigint").alias("size")
        ).limit(0)
    return kmeans.fit_from_centers(points, start, iterations).frame


def assign_clusters(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Every valid point labelled with its nearest stored seed center for k."""
    points = _valid(spark, folder)
    centers = kmeans.seed_centers(_seeds(spark, folder), k)
    return kmeans.assign_clusters(points, centers).select(
        "point_id", "features", "cluster", "sq_distance"
    )


def assigned_cluster_sizes(spark: SparkSession, folder: str, k: int = DEFAULT_K,
                           iterations: int = DEFAULT_ITER) -> DataFrame:
    """Size, share and cost of every cluster after k-means from the stored seeds."""
    points = _valid(spark, folder)
    start = kmeans.seed_centers(_seeds(spark, folder), k)
    fitted = kmeans.fit_from_centers(points, start, iterations)
    return kmeans.cluster_costs(points, fitted.centers)


# ----------------------------------------------------------------- sweeps

def _ks(kstart: int, h: int) -> list[int]:
    if h < 1:
        raise ValueError("h must be at least 1")
    ks = list(range(kstart, kstart + h))
    if ks[0] < 2 or ks[-1] > 12:
        raise ValueError("every k must lie in 2-12 for stored seeds")
    return ks


def stored_sweep(spark: SparkSession, store: str, ks: list[int], schema: str,
                 compute: Callable[[int], dict],
                 prepare: Callable[[list[int]], None] | None = None) -> DataFrame:
    """One stored row per k: computes and writes the k not stored yet, then reads
    all requested rows back. A k counts as stored once its row is committed.
    ``prepare`` receives the missing k first, so work shared by them (the
    Lloyd rounds) runs once."""
    missing = [k for k in ks if not storage.committed(spark, f"{store}/k={k}")]
    if prepare is not None and missing:
        prepare(missing)
    for k in missing:
        row = compute(k)
        storage.write_committed(spark, f"{store}/k={k}",
                                spark.createDataFrame([Row(**row)], schema).coalesce(1))
    return spark.read.schema(schema).parquet(*[storage.committed(spark, f"{store}/k={k}") for k in ks])


def _sweep_store(spark: SparkSession, job: str, folder: str, *params) -> str:
    """The folder of a sweep's finished k, which other input files or parameters change."""
    inputs = [tables.table_path(folder, name) for name in ("pickup_points", "center_seeds")]
    return storage.job_folder(spark, job, [(path, storage.table_signature(spark, path)) for path in inputs], *params)


class SweepFits:
    """Scores of the clusterings for several k from the stored seeds. All k share their
    passes over the points, for Lloyd's rounds as well as for the scores."""

    def __init__(self, points: DataFrame, seeds: DataFrame, iterations: int, t: Callable[[int], int | None], seed: int = DEFAULT_SEED):
        self.points, self.seeds, self.iterations, self.t, self.seed = points, seeds, iterations, t, seed
        self.scores: dict[int, Scores] = {}

    def fit(self, ks: list[int]) -> None:
        starts = {k: kmeans.seed_centers(self.seeds, k) for k in ks}
        self.scores = selection.fit_and_score(self.points, starts, self.iterations, {k: self.t(k) for k in ks}, self.seed)


def _with_points(spark: SparkSession, folder: str) -> DataFrame:
    """Valid points, read and validated once for the whole sweep."""
    return kmeans.persist_for_iterations(_valid(spark, folder))


def silhouette_sweep(spark: SparkSession, folder: str, kstart: int = DEFAULT_KSTART,
                     h: int = DEFAULT_H, iterations: int = DEFAULT_ITER, m: int = DEFAULT_M,
                     seed: int = DEFAULT_SEED, store: str | None = None) -> DataFrame:
    """Per k: Lloyd from the stored seeds, then the sampled silhouette with t = M // k."""
    ks = _ks(kstart, h)
    t = {k: selection.sample_size(m, k) for k in ks}
    store = store or _sweep_store(spark, "silhouette_sweep", folder, iterations, m, seed)
    points = _with_points(spark, folder)
    seeds = _seeds(spark, folder)

    fits = SweepFits(points, seeds, iterations, t.get, seed)

    def compute(k: int) -> dict:
        found = fits.scores[k]
        return {"k": k, "t": t[k], "silhouette": found.silhouette, "n_points": int(found.sizes.sum())}

    try:
        return stored_sweep(spark, store, ks, "k INT, t INT, silhouette DOUBLE, n_points BIGINT",
                            compute, fits.fit)
    finally:
        points.unpersist()


def select_k(spark: SparkSession, folder: str, kstart: int = DEFAULT_KSTART, h: int = DEFAULT_H,
             iterations: int = DEFAULT_ITER, m: int = DEFAULT_M, seed: int = DEFAULT_SEED) -> DataFrame:
    """The sweep row with the highest silhouette; ties and all-NULL go to the smaller k."""
    sweep = silhouette_sweep(spark, folder, kstart, h, iterations, m, seed)
    return sweep.orderBy(F.col("silhouette").desc_nulls_last(), F.col("k").asc()).limit(1).select(
        "k", "t", "silhouette"
    )


def exact_silhouette_sweep(spark: SparkSession, folder: str, kstart: int = DEFAULT_KSTART,
                           h: int = DEFAULT_H, iterations: int = DEFAULT_ITER,
                           store: str | None = None) -> DataFrame:
    """Per k: Lloyd from the stored seeds, then the exact silhouette."""
    ks = _ks(kstart, h)
    store = store or _sweep_store(spark, "exact_silhouette_sweep", folder, iterations)
    points = _with_points(spark, folder)
    seeds = _seeds(spark, folder)

    fits = SweepFits(points, seeds, iterations, lambda k: None)

    def compute(k: int) -> dict:
        found = fits.scores[k]
        return {"k": k, "silhouette": found.silhouette, "n_points": int(found.sizes.sum()), "n_clusters": found.n_clusters}

    try:
        return stored_sweep(spark, store, ks,
                            "k INT, silhouette DOUBLE, n_points BIGINT, n_clusters INT", compute,
                            fits.fit)
    finally:
        points.unpersist()


def cost_sweep(spark: SparkSession, folder: str, kstart: int = DEFAULT_KSTART, h: int = DEFAULT_H,
               iterations: int = DEFAULT_ITER, store: str | None = None) -> DataFrame:
    """Per k: the k-means cost from the stored seeds and its drop from the previous k."""
    ks = _ks(kstart, h)
    store = store or _sweep_store(spark, "cost_sweep", folder, iterations)
    points = _with_points(spark, folder)
    seeds = _seeds(spark, folder)

    found: dict[int, tuple] = {}

    def fit(missing: list[int]) -> None:
        centers = kmeans.lloyd_many(points, {k: kmeans.seed_centers(seeds, k) for k in missing}, iterations)
        found.update(labellings.sizes_and_costs(points, {k: labellings.Labelling(centers[k]) for k in missing}, dim=2))

    def compute(k: int) -> dict:
        sizes, costs = found[k]
        return {"k": k, "cost": float(costs.sum()) if sizes.sum() else None, "n_points": int(sizes.sum())}

    try:
        rows = stored_sweep(spark, store, ks, "k INT, cost DOUBLE, n_points BIGINT", compute, fit)
    finally:
        points.unpersist()
    previous = F.lag("cost").over(Window.orderBy("k"))
    return rows.select("k", "cost", "n_points", (F.lit(1.0) - F.try_divide(F.col("cost"), previous)).alias("drop"))


def cluster_count_sweep(spark: SparkSession, folder: str, kstart: int = DEFAULT_KSTART,
                        h: int = DEFAULT_H, iterations: int = DEFAULT_ITER, m: int = DEFAULT_M,
                        seed: int = DEFAULT_SEED, store: str | None = None) -> DataFrame:
    """Per k: sampled silhouette, cost and non-empty clusters; best marks the
    highest silhouette (ties to the smaller k, NULL never best)."""
    ks = _ks(kstart, h)
    t = {k: selection.sample_size(m, k) for k in ks}
    store = store or _sweep_store(spark, "cluster_count_sweep", folder, iterations, m, seed)
    points = _with_points(spark, folder)
    seeds = _seeds(spark, folder)

    fits = SweepFits(points, seeds, iterations, t.get, seed)

    def compute(k: int) -> dict:
        found = fits.scores[k]
        return {"k": k, "t": t[k], "silhouette": found.silhouette, "cost": found.cost, "n_clusters": found.n_clusters}

    try:
        rows = stored_sweep(spark, store, ks,
                            "k INT, t INT, silhouette DOUBLE, cost DOUBLE, n_clusters INT", compute,
                            fits.fit)
    finally:
        points.unpersist()
    return selection.mark_best(rows)


def cluster_count_sweep_from_lines(spark: SparkSession, folder: str, kstart: int = DEFAULT_KSTART,
                                   h: int = DEFAULT_H, iterations: int = DEFAULT_ITER,
                                   m: int = DEFAULT_M, seed: int = DEFAULT_SEED,
                                   d: int = 2) -> DataFrame:
    """The selection job on raw point lines: k-means-parallel starts for each k,
    scored by the sampled silhouette with t = M // k."""
    lines = line_sources.read_lines(spark, tables.table_path(folder, "point_lines"), "parquet")
    points = line_sources.parse_point_lines(lines, d).accepted
    sweep = selection.silhouette_sweep(points, kstart, h, iterations, m, seed)
    return selection.mark_best(sweep)


def silhouette_sweep_from_lines(spark: SparkSession, folder: str, kstart: int = DEFAULT_KSTART, h: int = DEFAULT_H,
                                iterations: int = DEFAULT_ITER, m: int = DEFAULT_M, seed: int = DEFAULT_SEED,
                                quarantine: str | None = None) -> DataFrame:
    """The sweep of :func:`silhouette_sweep` on raw point lines, which are read once.
    Rejected lines are written with their reason to ``quarantine`` and counted."""
    _ks(kstart, h)
    lines = line_sources.read_lines(spark, tables.table_path(folder, "point_lines"), "parquet")
    parsed = line_sources.parse_point_lines(lines).stored("parsed_point_lines")
    storage.write_table(parsed.rejected, quarantine or storage.fresh_folder(spark, "point_line_quarantine"))
    sweep = selection.silhouette_sweep(parsed.accepted, kstart, h, iterations, m, seed, _stored_starts(spark, folder))
    return sweep.select("k", "t", "silhouette", "n_points", F.lit(parsed.rejected.count()).cast("bigint").alias("n_rejected"))


def _stored_starts(spark: SparkSession, folder: str) -> selection.Starts:
    seeds = _seeds(spark, folder)
    return lambda points, k: kmeans.seed_centers(seeds, k)


def sweep_step_times(spark: SparkSession, folder: str, partitions: Sequence[int] = (4, 8), kstart: int = DEFAULT_KSTART,
                     h: int = DEFAULT_H, iterations: int = DEFAULT_ITER, m: int = DEFAULT_M, seed: int = DEFAULT_SEED) -> DataFrame:
    """How long reading, clustering and scoring take for each k when the points are held
    in so many ``partitions``. Every count runs the whole sweep anew from the lines."""
    _ks(kstart, h)
    if not partitions or min(partitions) < 1:
        raise ValueError("partition counts must be at least 1")
    sweeps = []
    for count in partitions:
        lines = line_sources.read_lines(spark, tables.table_path(folder, "point_lines"), "parquet")
        points = line_sources.parse_point_lines(lines).accepted
        sweep = selection.silhouette_sweep(points, kstart, h, iterations, m, seed, _stored_starts(spark, folder), timings=True, partitions=count)
        sweeps.append(sweep.withColumn("partitions", F.lit(count)))
    found = reduce(DataFrame.unionByName, sweeps)
    return found.select("partitions", "k", "t", "silhouette", "read_ms", "clustering_ms", "silhouette_ms")


def kmeans_start_sensitivity(spark: SparkSession, folder: str, kstart: int = DEFAULT_KSTART, h: int = DEFAULT_H,
                             iterations: int = DEFAULT_ITER, m: int = DEFAULT_M, seed: int = DEFAULT_SEED, sets: int = 10) -> DataFrame:
    """How far silhouette and cost of each k, and the choice of k, depend on the starts."""
    if kstart < 2:
        raise ValueError("kstart must be at least 2")
    return selection.start_sensitivity(_valid(spark, folder), kstart, h, iterations, m, seed, sets)


def embedding_cluster_sweep(spark: SparkSession, folder: str, kstart: int = DEFAULT_KSTART, h: int = DEFAULT_H,
                            iterations: int = DEFAULT_ITER, m: int = DEFAULT_M, seed: int = DEFAULT_SEED) -> DataFrame:
    """The selection job on embeddings of any dimension, started from the lowest ids."""
    vectors = tables.read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("features"))
    points = vectors.where(is_finite_point(F.col("features"), F.size("features")))
    lengths = points.agg(F.min(F.size("features")), F.max(F.size("features"))).first()
    if lengths[0] != lengths[1]:
        raise ValueError("embeddings differ in length")
    sweep = selection.silhouette_sweep(points, kstart, h, iterations, m, seed, init="first", id_col="vec_id")
    return selection.mark_best(sweep.drop("n_points"))


def cluster_with_best_k(spark: SparkSession, folder: str, kstart: int = DEFAULT_KSTART, h: int = DEFAULT_H,
                        iterations: int = DEFAULT_ITER, m: int = DEFAULT_M, seed: int = DEFAULT_SEED, out_path: str | None = None) -> DataFrame:
    """Every valid point with its cluster under the k that the silhouette favours.

    Under ``out_path``, ``silhouettes`` is a table of every k tried, and ``lines`` has the
    clustering as text, which the evaluation job reads."""
    out_path = out_path or storage.fresh_folder(spark, "best_clustering")
    sweep = silhouette_sweep(spark, folder, kstart, h, iterations, m, seed)
    storage.write_table(sweep.coalesce(1), f"{out_path}/silhouettes")
    k = selection.select_k(sweep).first()["k"]
    points = _with_points(spark, folder)
    try:
        centers = kmeans.lloyd(points, kmeans.seed_centers(_seeds(spark, folder), k), iterations)
        labelled = kmeans.assign_clusters(points, centers).select("point_id", "features", "cluster", F.lit(k).alias("k"))
        labelled = storage.materialize(spark, labelled, "best_clustering_points")
    finally:
        points.unpersist()
    write_clustering_lines(labelled, f"{out_path}/lines")
    return labelled
