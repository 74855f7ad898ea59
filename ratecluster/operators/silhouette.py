"""Silhouette coefficients of a clustering with squared Euclidean distances.

For a point p and a cluster j with (sampled) member set S_j,

    D_j(p) = sum over q in S_j of |p - q|^2          (q = p included, adding 0)
    m_j(p) = D_j(p) / divisor_j
    a(p)   = m_{c(p)}(p),   b(p) = min over j != c(p) of m_j(p)
    s(p)   = (b - a) / max(a, b),   0 when a = b = 0,   NULL with one cluster.

The sampled estimate divides by min(size_j, t) whatever the realized sample
size, and a cluster with no sampled point has D_j = 0; the exact score uses
every point and divides by size_j.

The sum over S_j never runs pairwise. Because the distance is squared,

    D_j(p) = n_j * |p - mean_j|^2 + SSE_j

with n_j, mean_j and SSE_j the count, mean and sum of squared deviations of
S_j. A job therefore makes one aggregation pass for the per-cluster summary
(k rows of d + 3 numbers, brought to the driver like k-means centers), and one
narrow scoring pass that compares Arrow batches of points with the summary:
O(n k d) work, no join, no shuffle of the points, for any sample size, and a plan
of the same size for any number of clusters and coordinates. Means of identical values are
taken as that value exactly, so a cluster of equal points gives a = 0 and the
a = b = 0 rule applies.

Several draws — different t or seeds — share the same passes: moments are
grouped by draw, and the scoring pass computes one score per draw.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecluster.functions.vectors import blocks, coordinates, sq_distances
from ratecluster.operators import sampling
from ratecluster.operators.sampling import Profile, clustering_profile, with_draw_flags


@dataclass(frozen=True)
class ClusterStats:
    """Summary of one cluster's (sampled) members."""

    cluster: int
    size: int          # points of the cluster in the whole clustering
    n: int             # members summarized (sampled or all)
    mean: tuple[float, ...] | None
    sse: float
    div: float         # divisor of D_j in m_j


# ------------------------------------------------------------ summaries

def _moments(exploded: DataFrame, keys: list[str]) -> DataFrame:
    """Per key group: n, mean (exact for identical values) and SSE, from rows of
    (keys..., pos, x) with one row per coordinate."""
    per_dim = exploded.groupBy(*keys, "pos").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("lo"), F.max("x").alias("hi"),
        F.avg("x").alias("avg"), F.var_pop("x").alias("var"),
    )
    same = F.col("lo") == F.col("hi")
    mean_x = F.when(same, F.col("lo")).otherwise(F.col("avg"))
    spread = F.when(same, F.lit(0.0)).otherwise(F.col("var") * F.col("n"))
    return per_dim.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.array_sort(F.collect_list(F.struct(F.col("pos"), mean_x.alias("m")))).alias("_means"),
        F.sum(spread).alias("sse"),
    ).select(*keys, "n", F.col("_means.m").alias("mean"), "sse")


def sampled_stats(cl: DataFrame, draws: Sequence[tuple[int, int]], profile: Profile,
                  id_col: str = "point_id") -> list[list[ClusterStats]]:
    """Per draw, per cluster present: sampled count, mean and SSE, div = min(size, t)."""
    flags = F.array(*[F.col(f"_in_{i}") for i in range(len(draws))])
    indexes = F.sequence(F.lit(0), F.lit(len(draws) - 1))
    flagged = with_draw_flags(cl.select(id_col, "cluster", "features"), profile, draws, id_col).select(
        "cluster", "features", flags.alias("_flags"))
    members = flagged.select(
        "cluster", "features",
        F.explode(F.filter(indexes, lambda i: F.element_at(F.col("_flags"), i + 1))).alias("draw"),
    )
    exploded = members.select("draw", "cluster", F.posexplode("features").alias("pos", "x"))
    rows = _moments(exploded, ["draw", "cluster"]).collect()
    found = {(r["draw"], r["cluster"]): r for r in rows}
    out = []
    for i, (t, _) in enumerate(draws):
        stats = []
        for cluster, size in sorted(profile.sizes.items()):
            r = found.get((i, cluster))
            stats.append(ClusterStats(
                cluster, size,
                int(r["n"]) if r else 0,
                tuple(r["mean"]) if r else None,
                float(r["sse"]) if r else 0.0,
                float(min(size, t)),
            ))
        out.append(stats)
    return out


def exact_stats(cl: DataFrame) -> list[ClusterStats]:
    """Per cluster: every member summarized, div = size."""
    exploded = cl.select("cluster", F.posexplode("features").alias("pos", "x"))
    rows = _moments(exploded, ["cluster"]).collect()
    return [
        ClusterStats(int(r["cluster"]), int(r["n"]), int(r["n"]), tuple(r["mean"]),
                     float(r["sse"]), float(r["n"]))
        for r in sorted(rows, key=lambda r: r["cluster"])
    ]


# -------------------------------------------------------------- scoring

class Summary:
    """The summaries of all clusters, in cluster order, as arrays."""

    def __init__(self, stats: Sequence[ClusterStats], include_self: bool = True):
        self.dim = max((len(st.mean) for st in stats if st.mean is not None), default=0)
        self.clusters = np.array([st.cluster for st in stats], np.int64)
        self.n = np.array([st.n if st.mean is not None else 0 for st in stats], float)
        self.means = np.array([st.mean or [0.0] * self.dim for st in stats], float).reshape(len(stats), self.dim)
        self.sse = np.array([st.sse for st in stats], float)
        self.div = np.array([st.div for st in stats], float)
        self.alone = np.array([st.size <= 1 and not include_self for st in stats], bool)
        own = self.div if include_self else np.array([st.size - 1 for st in stats], float)
        self.own_div = np.where(self.alone, 1.0, own)

    def distance_sums(self, rows: np.ndarray) -> np.ndarray:
        """D_j(p) = n |p - mean|^2 + SSE for every row and cluster (0 when n = 0)."""
        return self.n * sq_distances(rows, self.means) + self.sse

    def scores(self, rows: np.ndarray, cluster: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """a, b and the silhouette of every row; b and the silhouette are NaN with one cluster."""
        sums, own, each = self.distance_sums(rows), np.searchsorted(self.clusters, cluster), np.arange(len(rows))
        a = np.where(self.alone[own], 0.0, sums[each, own] / self.own_div[own])
        if len(self.clusters) < 2:
            return a, np.full(len(rows), np.nan), np.full(len(rows), np.nan)
        others = sums / self.div
        others[each, own] = np.inf
        b = others.min(axis=1)
        most = np.maximum(a, b)
        s = np.where(self.alone[own] | (most == 0), 0.0, (b - a) / np.where(most == 0, 1.0, most))
        return a, b, s


def _score_column(stats: Sequence[ClusterStats], include_self: bool):
    summary = Summary(stats, include_self)

    @F.arrow_udf("a double, b double, s double")
    def score(features: pa.Array, cluster: pa.Array) -> pa.Array:
        rows, own = coordinates(features, summary.dim), cluster.to_numpy(zero_copy_only=False)
        found = np.empty((3, len(rows)))
        for block in blocks(rows, len(summary.clusters)):
            found[:, block] = summary.scores(rows[block], own[block])
        # What has no value is NaN up to here and null from here on.
        return pa.StructArray.from_arrays([pa.array(x, from_pandas=True) for x in found], names=["a", "b", "s"])

    return score("features", "cluster")


def scored(cl: DataFrame, stats_by_draw: list[list[ClusterStats]], keep: Sequence[str] = (),
           include_self: bool = True) -> DataFrame:
    """``keep`` plus a_i, b_i and s_i for every summary i."""
    found = cl.select(*keep, *[_score_column(stats, include_self).alias(f"_score_{i}")
                               for i, stats in enumerate(stats_by_draw)])
    return found.select(*keep, *[F.col(f"_score_{i}.{part}").alias(f"{part}_{i}")
                                 for i in range(len(stats_by_draw)) for part in ("a", "b", "s")])


def point_silhouettes(cl: DataFrame, t: int, seed: int = 42, id_col: str = "point_id") -> DataFrame:
    """a, b and silhouette of every point against one (t, seed) sample."""
    sampling.check_t(t)
    profile = clustering_profile(cl)
    stats = sampled_stats(cl, [(t, seed)], profile, id_col)
    return scored(cl, stats, keep=[id_col, "cluster"]).select(
        id_col, "cluster", F.col("a_0").alias("a"), F.col("b_0").alias("b"),
        F.col("s_0").alias("silhouette"))


def cluster_distance_sums(cl: DataFrame, t: int, seed: int = 42, id_col: str = "point_id") -> DataFrame:
    """One row per point and cluster present: the sum of squared distances from
    the point to that cluster's sampled points, and their number."""
    sampling.check_t(t)
    profile = clustering_profile(cl)
    stats = sampled_stats(cl, [(t, seed)], profile, id_col)[0]
    if not stats:
        nothing = "CAST(NULL AS INT) AS target_cluster", "CAST(NULL AS DOUBLE) AS dist_sum", "CAST(NULL AS BIGINT) AS n_sampled"
        return cl.where("false").select(id_col, "cluster", *[F.expr(column) for column in nothing])
    summary = Summary(stats)
    target = pa.array(summary.clusters.astype(np.int32))
    n_sampled = pa.array(summary.n.astype(np.int64))

    @F.arrow_udf("array<struct<target_cluster: int, dist_sum: double, n_sampled: bigint>>")
    def sums(features: pa.Array) -> pa.Array:
        rows = coordinates(features, summary.dim)
        values = pa.array(summary.distance_sums(rows).ravel(), from_pandas=True)
        at = pa.array(np.tile(np.arange(len(target)), len(rows)))
        entries = pa.StructArray.from_arrays(
            [target.take(at), values, n_sampled.take(at)], names=["target_cluster", "dist_sum", "n_sampled"])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(target)), entries)

    return cl.select(id_col, "cluster", sums("features").alias("_sums")).select(id_col, "cluster", F.inline("_sums"))


def evaluate_draws(cl: DataFrame, draws: Sequence[tuple[int, int]], id_col: str = "point_id",
                   profile: Profile | None = None) -> DataFrame:
    """One row per (t, seed) draw from one scoring pass: approx_silhouette (mean
    over all points), sample_silhouette (mean over the draw's sampled points,
    same divisors), n_sampled and n_points."""
    for t, _ in draws:
        sampling.check_t(t)
    profile = clustering_profile(cl) if profile is None else profile
    all_stats = sampled_stats(cl, draws, profile, id_col)
    flagged = with_draw_flags(cl.select(id_col, "features", "cluster"), profile, draws, id_col).drop(id_col)
    per_point = scored(flagged, all_stats, keep=[f"_in_{i}" for i in range(len(draws))])
    aggs = []
    for i in range(len(draws)):
        s = F.col(f"s_{i}")
        aggs += [
            F.avg(s).alias(f"approx_{i}"),
            F.avg(F.when(F.col(f"_in_{i}"), s)).alias(f"sample_{i}"),
            F.count(F.when(F.col(f"_in_{i}"), F.lit(1))).alias(f"n_sampled_{i}"),
        ]
    totals = per_point.agg(F.count(F.lit(1)).alias("n_points"), *aggs)
    rows = F.array(*[
        F.struct(
            F.lit(i).alias("draw"), F.lit(int(t)).alias("t"), F.lit(int(seed)).alias("seed"),
            F.col(f"approx_{i}").alias("approx_silhouette"),
            F.col(f"sample_{i}").alias("sample_silhouette"),
            F.col(f"n_sampled_{i}").alias("n_sampled"),
            F.col("n_points").alias("n_points"),
        )
        for i, (t, seed) in enumerate(draws)
    ])
    return totals.select(F.inline(rows))


def approx_silhouette(cl: DataFrame, t: int, seed: int = 42, id_col: str = "point_id") -> DataFrame:
    """Mean sample-based silhouette over all points; NULL with one cluster or none."""
    ev = evaluate_draws(cl, [(t, seed)], id_col)
    return ev.select(F.col("approx_silhouette").alias("silhouette"), "n_points")


def sample_silhouette(cl: DataFrame, t: int, seed: int = 42, id_col: str = "point_id") -> DataFrame:
    """Mean sample-based silhouette over the sampled points, with the full sizes and t."""
    ev = evaluate_draws(cl, [(t, seed)], id_col)
    return ev.select(F.col("sample_silhouette").alias("silhouette"),
                     F.col("n_sampled").alias("n_points"))


def exact_silhouette(cl: DataFrame, include_self: bool = True, id_col: str = "point_id",
                     profile: Profile | None = None) -> DataFrame:
    """Mean silhouette with every point compared with every point.

    include_self=True divides a point's own-cluster sum by the cluster size
    (self-distance counted); False divides by size - 1 and scores singletons 0.
    """
    if profile is None:
        clustering_profile(cl)
    stats = exact_stats(cl)
    per_point = scored(cl.select("features", "cluster"), [stats], include_self=include_self)
    return per_point.agg(F.avg("s_0").alias("silhouette"), F.count(F.lit(1)).alias("n_points"))


def exact_silhouette_of_sample(cl: DataFrame, t: int, seed: int = 42,
                               id_col: str = "point_id") -> DataFrame:
    """Exact silhouette of the drawn sample, the sample taken as the whole clustering."""
    profile = clustering_profile(cl)
    sample = sampling.sample_clusters(cl, t, seed, id_col, profile)
    return exact_silhouette(sample, True, id_col, profile=profile)


def per_cluster_silhouette(cl: DataFrame, t: int, seed: int = 42, id_col: str = "point_id") -> DataFrame:
    """Per cluster: size, sampled points and the mean sample-based silhouette."""
    sampling.check_t(t)
    profile = clustering_profile(cl)
    stats = sampled_stats(cl, [(t, seed)], profile, id_col)[0]
    per_point = scored(cl.select("features", "cluster"), [stats], keep=["cluster"])
    n_sampled = F.expr("element_at(map(" + ", ".join(f"{st.cluster}, {st.n}" for st in stats)
                       + "), cluster)") if stats else F.lit(0)
    return per_point.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.first(n_sampled).cast("bigint").alias("n_sampled"),
        F.avg("s_0").alias("silhouette"),
    )


def cluster_summary(cl: DataFrame) -> DataFrame:
    """Per cluster: size, centroid, SSE around the centroid and the largest
    squared distance to it (a cluster of equal points has SSE 0)."""
    clustering_profile(cl)
    stats = exact_stats(cl)
    if not stats:
        return cl.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("size"), F.lit(None).cast("array<double>").alias("centroid"),
            F.lit(None).cast("double").alias("sse"), F.lit(None).cast("double").alias("max_sq_dist"),
        )
    # With one point at its mean, a cluster's distance sum is the squared distance to the centroid.
    centers = [ClusterStats(st.cluster, 1, 1, st.mean, 0.0, 1.0) for st in stats]
    centroids = cl.sparkSession.createDataFrame(
        [(st.cluster, list(st.mean)) for st in stats], "cluster INT, centroid ARRAY<DOUBLE>")
    # Centroids are attached to the k rows: an array inside the aggregate would make Spark sort all points.
    return scored(cl, [centers], keep=["cluster"]).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("a_0").alias("sse"), F.max("a_0").alias("max_sq_dist"),
    ).join(centroids, "cluster").select("cluster", "size", "centroid", "sse", "max_sq_dist")


def cluster_pair_distances(cl: DataFrame) -> DataFrame:
    """Mean squared distance between the points of every ordered pair of clusters.

    From the k-row moments alone: for clusters i and j,
    mean |p - q|^2 over p in i, q in j = |mean_i - mean_j|^2 + SSE_i/n_i + SSE_j/n_j
    (for i = j the pairs include each point with itself). This is the quantity
    the silhouette's b term minimizes, so it shows which clusters overlap.
    """
    clustering_profile(cl)
    stats = exact_stats(cl)
    rows = []
    for a in stats:
        for b in stats:
            gap = sum((x - y) * (x - y) for x, y in zip(a.mean, b.mean))
            rows.append((a.cluster, b.cluster, gap + a.sse / a.n + b.sse / b.n, a.n * b.n))
    return cl.sparkSession.createDataFrame(
        rows, "cluster_a INT, cluster_b INT, mean_sq_distance DOUBLE, n_pairs BIGINT")
