"""Cluster sizes and the stratified Poisson sample of a clustering.

A clustering is a DataFrame with an id column (``point_id``), ``features``
(array of doubles, one length for all rows) and ``cluster`` (int). Each point of
cluster j is kept independently with probability min(t / size_j, 1), using a
uniform draw hashed from (seed, id), so the sample is the same for any
partitioning or row order.

The per-cluster sizes that set the probabilities are a k-row aggregate. It is
brought to the driver once (k rows, independent of the data size) and compiled
into a literal lookup, so drawing the sample is a narrow filter with no join
and no shuffle of the points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecluster.functions.hashing import uniform_draw
from ratecluster.functions.vectors import double_sql

MIXED_DIMENSIONS = "feature arrays of a clustering differ in length"
NOT_FINITE = "every coordinate of a clustering must be a finite number"


def check_t(t: int) -> None:
    if t < 1:
        raise ValueError("t must be at least 1")


def cluster_sizes(cl: DataFrame) -> DataFrame:
    """Points per cluster id present."""
    return cl.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))


def sampling_probabilities(cl: DataFrame, t: int) -> DataFrame:
    """Per cluster: size and prob = min(t / size, 1)."""
    check_t(t)
    return cluster_sizes(cl).withColumn(
        "prob", F.least(F.lit(float(t)) / F.col("size"), F.lit(1.0))
    )


@dataclass(frozen=True)
class Profile:
    """Cluster sizes and the common feature length of a clustering."""

    sizes: dict[int, int]
    dim: int | None

    @property
    def n_clusters(self) -> int:
        return len(self.sizes)

    @property
    def n_points(self) -> int:
        return sum(self.sizes.values())


def clustering_profile(cl: DataFrame) -> Profile:
    """Sizes per cluster and the feature length; fails on mixed lengths and on
    coordinates that are null or not finite.

    One aggregation whose result has one row per cluster.
    """
    dims = F.coalesce(F.size("features"), F.lit(-1))
    finite = F.forall("features", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    rows = cl.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.min(dims).alias("dmin"), F.max(dims).alias("dmax"), F.count_if(~finite).alias("bad")
    ).collect()
    lows = {r["dmin"] for r in rows}
    highs = {r["dmax"] for r in rows}
    if len(lows | highs) > 1 or -1 in lows:
        raise ValueError(MIXED_DIMENSIONS)
    if any(r["bad"] for r in rows):
        raise ValueError(NOT_FINITE)
    dim = next(iter(lows)) if lows else None
    return Profile({int(r["cluster"]): int(r["size"]) for r in rows}, dim)


def probability_of_cluster(profile: Profile, t: int) -> Column:
    """min(t / size, 1) of the row's cluster, as a literal lookup."""
    if not profile.sizes:
        return F.lit(None).cast("double")
    entries = ", ".join(f"{cluster}, {double_sql(min(t / size, 1.0))}"
                        for cluster, size in sorted(profile.sizes.items()))
    return F.expr(f"element_at(map({entries}), cluster)")


def inclusion_flag(profile: Profile, t: int, seed: int, id_col: str = "point_id") -> Column:
    """True when the row is drawn: u(seed, id) < min(t / size of its cluster, 1)."""
    return uniform_draw(seed, F.col(id_col)) < probability_of_cluster(profile, t)


def with_draw_flags(cl: DataFrame, profile: Profile, draws: Sequence[tuple[int, int]],
                    id_col: str = "point_id") -> DataFrame:
    """``cl`` plus a boolean ``_in_<i>`` per (t, seed) draw. The hash of each
    distinct seed is its own projected column, so it is computed once per row
    however many draws share the seed."""
    seeds = sorted({seed for _, seed in draws})
    hashed = cl.select("*", *[uniform_draw(seed, F.col(id_col)).alias(f"_u_{j}")
                              for j, seed in enumerate(seeds)])
    slot = {seed: j for j, seed in enumerate(seeds)}
    flags = [(F.col(f"_u_{slot[seed]}") < probability_of_cluster(profile, t)).alias(f"_in_{i}")
             for i, (t, seed) in enumerate(draws)]
    return hashed.select(*cl.columns, *flags)


def sample_clusters(cl: DataFrame, t: int, seed: int = 42, id_col: str = "point_id",
                    profile: Profile | None = None) -> DataFrame:
    """The stratified Poisson sample: the clustering's sampled rows, unchanged."""
    check_t(t)
    profile = clustering_profile(cl) if profile is None else profile
    return cl.where(inclusion_flag(profile, t, seed, id_col)).select(id_col, "features", "cluster")


def sample_size_report(cl: DataFrame, t: int, seed: int = 42, id_col: str = "point_id") -> DataFrame:
    """Per cluster: size, expected = min(size, t), the drawn count, and whether
    the cluster was kept whole (size <= t)."""
    check_t(t)
    profile = clustering_profile(cl)
    drawn = cl.select(
        "cluster",
        F.when(inclusion_flag(profile, t, seed, id_col), F.lit(1)).otherwise(F.lit(0)).alias("_in"),
    )
    return drawn.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum("_in").cast("bigint").alias("n_sampled"),
    ).select(
        "cluster", "size",
        F.least(F.col("size").cast("double"), F.lit(float(t))).alias("expected"),
        "n_sampled",
        (F.col("size") <= t).alias("whole"),
    )
