"""Merging the clusters of a clustering that may be cut too fine.

Which clusters merge depends on their sizes, means and spreads alone, so the points are
read once for those and once to score all stages. A merged cluster's distance sum is
that of its parts, so every stage needs only the sums to the given clusters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecluster.functions.partials import combined
from ratecluster.functions.vectors import blocks, finite_coordinates
from ratecluster.operators.sampling import clustering_profile
from ratecluster.operators.silhouette import ClusterStats, Summary, exact_stats

REPORT = "k INT, kept INT, merged INT, cost DOUBLE, silhouette DOUBLE, best BOOLEAN"


@dataclass(frozen=True)
class Merge:
    """Two clusters, by index, that become the first of them, and the cost that it adds."""

    kept: int
    merged: int
    rise: float


@dataclass
class Merging:
    #: The input's rows with ``cluster`` as in the best stage.
    clustering: DataFrame
    #: One row per stage, from the given clustering to a single cluster.
    report: DataFrame


def cheapest_merges(stats: Sequence[ClusterStats]) -> list[Merge]:
    """The merges that take ``stats``, ordered by cluster, down to one cluster, each the
    one that raises the sum of squared distances to the means least. Ties go to the
    lowest ids."""
    count = len(stats)
    sizes = np.array([st.n for st in stats], float)
    means = np.array([st.mean for st in stats], float)
    rises = np.full((count, count), np.inf)

    def update(at: int, left: np.ndarray) -> None:
        found = sizes[at] * sizes[left] / (sizes[at] + sizes[left]) * ((means[left] - means[at]) ** 2).sum(axis=1)
        rises[np.minimum(at, left), np.maximum(at, left)] = found

    left, merges = np.arange(count), []
    for at in left:
        update(at, left[at + 1 :])
    while len(left) > 1:
        kept, merged = map(int, np.unravel_index(rises.argmin(), rises.shape))
        merges.append(Merge(kept, merged, float(rises[kept, merged])))
        # Written as a shift, so that equal means stay exactly equal.
        means[kept] += (means[merged] - means[kept]) * (sizes[merged] / (sizes[kept] + sizes[merged]))
        sizes[kept] += sizes[merged]
        rises[merged], rises[:, merged] = np.inf, np.inf
        left = left[left != merged]
        update(kept, left[left != kept])
    return merges


def stage_silhouettes(points: DataFrame, stats: Sequence[ClusterStats], merges: Sequence[Merge]) -> list[float]:
    """The exact silhouette before every merge, from one pass over the points."""
    summary, ids = Summary(stats), np.array([st.cluster for st in stats])

    def score(sums: np.ndarray, own: np.ndarray) -> list[float]:
        each, sizes, totals = np.arange(len(own)), summary.n.copy(), []
        for merge in merges:
            means = sums / sizes
            a = means[each, own]
            means[each, own] = np.inf
            b = means.min(axis=1)
            most = np.maximum(a, b)
            totals.append(((b - a) / np.where(most == 0, 1.0, most)).sum())
            sums[:, merge.kept] += sums[:, merge.merged]
            sums[:, merge.merged] = np.inf
            sizes[merge.kept] += sizes[merge.merged]
            own = np.where(own == merge.merged, merge.kept, own)
        return totals

    def measure(batch: pa.RecordBatch) -> list[np.ndarray]:
        rows = finite_coordinates(batch["features"], summary.dim)
        own = np.searchsorted(ids, batch["cluster"].to_numpy(zero_copy_only=False))
        total = np.zeros(len(merges))
        for block in blocks(rows, len(ids)):
            total += score(summary.distance_sums(rows[block]), own[block])
        return [total]

    (totals,) = combined(points.select("features", "cluster"), measure, [(len(merges),)])
    return [float(total / summary.n.sum()) for total in totals]


def merge_clusters(cl: DataFrame) -> Merging:
    """Merge clusters pair by pair until one is left, and pick the stage with the highest
    exact silhouette (ties: the fewest clusters).

    A single cluster has no silhouette; given one, the clustering stays as it is and no
    stage is the best. Without points the report is empty."""
    clustering_profile(cl)
    stats = exact_stats(cl)
    if not stats:
        return Merging(cl, cl.sparkSession.createDataFrame([], REPORT))
    merges = cheapest_merges(stats)
    scores = [*(stage_silhouettes(cl, stats, merges) if merges else []), None]
    best = max(range(len(merges)), key=lambda stage: (scores[stage], stage), default=None)

    ids, cost = [st.cluster for st in stats], sum(st.sse for st in stats)
    rows = [(len(ids), None, None, cost, scores[0], best == 0)]
    for stage, merge in enumerate(merges, 1):
        cost += merge.rise
        rows.append((len(ids) - stage, ids[merge.kept], ids[merge.merged], cost, scores[stage], best == stage))

    now = np.arange(len(ids))
    for merge in merges[: best or 0]:
        now[now == merge.merged] = merge.kept
    renamed = cl.sparkSession.createDataFrame([(old, ids[new]) for old, new in zip(ids, now)], "_given INT, _merged INT")
    # One row per cluster, as the summaries above.
    joined = cl.join(F.broadcast(renamed), F.col("cluster") == F.col("_given"))
    clustering = joined.withColumn("cluster", F.col("_merged")).select(*cl.columns)
    return Merging(clustering, cl.sparkSession.createDataFrame(rows, REPORT))
