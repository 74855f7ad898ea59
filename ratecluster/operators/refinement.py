"""Improving a given clustering by further k-means rounds from its own centroids."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecluster.operators import kmeans, labellings, silhouette
from ratecluster.operators.labellings import Labelling, Scores
from ratecluster.operators.sampling import clustering_profile
from ratecluster.storage import materialize


@dataclass
class Refinement:
    #: The input's rows with ``cluster`` refined and ``cluster_before``.
    clustering: DataFrame
    #: Per cluster: size_before, size_after, n_kept, silhouette_before, silhouette_after.
    report: DataFrame


def _mean_silhouettes(found: Scores) -> list[float | None]:
    if found.n_clusters < 2:
        return [None] * len(found.sizes)
    return [float(total / size) if size else None for total, size in zip(found.silhouettes, found.sizes)]


def refine_clustering(cl: DataFrame, iterations: int = 10) -> Refinement:
    """``iterations`` rounds of k-means from the centroids of the clusters, which keep
    their ids, whatever these are. Both clusterings are scored in the same passes.

    A cluster may lose all its points; its center stays then. Without points the
    report is empty."""
    if iterations < 0:
        raise ValueError("iter must be at least 0")
    spark = cl.sparkSession
    clustering_profile(cl)
    points = kmeans.persist_for_iterations(cl.select("point_id", "features", "cluster"))
    try:
        stats = silhouette.exact_stats(points)
        ids, before = [st.cluster for st in stats], [list(st.mean) for st in stats]
        after = kmeans.lloyd(points, before, iterations)
        clusterings = {"before": Labelling(before, ids=ids), "after": Labelling(after)}
        scores = labellings.score(points, clusterings)
        if ids:
            names = F.lit(np.array(ids, np.int32)).cast("array<int>")
            refined = kmeans.assign_clusters(points.withColumnRenamed("cluster", "cluster_before"), after)
            refined = refined.select("point_id", "features", F.get(names, "cluster").alias("cluster"), "cluster_before")
        else:
            refined = points.withColumn("cluster_before", F.col("cluster"))
        refined = materialize(spark, refined, "refined-clustering")
    finally:
        points.unpersist()
    kept = {row["cluster"]: row["n"] for row in refined.where("cluster = cluster_before").groupBy("cluster").agg(F.count("*").alias("n")).collect()}
    rows = zip(
        ids, *(map(int, scores[when].sizes) for when in clusterings), (kept.get(cluster, 0) for cluster in ids),
        *(_mean_silhouettes(scores[when]) for when in clusterings),
    )
    columns = "cluster INT, size_before BIGINT, size_after BIGINT, n_kept BIGINT, silhouette_before DOUBLE, silhouette_after DOUBLE"
    return Refinement(refined, spark.createDataFrame(list(rows), columns))
