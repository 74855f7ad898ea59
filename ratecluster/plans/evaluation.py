"""The whole clustering-evaluation job: cluster sizes, one per-cluster sample,
the silhouette of all points estimated from it, and the sample's own score.

Sizes are computed once and shared by the sampling and both scores; the two
scores come from one scoring pass over the points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecluster import storage
from ratecluster.operators import sampling, silhouette
from ratecluster.sources import lines as line_sources
from ratecluster.sources import tables


def evaluate_clustering(cl: DataFrame, t: int, seed: int = 42, id_col: str = "point_id") -> DataFrame:
    """approx_silhouette, sample_silhouette, n_points, n_sampled, n_clusters."""
    profile = sampling.clustering_profile(cl)
    scores = silhouette.evaluate_draws(cl, [(t, seed)], id_col, profile)
    return scores.select(
        "approx_silhouette", "sample_silhouette",
        F.col("n_points").cast("bigint"), F.col("n_sampled").cast("bigint"),
        F.lit(profile.n_clusters).cast("bigint").alias("n_clusters"),
    )


def clustering_evaluation_from_lines(spark: SparkSession, folder: str, d: int = 2, t: int = 20,
                                     seed: int = 42, quarantine: str | None = None) -> DataFrame:
    """The evaluation job on raw labelled point lines (``pickup_lines``); the
    line number is the point id, and rejected lines are written with their
    reason to ``quarantine`` and counted."""
    lines = line_sources.read_lines(spark, tables.table_path(folder, "pickup_lines"), "parquet")
    # Sizes, sample and scores each read the points, so the lines are parsed once before.
    parsed = line_sources.parse_clustered_point_lines(lines, d).stored("parsed_pickup_lines")
    quarantine = quarantine or storage.fresh_folder(spark, "pickup_line_quarantine")
    storage.write_table(parsed.rejected, quarantine)
    n_rejected = spark.read.parquet(quarantine).count()
    result = evaluate_clustering(parsed.accepted, t, seed)
    return result.select(
        "approx_silhouette", "sample_silhouette", "n_points", "n_sampled",
        F.lit(n_rejected).cast("bigint").alias("n_rejected"),
    )
