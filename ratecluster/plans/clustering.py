"""Clustering-evaluation jobs over a folder of tables (``clustered_pickups``).

Each function takes a session and the folder holding the tables. ``t`` is the
expected sample size per cluster and ``seed`` fixes the draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecluster import storage
from ratecluster.operators import merging, refinement, sampling, silhouette
from ratecluster.sources import tables

DEFAULT_T = 20
DEFAULT_SEED = 42
DEFAULT_SAMPLE_SIZES = (5, 10, 20, 50, 100, 200)


def _clustering(spark: SparkSession, folder: str) -> DataFrame:
    return tables.clustered_pickups(spark, folder)


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.cluster_sizes(_clustering(spark, folder))


def sampling_probabilities(spark: SparkSession, folder: str, t: int = DEFAULT_T) -> DataFrame:
    return sampling.sampling_probabilities(_clustering(spark, folder), t)


def sample_clusters(spark: SparkSession, folder: str, t: int = DEFAULT_T,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.sample_clusters(_clustering(spark, folder), t, seed)


def sample_size_report(spark: SparkSession, folder: str, t: int = DEFAULT_T,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.sample_size_report(_clustering(spark, folder), t, seed)


def cluster_distance_sums(spark: SparkSession, folder: str, t: int = DEFAULT_T,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    return silhouette.cluster_distance_sums(_clustering(spark, folder), t, seed)


def point_silhouettes(spark: SparkSession, folder: str, t: int = DEFAULT_T,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    return silhouette.point_silhouettes(_clustering(spark, folder), t, seed)


def approx_silhouette(spark: SparkSession, folder: str, t: int = DEFAULT_T,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    return silhouette.approx_silhouette(_clustering(spark, folder), t, seed)


def sample_silhouette(spark: SparkSession, folder: str, t: int = DEFAULT_T,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    return silhouette.sample_silhouette(_clustering(spark, folder), t, seed)


def exact_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    return silhouette.exact_silhouette(_clustering(spark, folder), include_self=True)


def exact_silhouette_without_self(spark: SparkSession, folder: str) -> DataFrame:
    return silhouette.exact_silhouette(_clustering(spark, folder), include_self=False)


def exact_silhouette_of_sample(spark: SparkSession, folder: str, t: int = DEFAULT_T,
                               seed: int = DEFAULT_SEED) -> DataFrame:
    return silhouette.exact_silhouette_of_sample(_clustering(spark, folder), t, seed)


def per_cluster_silhouette(spark: SparkSession, folder: str, t: int = DEFAULT_T,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    return silhouette.per_cluster_silhouette(_clustering(spark, folder), t, seed)


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    return silhouette.cluster_summary(_clustering(spark, folder))


def clustering_evaluation(spark: SparkSession, folder: str, t: int = DEFAULT_T,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """The whole evaluation job: sizes once, one sample, both scores."""
    from ratecluster.plans.evaluation import evaluate_clustering

    return evaluate_clustering(_clustering(spark, folder), t, seed)


def silhouette_by_sample_size(spark: SparkSession, folder: str,
                              sample_sizes: tuple[int, ...] = DEFAULT_SAMPLE_SIZES,
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """Sampled scores for several t against the exact score, from one scoring pass."""
    cl = _clustering(spark, folder)
    profile = sampling.clustering_profile(cl)
    draws = [(int(t), seed) for t in sample_sizes]
    per_t = silhouette.evaluate_draws(cl, draws, profile=profile)
    exact = silhouette.exact_silhouette(cl, profile=profile).select("silhouette").scalar()
    return per_t.withColumn("exact_silhouette", exact).select(
        F.col("t").cast("int"), "n_sampled", "approx_silhouette", "sample_silhouette",
        "exact_silhouette",
        F.abs(F.col("approx_silhouette") - F.col("exact_silhouette")).alias("abs_error"),
    )


def silhouette_estimate_spread(spark: SparkSession, folder: str, t: int = DEFAULT_T,
                               r: int = 10) -> DataFrame:
    """Mean, spread and range of the sampled score over seeds 1..r, one scoring pass."""
    if r < 1:
        raise ValueError("r must be at least 1")
    cl = _clustering(spark, folder)
    per_seed = silhouette.evaluate_draws(cl, [(t, s) for s in range(1, r + 1)])
    return per_seed.agg(
        F.lit(r).cast("int").alias("n_seeds"),
        F.avg("approx_silhouette").alias("mean_silhouette"),
        F.stddev_pop("approx_silhouette").alias("sd_silhouette"),
        F.min("approx_silhouette").alias("min_silhouette"),
        F.max("approx_silhouette").alias("max_silhouette"),
        F.avg("n_sampled").alias("mean_sampled"),
    )


def cluster_pair_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared distance between the points of every pair of clusters."""
    return silhouette.cluster_pair_distances(_clustering(spark, folder))


def refine_clustering(spark: SparkSession, folder: str, iterations: int = 10, out_path: str | None = None) -> DataFrame:
    """What further k-means rounds change per cluster; the refined clustering, one row
    per point, is written to ``out_path``."""
    found = refinement.refine_clustering(_clustering(spark, folder), iterations)
    storage.write_table(found.clustering.select("point_id", "features", "cluster"), out_path or storage.fresh_folder(spark, "refined_clustering"))
    return found.report


def merge_clusters(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Cost and silhouette while clusters are merged pair by pair; the best stage's
    clustering, one row per point, is written to ``out_path``."""
    found = merging.merge_clusters(_clustering(spark, folder))
    storage.write_table(found.clustering.select("point_id", "features", "cluster"), out_path or storage.fresh_folder(spark, "merged_clustering"))
    return found.report
