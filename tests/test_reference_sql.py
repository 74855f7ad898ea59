"""Every job that has reference SQL returns the same rows as DuckDB on the shared tables."""

import pytest

from conftest import duck
from oracle import assert_same
from ratecluster.plans import best_products, clustering, evaluation, kmeans_jobs, lines, ratings
from ratecluster.plans import reference_sql, reference_sql_names

MODULES = [ratings, clustering, kmeans_jobs, lines, evaluation, best_products]

KEYS = {
    "cluster_sizes": ["cluster"], "sampling_probabilities": ["cluster"],
    "sample_clusters": ["point_id"], "sample_size_report": ["cluster"],
    "cluster_distance_sums": ["point_id", "target_cluster"], "point_silhouettes": ["point_id"],
    "per_cluster_silhouette": ["cluster"], "cluster_summary": ["cluster"],
    "silhouette_by_sample_size": ["t"], "fit_kmeans_from_seeds": ["cluster"],
    "fit_kmeans_from_first_points": ["cluster"], "assign_clusters": ["point_id"],
    "assigned_cluster_sizes": ["cluster"], "review_line_defects": ["reason"],
    "clustered_point_line_defects": ["reason"], "point_line_defects": ["reason"],
    "load_clustered_point_lines": ["point_id"], "load_point_lines": ["point_id"],
    "validate_product_reviews": ["check"], "validate_pickup_points": ["check"],
    "best_products_from_lines": ["position"],
    "cluster_pair_distances": ["cluster_a", "cluster_b"],
    "cost_sweep": ["k"], "silhouette_sweep": ["k"], "cluster_count_sweep": ["k"],
}

# Scores built from sums of floating-point distances agree to rounding only.
TOLERANCE = {"cluster_distance_sums": 1e-9}

RATINGS_COVERED = {"count_reviews", "user_rating_stats", "attach_user_stats", "normalize_ratings",
                   "max_normalized_rating", "top_products", "top_products_with_ties",
                   "product_rating_summary", "top_reviewers", "duplicate_reviews",
                   "top_products_deduplicated", "latest_reviews", "top_products_by_year",
                   "best_products", "best_products_support", "product_score_history",
                   "best_products_backtest", "rating_prediction_error"}


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n not in RATINGS_COVERED])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = job(name)(spark, folder)
    assert_same(got, duck(folder), reference_sql(name), tol=TOLERANCE.get(name, 1e-7),
                key=KEYS.get(name))
