"""Data-quality reports for the typed tables: one row per check, every check
always present, each a conditional count from a single aggregation pass (plus
one grouping pass for repeated rows or shared coordinates)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecluster.operators.ratings import REVIEW_COLUMNS, is_valid_review


def _report(totals: DataFrame, checks: list[str]) -> DataFrame:
    rows = F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(name).cast("bigint").alias("n_rows"))
        for name in checks
    ])
    return totals.select(F.inline(rows))


def validate_product_reviews(reviews: DataFrame) -> DataFrame:
    """null_user, null_rating, nan_rating, rating_out_of_range, null_ts,
    repeated_row, valid and all."""
    rating = F.col("rating")
    usable = rating.isNotNull() & ~F.isnan(rating)
    # Rows grouped on all four columns (NULLs equal); a group of n adds n - 1 repeats.
    groups = reviews.groupBy(*REVIEW_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.col("user_id").isNull().cast("int")).alias("_null_user"),
        F.max(rating.isNull().cast("int")).alias("_null_rating"),
        F.max((rating.isNotNull() & F.isnan(rating)).cast("int")).alias("_nan_rating"),
        F.max((usable & ~rating.isin(1.0, 2.0, 3.0, 4.0, 5.0)).cast("int")).alias("_out_of_range"),
        F.max(F.col("ts").isNull().cast("int")).alias("_null_ts"),
        F.max(is_valid_review().cast("int")).alias("_valid"),
    )
    totals = groups.agg(
        F.sum(F.col("_n") * F.col("_null_user")).alias("null_user"),
        F.sum(F.col("_n") * F.col("_null_rating")).alias("null_rating"),
        F.sum(F.col("_n") * F.col("_nan_rating")).alias("nan_rating"),
        F.sum(F.col("_n") * F.col("_out_of_range")).alias("rating_out_of_range"),
        F.sum(F.col("_n") * F.col("_null_ts")).alias("null_ts"),
        F.sum(F.col("_n") - 1).alias("repeated_row"),
        F.sum(F.col("_n") * F.col("_valid")).alias("valid"),
        F.sum("_n").alias("all"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in [
        "null_user", "null_rating", "nan_rating", "rating_out_of_range", "null_ts",
        "repeated_row", "valid", "all"]])
    return _report(totals, ["null_user", "null_rating", "nan_rating", "rating_out_of_range",
                            "null_ts", "repeated_row", "valid", "all"])


def validate_pickup_points(points: DataFrame, dim: int = 2) -> DataFrame:
    """null_features, wrong_length, non_finite, at_origin, valid, shared_coordinates."""
    f = F.col("features")
    right_length = f.isNotNull() & (F.size(f) == dim)
    finite = F.forall(f, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    valid = right_length & finite
    at_origin = f.isNotNull() & (F.size(f) == dim) & F.forall(f, lambda x: x == 0.0)
    flagged = points.select(
        f.isNull().alias("_null"),
        (f.isNotNull() & (F.size(f) != dim)).alias("_wrong"),
        (right_length & ~finite).alias("_non_finite"),
        F.coalesce(at_origin, F.lit(False)).alias("_origin"),
        F.coalesce(valid, F.lit(False)).alias("_valid"),
        *[F.get(f, i).alias(f"_x{i}") for i in range(dim)],
    )
    # Valid points grouped by coordinates; a group of n equal points adds n - 1.
    groups = flagged.groupBy("_valid", *[f"_x{i}" for i in range(dim)]).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("_null").cast("int")).alias("_null"),
        F.sum(F.col("_wrong").cast("int")).alias("_wrong"),
        F.sum(F.col("_non_finite").cast("int")).alias("_non_finite"),
        F.sum(F.col("_origin").cast("int")).alias("_origin"),
    )
    totals = groups.agg(
        F.sum("_null").alias("null_features"),
        F.sum("_wrong").alias("wrong_length"),
        F.sum("_non_finite").alias("non_finite"),
        F.sum("_origin").alias("at_origin"),
        F.sum(F.when(F.col("_valid"), F.col("_n"))).alias("valid"),
        F.sum(F.when(F.col("_valid"), F.col("_n") - 1)).alias("shared_coordinates"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in [
        "null_features", "wrong_length", "non_finite", "at_origin", "valid", "shared_coordinates"]])
    return _report(totals, ["null_features", "wrong_length", "non_finite", "at_origin", "valid",
                            "shared_coordinates"])
