"""Typed tables, each stored as Parquet under ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEWS_SCHEMA = "product_id STRING, user_id STRING, rating DOUBLE, ts BIGINT"
POINTS_SCHEMA = "point_id BIGINT, features ARRAY<DOUBLE>"
CLUSTERING_SCHEMA = "point_id BIGINT, features ARRAY<DOUBLE>, cluster INT"
SEEDS_SCHEMA = "k INT, cluster INT, center ARRAY<DOUBLE>"
LINES_SCHEMA = "value STRING"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def product_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_reviews")


def pickup_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pickup_points")


def clustered_pickups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "clustered_pickups")


def center_seeds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "center_seeds")
