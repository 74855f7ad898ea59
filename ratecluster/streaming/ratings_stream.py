"""Streaming ratings: running per-user statistics and a live top-products list.

Progress is kept in the stream's checkpoint folder, and every micro-batch's
changes are written as a version of the output table that carries the batch's
number. Spark re-runs an unfinished batch with the same rows after a
restart, and writing that version again gives the same table, so rows are neither
lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecluster import storage
from ratecluster.keyed_table import KeyedTable
from ratecluster.operators import ratings as ops
from ratecluster.plans.incremental import ProductScoreStore
from ratecluster.sources.streams import table_stream
from ratecluster.sources.tables import REVIEWS_SCHEMA

USER_STATS_SCHEMA = "user_id STRING, rating_sum DOUBLE, n_ratings BIGINT, avg_rating DOUBLE"
TOP_SCHEMA = "position INT, product_id STRING, max_norm_rating DOUBLE"


def user_stats_table(spark: SparkSession, path: str) -> KeyedTable:
    """The per-user table of a stream, of which each batch writes the users it changes."""
    return KeyedTable(spark, path, USER_STATS_SCHEMA, ["user_id"])


def run_user_rating_stats(reviews: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = True):
    """Start the stream that keeps per-user statistics in ``table_path``.

    The per-user sums and counts are Spark's streaming aggregation state; each
    batch's changed users replace their rows in the table.
    """
    table = user_stats_table(reviews.sparkSession, table_path)
    totals = ops.valid_reviews(reviews).groupBy("user_id").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings")
    )

    def upsert(changed: DataFrame, batch_id: int) -> None:
        table.write(batch_id, changed.withColumn("avg_rating", F.col("rating_sum") / F.col("n_ratings")))

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(upsert).start()


def run_top_products(reviews: DataFrame, state_path: str, checkpoint: str, t: int = 10,
                     available_now: bool = True):
    """Start the stream that publishes the top t products after every batch.

    A new review moves its user's mean and so every score that user touches.
    Each batch is merged into a :class:`ProductScoreStore` under its batch id —
    only the products of the batch's users are rescored, and a batch merged
    before is skipped — and the top t of the stored scores is then written as
    that batch's snapshot.
    """
    if t < 1:
        raise ValueError("t must be at least 1")
    spark = reviews.sparkSession
    store = ProductScoreStore(spark, f"{state_path}/scores")
    top = storage.VersionedTable(spark, f"{state_path}/top")

    def fold(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, f"stream-{batch_id}")
        top.write(batch_id, ops.top_products(store.products(), t))

    writer = reviews.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(fold).start()


def latest_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest finished snapshot (empty when none is finished yet)."""
    table = storage.VersionedTable(spark, path)
    found = table.read_latest(schema)
    return found if found is not None else spark.createDataFrame([], schema)


def streaming_user_rating_stats(spark: SparkSession, folder: str, work: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams ``product_reviews`` to the end and returns the per-user table."""
    work = work or storage.fresh_folder(spark, "streaming_user_rating_stats")
    reviews = table_stream(spark, folder, "product_reviews", REVIEWS_SCHEMA, max_files_per_trigger)
    run_user_rating_stats(reviews, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return user_stats_table(spark, f"{work}/table").read()


def streaming_top_products(spark: SparkSession, folder: str, t: int = 10, work: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams ``product_reviews`` to the end and returns the current top t."""
    work = work or storage.fresh_folder(spark, "streaming_top_products")
    reviews = table_stream(spark, folder, "product_reviews", REVIEWS_SCHEMA, max_files_per_trigger)
    run_top_products(reviews, f"{work}/state", f"{work}/checkpoint", t).awaitTermination()
    return latest_table(spark, f"{work}/state/top", TOP_SCHEMA)
