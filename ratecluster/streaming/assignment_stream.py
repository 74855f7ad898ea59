"""Streaming nearest-center assignment with running per-cluster counts.

Two streaming queries read the same source. One writes every point's
assignment as it arrives through Spark's file sink, whose commit log makes
each batch's files appear exactly once. The other keeps the per-cluster size
and distance sum as streaming aggregation state and publishes them after every
batch as a numbered snapshot. Both keep their progress in their own checkpoint
folder, so a restart neither loses nor double counts points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratecluster import storage
from ratecluster.operators import kmeans
from ratecluster.sources import tables
from ratecluster.sources.streams import table_stream

COUNTS_SCHEMA = "cluster INT, size BIGINT, sum_sq_distance DOUBLE"
ASSIGNMENT_COLUMNS = ["point_id", "features", "cluster", "sq_distance"]


def run_cluster_assignment(points: DataFrame, centers: Sequence[Sequence[float]], work: str,
                           available_now: bool = True) -> list[StreamingQuery]:
    """Start both queries; ``work`` receives assignments/, counts/ and checkpoints."""
    spark = points.sparkSession
    assigned = kmeans.assign_clusters(kmeans.valid_points(points), centers).select(*ASSIGNMENT_COLUMNS)

    sink = (assigned.writeStream.format("parquet")
            .option("path", f"{work}/assignments")
            .option("checkpointLocation", f"{work}/checkpoints/assignments"))
    counts = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("sq_distance").alias("sum_sq_distance"))
    table = storage.VersionedTable(spark, f"{work}/counts")

    def publish(totals: DataFrame, batch_id: int) -> None:
        table.write(batch_id, totals.select("cluster", "size", "sum_sq_distance"))

    publisher = (counts.writeStream.outputMode("complete")
                 .option("checkpointLocation", f"{work}/checkpoints/counts"))
    if available_now:
        sink = sink.trigger(availableNow=True)
        publisher = publisher.trigger(availableNow=True)
    return [sink.start(), publisher.foreachBatch(publish).start()]


def current_counts(spark: SparkSession, work: str, k: int) -> DataFrame:
    """The latest published counts, one row per center index 0..k-1 (0 when empty)."""
    listed = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    found = storage.VersionedTable(spark, f"{work}/counts").read_latest(COUNTS_SCHEMA)
    if found is None:
        found = spark.createDataFrame([], COUNTS_SCHEMA)
    return listed.join(F.broadcast(found), "cluster", "left").select(
        "cluster",
        F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"),
        F.coalesce(F.col("sum_sq_distance"), F.lit(0.0)).alias("sum_sq_distance"),
    )


def streaming_cluster_assignment(spark: SparkSession, folder: str, k: int = 5,
                                 work: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams ``pickup_points`` to the end against the stored seeds for k and
    returns the running per-cluster counts."""
    work = work or storage.fresh_folder(spark, "streaming_cluster_assignment")
    centers = kmeans.seed_centers(tables.center_seeds(spark, folder), k)
    points = table_stream(spark, folder, "pickup_points", tables.POINTS_SCHEMA, max_files_per_trigger)
    for query in run_cluster_assignment(points, centers, work):
        query.awaitTermination()
    return current_counts(spark, work, k)
