"""Line-format jobs: counting, parsing with a quarantine, defect reports, and
writing typed tables back out as headerless text lines.

Line tables are read with stable 0-based line numbers; parsed points take the
line number as their id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecluster import storage
from ratecluster.operators import kmeans
from ratecluster.sources import lines as line_sources
from ratecluster.sources import tables


def _line_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return line_sources.read_lines(spark, tables.table_path(folder, name), "parquet")


def count_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every review line counted, headers and empty lines included."""
    return line_sources.count_lines(tables.read_table(spark, folder, "review_lines"))


def load_review_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Accepted review lines as typed reviews; rejected lines are written with
    their reason to ``quarantine`` (a new folder by default)."""
    parsed = line_sources.parse_review_lines(tables.read_table(spark, folder, "review_lines"))
    storage.write_table(parsed.rejected, quarantine or storage.fresh_folder(spark, "review_line_quarantine"))
    return parsed.accepted


def review_line_defects(spark: SparkSession, folder: str) -> DataFrame:
    return line_sources.review_line_defects(tables.read_table(spark, folder, "review_lines"))


def load_clustered_point_lines(spark: SparkSession, folder: str, d: int = 2,
                               quarantine: str | None = None) -> DataFrame:
    """Accepted labelled point lines; rejected lines go to ``quarantine``."""
    parsed = line_sources.parse_clustered_point_lines(_line_table(spark, folder, "pickup_lines"), d)
    storage.write_table(parsed.rejected, quarantine or storage.fresh_folder(spark, "pickup_line_quarantine"))
    return parsed.accepted


def clustered_point_line_defects(spark: SparkSession, folder: str, d: int = 2) -> DataFrame:
    return line_sources.clustered_point_line_defects(tables.read_table(spark, folder, "pickup_lines"), d)


def load_point_lines(spark: SparkSession, folder: str, d: int = 2,
                     quarantine: str | None = None) -> DataFrame:
    """Accepted point lines; rejected lines go to ``quarantine``."""
    parsed = line_sources.parse_point_lines(_line_table(spark, folder, "point_lines"), d)
    storage.write_table(parsed.rejected, quarantine or storage.fresh_folder(spark, "point_line_quarantine"))
    return parsed.accepted


def point_line_defects(spark: SparkSession, folder: str, d: int = 2) -> DataFrame:
    return line_sources.point_line_defects(tables.read_table(spark, folder, "point_lines"), d)


def validate_product_reviews(spark: SparkSession, folder: str) -> DataFrame:
    from ratecluster.operators.quality import validate_product_reviews as report

    return report(tables.product_reviews(spark, folder))


def validate_pickup_points(spark: SparkSession, folder: str) -> DataFrame:
    from ratecluster.operators.quality import validate_pickup_points as report

    return report(tables.pickup_points(spark, folder))


def exact_decimal(x: Column) -> Column:
    """A decimal string that reads back to exactly the same double (Java's
    shortest round-trip form)."""
    return x.cast("string")


def export_clustering_lines(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Writes ``x1,...,xd,cluster`` lines as one text folder (no header) and
    returns point_id with the line."""
    return write_clustering_lines(tables.clustered_pickups(spark, folder), out_path)


def write_clustering_lines(cl: DataFrame, out_path: str | None = None) -> DataFrame:
    """Write any clustering as :func:`export_clustering_lines` does."""
    spark = cl.sparkSession
    lines = cl.select(
        "point_id",
        F.concat_ws(",", F.array_join(F.transform("features", exact_decimal), ","),
                    F.col("cluster").cast("string")).alias("value"),
    )
    out_path = out_path or storage.fresh_folder(spark, "clustering_lines")
    lines.select("value").write.mode("errorifexists").text(out_path)
    return lines


def export_point_lines(spark: SparkSession, folder: str, out_path: str | None = None,
                       compression: str = "gzip") -> DataFrame:
    """Writes the valid points as ``x1 x2`` lines as one text folder (gzip by
    default, no header) and returns point_id with the line."""
    points = kmeans.valid_points(tables.pickup_points(spark, folder))
    lines = points.select(
        "point_id", F.array_join(F.transform("features", exact_decimal), " ").alias("value")
    )
    out_path = out_path or storage.fresh_folder(spark, "point_lines")
    lines.select("value").write.mode("errorifexists").option("compression", compression).text(out_path)
    return lines
