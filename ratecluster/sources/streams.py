"""Streaming reads of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecluster import storage
from ratecluster.sources.tables import table_path


def table_stream(spark: SparkSession, folder: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name``: a folder of Parquet files, or a single
    ``<name>.parquet`` file inside ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
