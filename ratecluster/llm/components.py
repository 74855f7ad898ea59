"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecluster.storage import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every linked node that isn't itself a root.

    ``links`` has pairs ``a > b`` of longs. Each round hangs the neighbours of
    every node under its smallest neighbour, first the larger ones, then the
    smaller ones, until only stars are left. That takes a number of rounds in
    the order of the logarithm of the longest path. Every round is written as a
    table, so a lost executor repeats one round at most.
    """
    spark = links.sparkSession
    edges, before = links.select("a", "b"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(spark, smaller.union(least).distinct(), "components")
