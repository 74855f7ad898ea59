"""Allow and block rules for URLs, applied by a sort-merge range join.

Host names are reversed label by label, so that ``blog.example.org`` becomes
``org.example.blog.``. A rule for a host and its subdomains then covers one
interval of such keys, and intervals are nested or apart. The ends of all
intervals and all URLs are sorted together by key. Sweeping over them, the last
end passed tells which nested rules are active, and among these the longest whose
path fits decides. The sort is cut into ranges, which need no other data than the
rules still active where they begin; a host with many URLs may span many ranges.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecluster.storage import materialize

#: Sorts after every character of a host.
LAST = "\U0010ffff"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL, both empty if it is null or
    has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def interval_ends(rules: DataFrame) -> DataFrame:
    """Where the set of active rules changes: ``key`` and from there on the
    ``active`` rules, longest first. ``rules`` has ``host``, ``path`` and ``verdict``."""
    given = rules.where("host IS NOT NULL AND path IS NOT NULL").distinct()
    given = given.select(
        "host",
        F.struct(
            (-F.length("host") - F.length("path")).alias("order"), (-F.length("host")).alias("host_order"),
            "path", "verdict", F.concat("host", "path").alias("rule"),
        ).alias("entry"),
    )
    labels = F.split("inner", r"\.")
    depth = F.size(labels)
    hosts = given.select(F.col("host").alias("inner")).distinct()
    around = hosts.select("inner", F.explode(F.sequence(F.lit(1), depth)).alias("n")).select(
        "inner", F.array_join(F.slice(labels, depth - F.col("n") + 1, F.col("n")), ".").alias("host")
    )
    nested = around.join(given, "host").groupBy("inner")
    opened = nested.agg(F.sort_array(F.collect_list("entry")).alias("active")).select(host_key(F.col("inner")).alias("key"), "active")
    outer = around.join(given, "host").where("host != inner")
    after = hosts.join(outer, "inner", "left").groupBy("inner").agg(F.sort_array(F.collect_list("entry")).alias("active"))
    return opened.union(after.select(F.concat(host_key(F.col("inner")), F.lit(LAST)), "active"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    A rule fits its host and all subdomains if the path starts with the rule's.
    The longest fitting rule decides, of equally long ones that with the longer
    host, then the first by path and verdict. Without any, ``rule`` is null and
    the verdict is ``otherwise``. Null URLs and those without ``://`` have an empty
    host, which no rule fits.
    """
    spark = pages.sparkSession
    host, path = host_and_path(pages["url"].cast("string"))
    urls = pages.select(pages["page_id"].alias("page_id"), host.alias("host"), path.alias("path"))
    ends = interval_ends(rules)
    events = urls.select("*", host_key(F.col("host")).alias("key"), F.lit(True).alias("is_url")).unionByName(
        ends.withColumn("is_url", F.lit(False)), allowMissingColumns=True
    )
    spread = F.xxhash64("page_id", "path")
    ranged = events.repartitionByRange("key", "is_url", spread).withColumn("range", F.spark_partition_id())
    ranged = materialize(spark, ranged, "url-ranges")

    order = F.struct("key", "is_url")
    last = ranged.groupBy("range").agg(F.max_by("active", F.when(~F.col("is_url"), F.col("key"))).alias("active"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begins = last.select("range", F.last("active", ignorenulls=True).over(earlier).alias("at_start"))
    sweep = Window.partitionBy("range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = ranged.withColumn("active", F.last("active", ignorenulls=True).over(sweep)).where("is_url")
    active = F.coalesce("active", "at_start")
    fitting = F.filter(active, lambda rule: F.col("path").startswith(rule["path"]))
    return (
        swept.join(begins, "range")
        .withColumn("found", F.get(fitting, F.lit(0)))
        .select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))
    )
