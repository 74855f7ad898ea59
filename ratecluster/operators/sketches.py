"""One-pass approximate summaries for the largest tables.

* distinct reviewers per product: HyperLogLog sketches (``hll_sketch_agg``),
  which stay exact while a product has few reviewers and take a few KB after;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy hitters: mergeable Misra-Gries summaries, built per partition with
  pandas and merged by a shuffle of at most ``capacity`` rows per partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecluster.storage import materialize

DEFAULT_QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)

# log2 of the HyperLogLog register count: relative standard error about 0.8%.
HLL_LG_K = 14

# Rank accuracy of percentile_approx: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Per product: estimated distinct user_id (approx_users) and exact row count."""
    keyed = reviews.where(F.col("product_id").isNotNull() & F.col("user_id").isNotNull())
    return keyed.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("approx_users"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_quantiles(df: DataFrame, column: str,
                     probabilities: Sequence[float] = DEFAULT_QUANTILES) -> DataFrame:
    """One row per probability q: a value of ``column`` at that rank, within
    1/QUANTILE_ACCURACY of the row count."""
    probs = [float(q) for q in probabilities]
    if not probs or any(q < 0 or q > 1 for q in probs):
        raise ValueError("probabilities must lie in [0, 1]")
    q_array = F.array(*[F.lit(q) for q in probs])
    summary = df.agg(F.percentile_approx(column, q_array, QUANTILE_ACCURACY).alias("_values"))
    return summary.select(
        F.inline(F.arrays_zip(q_array.alias("q"), F.col("_values").alias("value")))
    ).select(F.col("q").cast("double"), F.col("value").cast("double"))


def _misra_gries(column: str, capacity: int):
    """Per-partition Misra-Gries summary: exact counts, then every count lowered by
    the (capacity+1)-th largest and the non-positive ones dropped. Each kept count
    undercounts by at most rows/(capacity+1). The partition's row total is
    emitted on a row with a NULL key."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        total = 0
        for batch in batches:
            values = batch[column]
            total += len(values)
            batch_counts = values.value_counts(dropna=True)
            counts = batch_counts if counts is None else counts.add(batch_counts, fill_value=0)
            if len(counts) > 4 * capacity:
                counts = _reduce(counts, capacity)
        if counts is None:
            counts = pd.Series(dtype="int64")
        counts = _reduce(counts, capacity)
        keys = [None] + [str(k) for k in counts.index]
        yield pd.DataFrame({
            "_key": pd.Series(keys, dtype="object"),
            "_count": pd.Series([total] + [int(c) for c in counts.values], dtype="int64"),
        })

    return summarize


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    lowered = counts - cut
    return lowered[lowered > 0]


def heavy_hitters(df: DataFrame, column: str, s: float = 0.001,
                  count_name: str = "approx_count") -> DataFrame:
    """Values of ``column`` with more than a share s of all rows, in one pass.

    Every value above s·n is returned, none at or below s·n/2, and each estimate
    is within 0.1·s·n of the true count (merged Misra-Gries error is at most
    n/(capacity+1) with capacity = ceil(10/s)). NULL values are not reported.
    """
    if not 0 < s < 1:
        raise ValueError("s must lie in (0, 1)")
    capacity = math.ceil(10 / s)
    eps = 1.0 / (capacity + 1)
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _misra_gries(column, capacity), "_key STRING, _count BIGINT"
    )
    # Written once, as both the row total and the candidates are read from it.
    merged = materialize(df.sparkSession, summaries.groupBy("_key").agg(F.sum("_count").alias("_count")), "heavy-hitters")
    n = merged.where(F.col("_key").isNull()).agg(F.sum("_count")).scalar()
    return merged.where(
        F.col("_key").isNotNull() & (F.col("_count") > F.lit(s - eps) * n)
    ).select(F.col("_key").alias(column), F.col("_count").alias(count_name))
