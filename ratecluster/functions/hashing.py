"""Reproducible per-row uniform draws for sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def uniform_draw(seed: int, id_col: Column) -> Column:
    """u in [0, 1): the first 8 hex digits of md5('<seed>:<id>') over 2**32.

    The value depends only on the seed and the row id, never on partitioning
    or row order, so a sample drawn with it can be reproduced anywhere.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_32)
