"""Keys that hold a large share of a total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, weight: str, min_share: float = 0.01) -> DataFrame:
    """Keys whose weight is at least ``min_share`` of the total, with their share.

    Rows without a key or weight don't count.  Weights are summed per key in each task before the
    shuffle, so a key costs one row per task however often it occurs.
    """
    sums = df.where(F.col(key).isNotNull() & F.col(weight).isNotNull()).groupBy(key).agg(F.sum(weight).alias("_w"))
    share = (F.col("_w") / df.where(F.col(key).isNotNull()).select(F.sum(weight)).scalar()).cast("double")
    return sums.withColumn("approx_share", share).where(F.col("approx_share") >= min_share).select(key, "approx_share")
