"""Newest row per key (top-1 per group)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest(df: DataFrame, key: str | Sequence[str], order: Sequence[str] = ("updated_at", "ingested_at"),
           ties: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per ``key``: the greatest by ``order`` then ``ties``, all descending, NULL last.

    Rows with a NULL key are dropped.  ``ties`` defaults to the remaining
    columns in their order, which makes the choice deterministic.  The filter
    on ``row_number() == 1`` lets Spark keep only the top row per key inside
    each map task before the shuffle, so a hot key costs one row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if ties is None:
        ties = [c for c in df.columns if c not in keys and c not in order]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in (*order, *ties)])
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    return kept.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
