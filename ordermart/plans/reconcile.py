"""Comparing what the source has now with what was landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.quality import union_all
from ordermart.plans.staging import CLEANERS
from ordermart.schemas import Entity


def differences(entity: Entity, source: DataFrame, unreadable: DataFrame, landed: DataFrame) -> DataFrame:
    """Keys whose newest row isn't the same at the source and in the visible landed rows.

    All three are raw rows: the source's records that could be read, those with a field that could not, and the
    landed ones.  Each side is cleaned and reduced to its newest row per key as staging does.  That takes
    one aggregate for all, so each row is shuffled once and a key with many rows costs one per task.
    """
    key = entity.key
    order = ["updated_at", "ingested_at"] + [c for c in entity.staged_columns if c not in (key, "updated_at", "ingested_at")]

    def side(rows: DataFrame, name: str) -> DataFrame:
        cleaned = CLEANERS[entity.name](rows).where(F.col(key).isNotNull())
        return cleaned.select(key, F.lit(name).alias("_side"), F.struct(*order).alias("_row"))

    def newest(name: str):
        return F.max(F.when(F.col("_side") == name, F.col("_row")))

    keys = union_all([side(source, "source"), side(unreadable, "unreadable"), side(landed, "landed")]).groupBy(key).agg(
        newest("source").alias("_source"), newest("landed").alias("_landed"), F.bool_or(F.col("_side") == "unreadable").alias("_unreadable"))
    there, here = F.col("_source").isNotNull(), F.col("_landed").isNotNull()
    same = F.col("_source").dropFields("ingested_at").eqNullSafe(F.col("_landed").dropFields("ingested_at"))
    what = (F.when(~there & F.col("_unreadable"), "unreadable").when(~there, "deleted").when(~here, "missing").when(~same, "changed"))
    return keys.select(F.lit(entity.name).alias("dataset"), F.col(key).alias("record_key"), what.alias("difference"),
                       F.col("_source.updated_at").alias("source_updated_at"), F.col("_landed.updated_at").alias("staged_updated_at")
                       ).where(F.col("difference").isNotNull())
