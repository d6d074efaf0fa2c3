"""Positions and top-k with a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import new_run_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int, offset: int = 0, name: str = "position") -> DataFrame:
    """Rows ``offset+1 .. offset+k`` of ``df`` by ``order`` (a total order), numbered from 1.

    ``orderBy().offset().limit()`` plans as a distributed top-k (each task keeps
    its best ``offset + k`` rows), so only ``offset + k`` rows per task move.
    """
    page = df.orderBy(*order)
    if offset:
        page = page.offset(offset)
    page = page.limit(k)
    return page.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows of ``df`` from 1 by ``order`` (a total order), without one-task sorting.

    Rows are dealt into ranges of ``order`` and written with their range's number,
    so that both uses below see the same ranges.  Each range numbers its own rows,
    and its offset is the row count of the ranges before it.
    """
    path = f"{new_run_dir(df.sparkSession, 'positions')}/ranged"
    df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_off"))
