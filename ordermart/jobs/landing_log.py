"""Jobs over landed rows: marks, audit, latency, restated revenue and comparison with the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.jobs.common import models, tables
from ordermart.operators.quality import union_all
from ordermart.plans import reports
from ordermart.plans.history import run_table
from ordermart.plans.reconcile import differences
from ordermart.plans.restatements import restatements
from ordermart.schemas import ENTITIES
from ordermart.session import new_run_dir
from ordermart.sources import landing
from ordermart.sources.landing import DATASETS


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Greatest updated_at of each raw table's visible rows: the next incremental load's (inclusive) mark."""
    m = models(spark, root)
    return union_all(m.visible(d).agg(F.max("updated_at").alias("high_water_mark"))
                     .select(F.lit(d).alias("dataset"), "high_water_mark") for d in DATASETS)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed per batch and dataset (all rows), with the batch's total over the four tables."""
    t = tables(spark, root)
    counts = union_all(t.raw(d).groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))
                       .select("batch_id", F.lit(d).alias("dataset"), "row_count") for d in DATASETS)
    return counts.withColumn("batch_row_count", F.sum("row_count").over(Window.partitionBy("batch_id")))


def landing_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table and batch: rows, rows landed over a day after their update, rows updated after landing."""
    t = tables(spark, root)
    return union_all(reports.landing_latency(t.raw(d), d) for d in DATASETS)


def payload_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """Fields the source began to send without a raw column for them, and declared ones it left out."""
    t = tables(spark, root)
    return union_all(reports.payload_field_changes(t.raw(d), ENTITIES[d]) for d in DATASETS)


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Per landing run and order day that it changed: orders and net revenue before and after."""
    t = tables(spark, root)
    runs = run_table(t.load_runs)
    return restatements(t.raw("orders"), runs)


def reconcile_with_source(spark: SparkSession, root: str) -> DataFrame:
    """Every record that differs between a full extract of the source and the staged tables.

    Per dataset and key: missing (not landed), deleted (no longer at the source), changed, or unreadable (only
    in records with a field that can't be cast), with both sides' update times.  Nothing is landed.
    """
    m = models(spark, root)
    typed = landing.day_records(m.tables.full_pages, None, f"{new_run_dir(spark, 'reconcile_with_source')}/extract")

    def records(dataset: str, readable: Column) -> DataFrame:
        return landing.stamp(typed.where((F.col("endpoint") == dataset) & readable), ENTITIES[dataset])

    good = F.size("_faults") == 0
    return union_all(differences(ENTITIES[d], records(d, good), records(d, ~good), m.visible(d)) for d in DATASETS)
