"""Customer history from landed batches that arrive as a stream, in any order and split over files.

A customer's history depends only on its own rows, so each micro-batch appends the rows it brought and the new
history of the customers in them, built from all their rows so far.  Of a customer's appended
histories the newest counts.  They are merged now and then, so readers don't meet ever more files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.scd2_replay import candidates, replay
from ordermart.plans.history import replay_rows, run_table
from ordermart.plans.staging import clean_customers
from ordermart.schemas import CUSTOMERS, history_columns
from ordermart.sources import store
from ordermart.sources.landing import read_written, write_batches

KEY = CUSTOMERS.key
MERGE_EVERY = 50


def _newest(changed: DataFrame) -> DataFrame:
    newest = changed.groupBy(KEY).agg(F.max("arrival").alias("arrival"))
    return changed.join(newest, [KEY, "arrival"], "left_semi")


def _changed(spark: SparkSession, base: str) -> DataFrame | None:
    rows, merged = read_written(spark, f"{base}/histories"), store.latest_version(spark, f"{base}/merged")
    if merged is None:
        return rows
    upto = int(merged.rsplit("/", 1)[1][1:9])
    return rows.where(F.col("arrival") > upto).unionByName(spark.read.parquet(merged))


def extend(batch: DataFrame, arrival: int, base: str, history: DataFrame, load_runs: DataFrame) -> None:
    """Add a micro-batch of raw rows to the history under ``base``; run again, it replaces its own output.

    Rows of a landing run are applied at that run's place among the succeeded ones, whenever they arrive.  A
    customer absent from a run stays open.  ``history`` is what was known before the first run.
    """
    spark = batch.sparkSession
    runs = run_table(load_runs)
    rows = replay_rows(CUSTOMERS, batch.where(F.col("batch_id").isNotNull()), runs, clean_customers)
    write_batches(candidates(rows, KEY, CUSTOMERS.staged_columns).withColumn("arrival", F.lit(arrival)), f"{base}/rows", ("arrival",))
    arrived = read_written(spark, f"{base}/rows")
    if arrived is None:
        return
    touched = arrived.where(F.col("arrival") == arrival).select(KEY).distinct()
    best = arrived.join(touched, KEY, "left_semi").groupBy(KEY, "_run", "_epoch").agg(F.max("_s").alias("_s"))
    before = history.select(*history_columns(CUSTOMERS)).join(touched, KEY, "left_semi").select(*history_columns(CUSTOMERS))
    last = runs.agg(F.max("_run")).first()[0] or 0
    step = replay(before, None, runs, KEY, CUSTOMERS.tracked, 1, last, cumulative=False, close_missing=False, cand=best)
    write_batches(step.withColumn("arrival", F.lit(arrival)), f"{base}/histories", ("arrival",))
    if arrival % MERGE_EVERY == MERGE_EVERY - 1:
        changed = _changed(spark, base)
        if changed is not None:
            store.write_version(_newest(changed), f"{base}/merged", seq=arrival)


def current(spark: SparkSession, base: str, history: DataFrame) -> DataFrame:
    """The history after all micro-batches so far."""
    history, changed = history.select(*history_columns(CUSTOMERS)), _changed(spark, base)
    if changed is None:
        return history
    return history.join(changed.select(KEY), KEY, "left_anti").unionByName(_newest(changed).select(*history.columns))
