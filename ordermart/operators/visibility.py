"""Which landed batches are visible to modelling.

A load is visible when it succeeded and started at or after the latest
succeeded full refresh; rows without a batch id cannot be placed and stay
visible.  The rule works on any raw table with a ``batch_id`` column.

The load log has one row per landing run, so its marks (the latest run, the
latest full refresh and the visible batch ids) are read once per job; the
whole-log window that computes them runs over that small table only.  The
visible ids then select raw rows with an ``IN`` filter, which prunes batch
partitions of a partitioned raw table at planning time.  Batch jobs and streams
share this rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ts(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros)) if micros is not None else F.lit(None).cast("timestamp")


@dataclass(frozen=True)
class RunMarks:
    """Marks of the load log: latest succeeded run, latest succeeded full refresh, visible batches."""

    last_run_micros: int | None
    last_full_refresh_micros: int | None
    visible_batches: tuple[str, ...]

    @property
    def last_run(self) -> Column:
        return _ts(self.last_run_micros)

    @property
    def last_full_refresh(self) -> Column:
        return _ts(self.last_full_refresh_micros)


def succeeded_runs(load_runs: DataFrame) -> DataFrame:
    return load_runs.where(F.col("run_status") == "succeeded")


def run_marks(load_runs: DataFrame) -> RunMarks:
    """Read the marks in one small job: the visible batch ids with the two marks on every row."""
    ok = succeeded_runs(load_runs)
    everything = Window.partitionBy()
    full = F.when(F.col("load_mode") == "full_refresh", F.col("started_at"))
    marked = ok.select("batch_id", "started_at",
                       F.unix_micros(F.max("started_at").over(everything)).alias("_last"),
                       F.unix_micros(F.max(full).over(everything)).alias("_full"))
    visible = marked.where(F.col("_full").isNull() | (F.unix_micros("started_at") >= F.col("_full")))
    rows = visible.select("batch_id", "_last", "_full").collect()
    if not rows:
        row = ok.agg(F.unix_micros(F.max("started_at")).alias("_last")).first()
        return RunMarks(row["_last"], None, ())
    last_run, last_full = rows[0]["_last"], rows[0]["_full"]
    ids = [r["batch_id"] for r in rows if r["batch_id"] is not None]
    return RunMarks(last_run, last_full, tuple(sorted(set(ids))))


def visible_batches(load_runs: DataFrame) -> DataFrame:
    """Batch ids of succeeded loads since the latest succeeded full refresh."""
    ok = succeeded_runs(load_runs)
    floor = ok.where(F.col("load_mode") == "full_refresh").select(F.max("started_at")).scalar()
    return ok.where(floor.isNull() | (F.col("started_at") >= floor)).select("batch_id").distinct()


def with_visible_batch(raw: DataFrame, marks: RunMarks) -> DataFrame:
    """Rows of visible batches, plus rows with no batch id."""
    return raw.where(F.col("batch_id").isNull() | F.col("batch_id").isin(list(marks.visible_batches)))


def committed(raw: DataFrame, load_runs: DataFrame, marks: RunMarks | None = None) -> DataFrame:
    """Rows of ``raw`` whose batch is visible, plus rows with no batch id (one scan of raw)."""
    if marks is not None:
        return with_visible_batch(raw, marks)
    vis = visible_batches(load_runs).select(F.col("batch_id").alias("_vb"), F.lit(True).alias("_vis"))
    joined = raw.join(vis, raw["batch_id"] == vis["_vb"], "left")
    return joined.where(F.col("batch_id").isNull() | F.col("_vis").isNotNull()).select(*raw.columns)


def latest_run_start(load_runs: DataFrame) -> Column:
    """Scalar: start of the latest succeeded run (the 'now' of a daily run)."""
    return succeeded_runs(load_runs).select(F.max("started_at")).scalar()
