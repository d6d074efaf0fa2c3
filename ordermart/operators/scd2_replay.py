"""Type 2 history over many snapshot runs in one pass.

Applying the snapshot rule (see :mod:`ordermart.operators.scd2`) once per run
is inherently sequential per key, but keys are independent, and after any
applied run a key's open versions all equal that run's current row on the
tracked columns.  So a key's history only moves at runs where its current row
can change, and each such run needs only the previous current row:

* candidate rows are reduced to the best row per (key, run) by a partial
  aggregate, so a key with many rows costs one row per run;
* the current row at each event run is a running maximum over those
  candidates (within the visibility window of the run);
* comparing it with the previous event's row gives the effective inserts and
  closes; interval bounds are a running maximum over effective events, exactly
  as the single-run rule raises a start to the key's latest bound.

All steps are window functions partitioned by key (bounded by the number of
runs per key) and joins on key; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.scd2 import version_id


def _same_tracked(a: str, b: str | None, tracked: Sequence[str]) -> Column:
    """NULL-safe equality of the tracked fields of struct ``a`` and struct ``b`` (or plain columns)."""
    def side(s: str | None, c: str) -> Column:
        return F.col(f"{s}.{c}") if s else F.col(c)
    return reduce(lambda x, y: x & y, [side(a, c).eqNullSafe(side(b, c)) for c in tracked])


def candidates(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Best row per (key, run, epoch) as a struct ``_s`` ordered as staging orders rows.

    A partial aggregate: a key with many rows in one run costs one row per task.
    """
    order = ["updated_at", "ingested_at"] + [c for c in columns if c not in (key, "updated_at", "ingested_at")]
    best = F.struct(*[F.col(c) for c in order])
    return rows.groupBy(key, "_run", "_epoch").agg(F.max(best).alias("_s"))


def current_rows(cand: DataFrame, runs: DataFrame, key: str, first_run: int, last_run: int,
                 open_keys: DataFrame | None = None) -> DataFrame:
    """A key's best visible row (``_cur``, NULL when none is) at each run where it can change.

    Those are the runs that bring rows of the key, the full refreshes that hide older ones, and
    ``first_run`` for keys that had rows before it or are among ``open_keys``.
    """
    in_step = (F.col("_run") >= first_run) & (F.col("_run") <= last_run)
    run_info = F.broadcast(runs.select("_run", "_epoch", "_r"))
    cand = cand.where(F.col("_run") <= last_run)
    starts = runs.groupBy("_epoch").agg(F.min("_run").alias("_f"))
    expiry = (cand.where(F.col("_epoch").isNotNull()).select(key, (F.col("_epoch") + 1).alias("_next"))
              .distinct().join(F.broadcast(starts), F.col("_next") == F.col("_epoch"))
              .select(key, F.col("_f").alias("_run")).where(in_step))
    start = cand.where(F.col("_run") < first_run).select(key).distinct()
    if open_keys is not None:
        start = open_keys.select(key).distinct().unionByName(start).distinct()
    events = (cand.where(in_step).select(key, "_run").unionByName(expiry)
              .unionByName(start.select(key, F.lit(first_run).alias("_run"))).distinct().join(run_info, "_run"))
    marks = events.select(key, "_run", "_epoch", F.lit(None).cast(cand.schema["_s"].dataType).alias("_s"),
                          F.lit(1).alias("_ev"))
    seq = cand.withColumn("_ev", F.lit(0)).unionByName(marks.select(*cand.columns, "_ev")).repartition(key)
    upto = (Window.unboundedPreceding, Window.currentRow)
    placed = F.max(F.when(F.col("_epoch").isNotNull(), F.col("_s"))).over(
        Window.partitionBy(key, "_epoch").orderBy("_run", "_ev").rowsBetween(*upto))
    unplaced = F.max(F.when(F.col("_epoch").isNull(), F.col("_s"))).over(
        Window.partitionBy(key).orderBy("_run", "_ev").rowsBetween(*upto))
    return (seq.withColumn("_cur", F.greatest(placed, unplaced)).where(F.col("_ev") == 1)
            .select(key, "_run", "_cur").join(run_info, "_run"))


def replay(history: DataFrame, rows: DataFrame | None, runs: DataFrame, key: str, tracked: Sequence[str],
           first_run: int, last_run: int, cumulative: bool = True, close_missing: bool = True,
           cand: DataFrame | None = None, keep: Callable[[DataFrame, str], DataFrame] | None = None,
           known: bool = False) -> DataFrame:
    """History after applying runs ``first_run .. last_run`` in order.

    ``rows``: cleaned candidate rows (the staged columns) with ``_run`` (index of
    the run from which the row is visible) and ``_epoch`` (the visibility
    window of a placed row; NULL for a row that never expires).
    ``runs``: ``_run``, ``_epoch`` and ``_r`` (run time) of every run (one row per run).
    With ``cumulative`` the current row at a run is the best row visible then
    (rows of earlier runs of the same epoch included); without it, only the
    rows of that run.  ``close_missing`` closes keys absent from a run.
    With ``known``, ``history`` has a column ``known_from``, which new versions get from
    their run, and ``_closed`` tells when the run that closed a version started.
    """
    cols = [c for c in history.columns if c not in ("scd_id", "valid_from", "valid_to", "known_from")]
    if cand is None:
        cand = candidates(rows, key, cols)
    h_open = history.where(F.col("valid_to").isNull())
    if cumulative:
        cur = current_rows(cand, runs, key, first_run, last_run, h_open)
    else:
        in_step = (F.col("_run") >= first_run) & (F.col("_run") <= last_run)
        run_info = F.broadcast(runs.select("_run", "_epoch", "_r"))
        cur = cand.where(in_step).select(key, "_run", F.col("_s").alias("_cur")).join(run_info, "_run")

    w = Window.partitionBy(key).orderBy("_run")
    ev = (cur.withColumn("_prev", F.lag("_cur").over(w))
          .withColumn("_i", F.row_number().over(w)))
    if keep is not None:
        ev = keep(ev, "events")

    info = history.groupBy(key).agg(
        F.max(F.greatest("valid_from", "valid_to")).alias("_hmax"),
        F.count_if(F.col("valid_to").isNull()).alias("_open_n"))
    first = ev.where(F.col("_i") == 1).select(key, F.col("_cur").alias("_first"))
    h_cmp = h_open.join(first, key, "left")
    h_cmp = h_cmp.withColumn("_hdiff", F.col("_first").isNotNull() & ~_same_tracked("_first", None, tracked))
    any_diff = h_cmp.groupBy(key).agg(F.max(F.col("_hdiff").cast("int")).alias("_any_diff"))

    present = F.col("_cur").isNotNull()
    prev_present = F.col("_prev").isNotNull()
    changed = ~_same_tracked("_cur", "_prev", tracked)
    open_n = F.coalesce(F.col("_open_n"), F.lit(0))
    first_eff = F.when(present, (open_n == 0) | (F.coalesce(F.col("_any_diff"), F.lit(0)) == 1)) \
                 .otherwise(F.lit(close_missing) & (open_n > 0))
    later_eff = F.when(present, ~prev_present | changed).otherwise(F.lit(close_missing) & prev_present)
    ev = (ev.join(info, key, "left").join(any_diff, key, "left")
          .withColumn("_eff", F.when(F.col("_i") == 1, first_eff).otherwise(later_eff))
          .where(F.col("_eff")))

    v = F.when(present, F.coalesce(F.col("_cur.updated_at"), F.col("_r"))).otherwise(F.col("_r"))
    ew = Window.partitionBy(key).orderBy("_run")
    eff = (ev.withColumn("_v", v)
           .withColumn("_b", F.greatest(F.col("_hmax"), F.max("_v").over(ew.rowsBetween(Window.unboundedPreceding,
                                                                                         Window.currentRow))))
           .withColumn("_bound", F.when(present, F.col("_b")).otherwise(F.col("_r")))
           .withColumn("_next", F.lead("_bound").over(ew))
           .withColumn("_closed", F.lead("_r").over(ew))
           .withColumn("_n", F.row_number().over(ew)))
    if keep is not None:
        eff = keep(eff, "effective")

    inserts = eff.where(present).select(
        key, *[F.col(f"_cur.{c}").alias(c) for c in cols if c != key],
        version_id(key, F.col("_b"), F.col("_r")).alias("scd_id"),
        F.col("_b").alias("valid_from"), F.col("_next").alias("valid_to"), F.col("_r").alias("known_from"), "_closed")

    first_applied = eff.where(F.col("_i") == 1).select(key, F.lit(1).alias("_first_eff"))
    bounds = eff.select(key, F.col("_n").alias("_k"), F.col("_bound").alias("_close"), F.col("_r").alias("_closed"))
    stays = (F.coalesce(F.col("_first_eff"), F.lit(0)) == 1) & F.col("_first").isNotNull() & ~F.col("_hdiff")
    closed_open = (h_cmp.join(first_applied, key, "left")
                   .withColumn("_k", F.when(stays, 2).otherwise(1))
                   .join(bounds, [key, "_k"], "left")
                   .withColumn("valid_to", F.col("_close")))
    out_cols = history.columns + ["_closed"] * known
    untouched = history.where(F.col("valid_to").isNotNull()).withColumn("_closed", F.lit(None).cast("timestamp"))
    return (untouched.select(*out_cols)
            .unionByName(closed_open.select(*out_cols))
            .unionByName(inserts.select(*out_cols)))
