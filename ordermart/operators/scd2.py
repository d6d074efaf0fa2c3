"""Type 2 history: apply one snapshot of the current state to a versioned history.

History rows carry ``valid_from`` / ``valid_to`` (NULL = open) and a version id.
For each key, with tracked columns compared NULL-safe:

* no open version, key in current state: insert the current row, open from B;
* open versions all equal the current row on the tracked columns: nothing
  (untracked columns keep their old values);
* some open version differs: each differing open version is closed at B and
  the current row is inserted open from B;
* open versions but the key left the source: close them at the run time
  (only when ``close_missing``; a partial extract must not close keys).

B is the current row's updated_at (the run time when NULL), raised to the
key's greatest existing bound so that intervals never run backwards.  Closed
rows never change, so re-applying the same snapshot changes nothing.

Only open versions meet the current state in a join; closed versions pass
through untouched, and the per-key bound is a partial aggregate, so a key with
a long history does not concentrate work in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_id(key: str, valid_from: Column, run_ts: Column) -> Column:
    """Deterministic version id: md5 of key, start instant and run instant (microseconds)."""
    return F.md5(F.concat_ws("|", F.col(key), F.unix_micros(valid_from).cast("string"),
                             F.unix_micros(run_ts).cast("string")))


def scd2(history: DataFrame, current: DataFrame, key: str, tracked: Sequence[str], run_ts: Column,
         close_missing: bool = True, id_col: str = "scd_id") -> DataFrame:
    """Return ``history`` after applying ``current`` (one row per key) at ``run_ts``."""
    cols = history.columns
    data_cols = list(current.columns)
    h = history

    info = h.groupBy(key).agg(
        F.max(F.greatest("valid_from", "valid_to")).alias("_hmax"),
        F.count_if(F.col("valid_to").isNull()).alias("_open_n"),
    )
    cur = (current.join(info, key, "left")
           .withColumn("_b", F.greatest(F.coalesce(F.col("updated_at"), run_ts), F.col("_hmax"))))

    probe = cur.select(key, "_b", *[F.col(c).alias(f"_s_{c}") for c in tracked], F.lit(True).alias("_present"))
    open_ = h.where(F.col("valid_to").isNull())
    o = open_.join(probe, key, "left")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in tracked])
    o = o.withColumn("_diff", F.col("_present").isNotNull() & ~same)

    missing_close = run_ts if close_missing else F.lit(None).cast("timestamp")
    new_to = (F.when(F.col("_present").isNull(), missing_close)
              .when(F.col("_diff"), F.col("_b"))
              .otherwise(F.col("valid_to")))
    updated_open = o.withColumn("valid_to", new_to).select(*cols)

    any_diff = o.groupBy(key).agg(F.max(F.col("_diff").cast("int")).alias("_any_diff"))
    inserts = (cur.join(any_diff, key, "left")
               .where((F.coalesce(F.col("_open_n"), F.lit(0)) == 0) | (F.col("_any_diff") == 1))
               .select(*data_cols,
                       version_id(key, F.col("_b"), run_ts).alias(id_col),
                       F.col("_b").alias("valid_from"),
                       F.lit(None).cast("timestamp").alias("valid_to"))
               .select(*cols))

    closed = h.where(F.col("valid_to").isNotNull())
    return closed.unionByName(updated_open).unionByName(inserts)
