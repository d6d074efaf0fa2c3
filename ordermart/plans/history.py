"""Customer and product history and the dimensions built from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.scd2 import scd2
from ordermart.schemas import CUSTOMERS, PRODUCTS, Entity, history_columns

BEGIN_OF_TIME = "1900-01-01 00:00:00"
END_OF_TIME = "9999-12-31 00:00:00"


def snapshot(entity: Entity, history: DataFrame, staged: DataFrame, run_ts: Column,
             close_missing: bool = True) -> DataFrame:
    """One snapshot run of ``staged`` (one row per key) into ``history``."""
    cols = history_columns(entity)
    return scd2(history.select(*cols), staged.select(*entity.staged_columns), entity.key,
                entity.tracked, run_ts, close_missing=close_missing).select(*cols)


def snapshot_customers(history: DataFrame, stg_customers: DataFrame, run_ts: Column,
                       close_missing: bool = True) -> DataFrame:
    return snapshot(CUSTOMERS, history, stg_customers, run_ts, close_missing)


def snapshot_products(history: DataFrame, stg_products: DataFrame, run_ts: Column,
                      close_missing: bool = True) -> DataFrame:
    return snapshot(PRODUCTS, history, stg_products, run_ts, close_missing)


def number_versions(history: DataFrame, key: str, name: str) -> DataFrame:
    """Number each key's versions from 1 by start, then end (NULL last), then updated_at."""
    w = Window.partitionBy(key).orderBy(
        F.col("valid_from").asc_nulls_last(), F.col("valid_to").asc_nulls_last(),
        F.col("updated_at").asc_nulls_last(), F.col("scd_id").asc_nulls_last())
    return history.withColumn(name, F.row_number().over(w).cast("bigint"))


def dimension(entity: Entity, history: DataFrame) -> DataFrame:
    """Every history version with its number, open-ended bounds and a current flag."""
    stem = entity.key[: -len("_id")]
    sk, num = f"{stem}_version_sk", f"{stem}_version_number"
    numbered = number_versions(history, entity.key, num)
    return numbered.select(
        F.col("scd_id").alias(sk),
        *entity.staged_columns,
        F.when(F.col(num) == 1, F.to_timestamp(F.lit(BEGIN_OF_TIME))).otherwise(F.col("valid_from")).alias("valid_from"),
        F.coalesce(F.col("valid_to"), F.to_timestamp(F.lit(END_OF_TIME))).alias("valid_to"),
        F.col("valid_to").isNull().alias("is_current"),
        F.col(num),
    )


def dim_customer(history: DataFrame) -> DataFrame:
    return dimension(CUSTOMERS, history)


def dim_product(history: DataFrame) -> DataFrame:
    return dimension(PRODUCTS, history)


def run_table(load_runs: DataFrame) -> DataFrame:
    """Succeeded runs numbered by start time, with their visibility window (epoch).

    A full refresh opens a new epoch; rows landed before it stop being visible.
    ``_until`` is when the next run of any status started.
    The table has one row per landing run, so it is small enough to broadcast
    and to number with a single ordered window.
    """
    w = Window.orderBy("started_at", "batch_id")
    ok = load_runs.withColumn("_until", F.lead("started_at").over(w)).where(F.col("run_status") == "succeeded")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ok.select(
        "batch_id", F.col("started_at").alias("_r"), "_until",
        F.row_number().over(w).alias("_run"),
        F.sum(F.when(F.col("load_mode") == "full_refresh", 1).otherwise(0)).over(upto).alias("_epoch"))


def placed(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw rows with the run from which each is visible (``_run``) and its epoch.

    A row of a succeeded batch is visible from that run until the next full
    refresh.  A row without a batch id cannot be placed in a batch; it is
    visible from the first run after which no other had started when it was ingested
    (without a time: from the last run), and never expires.
    Rows of failed or unknown batches are never visible.
    """
    # A day landed twice has two runs of one id; its rows belong to the later one.
    once = runs.groupBy("batch_id").agg(F.max(F.struct("_run", "_epoch")).alias("_at")).select("batch_id", "_at.*")
    batched = rows.where(F.col("batch_id").isNotNull()).join(F.broadcast(once), "batch_id")
    lone = rows.where(F.col("batch_id").isNull())
    run_type, epoch_type = batched.schema["_run"].dataType, batched.schema["_epoch"].dataType
    # One value per landing run.
    ends = [r[0] for r in runs.orderBy("_run").select("_until").collect()]
    ended = F.array(*[F.lit(e) for e in ends[:-1]]).cast("array<timestamp>")
    run_of = F.when(F.col("ingested_at").isNull(), F.lit(max(len(ends), 1))).otherwise(
        F.size(F.filter(ended, lambda e: e <= F.col("ingested_at"))) + 1)
    lone = lone.select(*lone.columns, run_of.cast(run_type).alias("_run"))
    lone = lone.withColumn("_epoch", F.lit(None).cast(epoch_type))
    return batched.unionByName(lone)


def replay_rows(entity: Entity, raw: DataFrame, runs: DataFrame, cleaner) -> DataFrame:
    """Cleaned raw rows with a key, each with the run from which it is visible and its epoch (see ``placed``)."""
    cleaned = cleaner(raw, keep=("batch_id",)).where(F.col(entity.key).isNotNull())
    return placed(cleaned, runs).drop("batch_id")


def known_states(replayed: DataFrame) -> DataFrame:
    """One row per state of a version, from a replay that knows its runs (``known_from``, ``_closed``).

    A version that a run closed was known as open until then (``known_to``) and as closed from then on.
    """
    cols = [c for c in replayed.columns if c not in ("valid_to", "known_from", "_closed")]
    never = F.lit(None).cast("timestamp")

    def state(valid_to: Column, known_from: Column, known_to: Column) -> Column:
        return F.struct(valid_to.alias("valid_to"), known_from.alias("known_from"), known_to.alias("known_to"))

    to, since, closed = F.col("valid_to"), F.col("known_from"), F.col("_closed")
    states = F.when(closed.isNull(), F.array(state(to, since, never))).otherwise(
        F.array(state(never, since, closed), state(to, closed, never)))
    return replayed.select(*cols, F.explode(states).alias("_state")).select(*cols, "_state.*")


def as_known(states: DataFrame, at: Column | None = None) -> DataFrame:
    """The history as it was known after the run that started at ``at``; by default, after the last."""
    later = F.col("known_to").isNull()
    if at is not None:
        later = (F.col("known_from").isNull() | (F.col("known_from") <= at)) & (later | (F.col("known_to") > at))
    return states.where(later).drop("known_from", "known_to")
