"""History over many landing runs: rebuilt from raw in one pass, with the runs that opened and closed each version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.jobs.common import job_tables, tables
from ordermart.operators.scd2_replay import candidates, replay
from ordermart.plans.history import as_known, known_states, replay_rows, run_table
from ordermart.plans.staging import CLEANERS
from ordermart.schemas import CUSTOMERS, PRODUCTS, Entity, history_columns
from ordermart.session import new_run_dir
from ordermart.sources import store
from ordermart.sources.tables import ShopTables


def known_history(shop: ShopTables, entity: Entity, history: DataFrame, base: str) -> DataFrame:
    """Every state of every version with the runs between which it was known, kept under ``base``.

    ``history`` is what was known before the first run.

    All runs not yet applied are applied in one pass.  Each part of the pass is written, so a stopped
    one goes on where it was; once complete, later calls start at the first run landed since.
    """
    spark, cols = shop.spark, list(history_columns(entity))
    last = store.latest_version(spark, f"{base}/states")
    applied = int(last.rsplit("/", 1)[1][1:9]) if last else 0
    runs = run_table(shop.load_runs)
    count = runs.count()
    if last and applied >= count:
        return spark.read.parquet(last)

    def keep(df: DataFrame, name: str) -> DataFrame:
        path = f"{base}/_work/{applied}-{count}/{name}"
        if not store.exists(spark, f"{path}/_SUCCESS"):
            df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    runs = keep(runs, "runs")
    cand = keep(candidates(replay_rows(entity, shop.raw(entity), runs, CLEANERS[entity.name]), entity.key, entity.staged_columns), "candidates")
    never = F.lit(None).cast("timestamp")
    before = spark.read.parquet(last) if last else history.select(*cols, never.alias("known_from"), never.alias("known_to"))
    current = before.where(F.col("known_to").isNull()).drop("known_to")
    after = replay(current, None, runs, entity.key, entity.tracked, applied + 1, count, cand=cand, keep=keep, known=True)
    states = before.where(F.col("known_to").isNotNull()).unionByName(known_states(after)).select(*cols, "known_from", "known_to")
    return spark.read.parquet(store.write_version(states, f"{base}/states", seq=count))


def _known(spark: SparkSession, root: str, entity: Entity, warehouse: str | None) -> DataFrame:
    base = warehouse or new_run_dir(spark, "known_history")
    return known_history(job_tables(spark, root, warehouse), entity, tables(spark, root).history(entity), f"{base}/known_{entity.name}")


def history_as_known(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Customer history with the time each state of a version was known; products get the same table.

    So a past report can be repeated with the history of its day (``plans.history.as_known``).  With the
    same ``warehouse`` folder, only runs landed since the last call are applied.
    """
    _known(spark, root, PRODUCTS, warehouse)
    return _known(spark, root, CUSTOMERS, warehouse)


def replay_customer_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild customer history by applying every succeeded landing run in order.

    With the same ``warehouse`` folder, a later call goes on at the first run not yet applied.
    """
    return as_known(_known(spark, root, CUSTOMERS, warehouse))


def replay_product_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild product history, as ``replay_customer_history`` does for customers."""
    return as_known(_known(spark, root, PRODUCTS, warehouse))
