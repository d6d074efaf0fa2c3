"""Publishing the shop's models, and catching up on days whose run was missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.jobs.common import catalogue, catalogue_dir, entries, models, tables
from ordermart.operators.quality import union_all
from ordermart.plans.models import LAYERS, ShopModels
from ordermart.schemas import ENTITIES, WIDE_MONEY
from ordermart.session import new_run_dir
from ordermart.sources import landing, store
from ordermart.sources.landing import DATASETS
from ordermart.sources.tables import LandedTables

HISTORIES = ("customers", "products")


def publish_models(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish all models under their layers at once, then read each back by layer and name.

    Returns layer, model, kind (view or table), column_count and row_count.  Views show raw rows landed later;
    tables stay until published again.  ``jobs.common.catalogue`` opens the same catalogue in any session.
    """
    folder = catalogue_dir(spark, root, warehouse)
    published, m = catalogue(spark, folder), models(spark, root, warehouse=warehouse)
    m.write_all()
    published.publish(entries(m, list(LAYERS), warehouse))

    def report(name: str, kind: str) -> DataFrame:
        rows = published.read(LAYERS[name], name)
        return rows.agg(F.lit(LAYERS[name]).alias("layer"), F.lit(name).alias("model"), F.lit(kind).alias("kind"),
                        F.lit(len(rows.columns)).alias("column_count"), F.count(F.lit(1)).alias("row_count"))

    return union_all(report(e.model, e.kind) for e in published.entries())


def _versions(history: DataFrame) -> tuple[int, int]:
    """A history's versions and how many of them are open."""
    return tuple(history.agg(F.count(F.lit(1)), F.count_if(F.col("valid_to").isNull())).first())


def run_day(spark: SparkSession, root: str, warehouse: str, pages: DataFrame, number: int, batch_id: str) -> None:
    """One day's full run on what the day before left in ``warehouse``; its record is written last.

    Whatever a stopped run had written is used or replaced, so running the day again ends in the same tables.
    """
    shop = LandedTables(spark, root, warehouse)
    landing.land_records(pages, warehouse, shop.load_runs)
    landing.record_landed(spark, warehouse, shop.load_runs)
    # Histories as the last finished day left them, even if this day had published its own before it stopped.
    last = store.read_latest(spark, f"{warehouse}/days")
    left = last.orderBy(F.desc("number")).first() if last is not None else None
    before = {n: spark.read.parquet(left[f"{n}_history"]) if left else tables(spark, root).history(n) for n in HISTORIES}
    m = ShopModels(shop, workdir=f"{warehouse}/models/{batch_id}", reuse=True, histories=before)
    m.write_all()
    catalogue(spark, shop.catalogue_folder).publish(entries(m, list(LAYERS), warehouse))
    landed = union_all(shop.raw(n).where(F.col("batch_id") == batch_id).select("batch_id") for n in DATASETS).count()
    row = {"number": number, "batch_id": batch_id, "rows_landed": landed}
    for n in HISTORIES:
        # A snapshot adds open versions and closes others; it never removes one.
        (all_before, open_before), (all_now, open_now) = _versions(before[n]), _versions(m.snapshot_table(n))
        opened = all_now - all_before
        row |= {f"{n[:-1]}_versions_opened": opened, f"{n[:-1]}_versions_closed": open_before + opened - open_now,
                f"{n}_history": m.written(f"snp_{n}")}
    mart = m.mart_table("mart_daily_revenue").agg(F.sum("order_count").alias("order_count"), F.sum("net_revenue").cast(WIDE_MONEY).alias("net_revenue"))
    done = mart.select(*[F.lit(value).alias(name) for name, value in row.items()], F.coalesce("order_count", F.lit(0)).alias("order_count"), "net_revenue")
    store.write_version(done if last is None else last.unionByName(done), f"{warehouse}/days", seq=number)


def catch_up_days(spark: SparkSession, root: str, warehouse: str | None = None, last_day: int | None = None) -> DataFrame:
    """Run every day of pending pages in order: land, snapshot, and rebuild dimensions, facts and marts.

    Each day builds on the tables and histories that the day before left in ``warehouse``, and counts as done
    once all of it is written.  A call with the same folder goes on at the first day not done.
    ``last_day`` stops after so many days.  Returns one row per day done: rows landed, versions opened and closed,
    orders and net revenue of the day's mart.
    """
    warehouse = warehouse or new_run_dir(spark, "catch_up_days")
    pages = landing.with_batch(tables(spark, root).api_pages)
    # One value for each missed day.
    days = [r["batch_id"] for r in pages.select("batch_id").distinct().orderBy("batch_id").collect()]
    done = store.read_latest(spark, f"{warehouse}/days")
    finished = {r["batch_id"] for r in done.select("batch_id").collect()} if done is not None else set()
    for number, batch_id in enumerate(days[:last_day], 1):
        if batch_id not in finished:
            mine = pages.where(F.col("batch_id") == batch_id).drop("batch_id", "_landed_at")
            run_day(spark, root, warehouse, mine, number, batch_id)
    columns = ("batch_id string", "rows_landed bigint", *(f"{ENTITIES[n].name[:-1]}_versions_{what} bigint" for n in HISTORIES for what in ("opened", "closed")),
               "order_count bigint", "net_revenue decimal(22,2)")
    done = store.read_latest(spark, f"{warehouse}/days")
    if done is None:
        return spark.createDataFrame([], ", ".join(columns))
    return done.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in columns])
