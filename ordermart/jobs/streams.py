"""Streaming jobs, each run to the end of the available data (``availableNow``) and resumable
from its checkpoint.  Each returns its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.jobs.common import tables
from ordermart.operators.visibility import run_marks
from ordermart.plans.marts import daily_revenue
from ordermart.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS
from ordermart.session import new_run_dir
from ordermart.sources import landing
from ordermart.sources.landing import read_written
from ordermart.streaming import customers as stream_customers
from ordermart.streaming.orders import OrderStream
from ordermart.streaming.product_sales import ProductSales, both
from ordermart.streaming.sources import run_available, stream_parquet
from ordermart.streaming.state import newest, staged_changes


def _raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _order_stream(spark: SparkSession, root: str, base: str, max_files_per_trigger: int | None) -> tuple[DataFrame, OrderStream]:
    t = tables(spark, root)
    stream = stream_parquet(spark, _raw_path(root, "raw_orders"), t.raw(ORDERS).schema, max_files_per_trigger)
    return stream, OrderStream(spark, base, run_marks(t.load_runs))


def stream_latest_orders(spark: SparkSession, root: str, base: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep staged orders current from appended raw order rows."""
    base = base or new_run_dir(spark, "stream_latest_orders")
    stream, state = _order_stream(spark, root, base, max_files_per_trigger)

    def apply(batch: DataFrame, epoch: int) -> None:
        state.take_orders(batch, epoch)

    run_available(stream.writeStream.foreachBatch(apply), f"{base}/_checkpoint")
    rows = state.orders.changes()
    if rows is None:
        rows = staged_changes(tables(spark, root).raw(ORDERS).limit(0), ORDERS, state.marks)
    return newest(rows, ORDERS).select(*ORDERS.staged_columns)


def stream_daily_revenue(spark: SparkSession, root: str, base: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain daily revenue from appended raw order rows, taking changed orders off their old day."""
    base = base or new_run_dir(spark, "stream_daily_revenue")
    stream, state = _order_stream(spark, root, base, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(state.take_revenue), f"{base}/_checkpoint")
    daily = state.daily_revenue()
    if daily is None:
        return daily_revenue(staged_changes(tables(spark, root).raw(ORDERS).limit(0), ORDERS, state.marks))
    return daily


def stream_product_sales(spark: SparkSession, root: str, base: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep units, orders and revenue per product current from appended raw orders and order lines."""
    t = tables(spark, root)
    base = base or new_run_dir(spark, "stream_product_sales")
    orders, lines = (stream_parquet(spark, _raw_path(root, e.raw_table), t.raw(e).schema, max_files_per_trigger) for e in (ORDERS, ORDER_ITEMS))
    sales = ProductSales(spark, base, run_marks(t.load_runs))
    run_available(both(orders, lines).writeStream.foreachBatch(sales.apply), f"{base}/_checkpoint")
    found = sales.current()
    if found is None:
        return spark.createDataFrame([], "product_id string, units_sold bigint, order_count bigint, revenue decimal(22,2)")
    return found


def stream_land_pages(spark: SparkSession, root: str, base: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Land API pages as they arrive; batches are recorded once all available pages are landed."""
    t = tables(spark, root)
    base = base or new_run_dir(spark, "stream_land_pages")
    log = t.load_runs
    stream = stream_parquet(spark, _raw_path(root, "api_pages"), t.api_pages.schema, max_files_per_trigger)

    def apply(batch: DataFrame, epoch: int) -> None:
        landing.land_records(batch, base, log, epoch=epoch)

    run_available(stream.writeStream.foreachBatch(apply), f"{base}/_checkpoint")
    if read_written(spark, f"{base}/_seen") is None:
        return spark.createDataFrame([], "dataset string, batch_id string, rows_appended bigint, "
                                         "rows_quarantined bigint")
    landing.record_landed(spark, base, log)
    return landing.landing_summary(spark, base)


def stream_customer_snapshot(spark: SparkSession, root: str, base: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Extend customer history from landed customer batches in run order, however they arrive, never closing absent keys."""
    t = tables(spark, root)
    base = base or new_run_dir(spark, "stream_customer_snapshot")
    stream = stream_parquet(spark, _raw_path(root, "raw_customers"), t.raw(CUSTOMERS).schema,
                            max_files_per_trigger)
    history, load_runs = t.history(CUSTOMERS), t.load_runs

    def apply(batch: DataFrame, epoch: int) -> None:
        stream_customers.extend(batch, epoch, base, history, load_runs)

    run_available(stream.writeStream.foreachBatch(apply), f"{base}/_checkpoint")
    return stream_customers.current(spark, base, history)
