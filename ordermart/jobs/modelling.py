"""Staging, history, dimension, fact and mart jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.jobs.common import models, publish
from ordermart.operators.sketches import heavy_hitters
from ordermart.plans import marts, reports, staging
from ordermart.schemas import CUSTOMERS, PRODUCTS, Entity, history_columns


def committed_raw_orders(spark: SparkSession, root: str) -> DataFrame:
    """Raw order rows of visible loads (succeeded, since the latest full refresh) plus unplaced rows."""
    return models(spark, root).visible("orders")


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned current state of customers: one row per cleaned id, the newest visible raw row."""
    return models(spark, root).staged("customers")


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned current state of products: one row per cleaned id, the newest visible raw row."""
    return models(spark, root).staged("products")


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned current orders with the order day split from the order instant, one row per cleaned id."""
    return models(spark, root).staged("orders")


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned current order lines with the recomputed line amount and its difference."""
    return models(spark, root).staged("order_items")


def _snapshot(spark: SparkSession, root: str, entity: Entity, warehouse: str | None) -> DataFrame:
    written = publish(spark, root, f"snp_{entity.name}", warehouse)
    return written.select(*history_columns(entity))


def snapshot_customers(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Apply the latest run's snapshot to the customer history and persist it as a new version.

    With the same ``warehouse`` folder, each snapshot goes on from the history that the last one left there.
    """
    return _snapshot(spark, root, CUSTOMERS, warehouse)


def snapshot_products(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Apply the latest run's snapshot to the product history, as ``snapshot_customers`` does for customers."""
    return _snapshot(spark, root, PRODUCTS, warehouse)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: every history version, numbered, with open-ended bounds and a current flag."""
    return models(spark, root).dim_customer


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension: every history version, numbered, with open-ended bounds and a current flag."""
    return models(spark, root).dim_product


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order facts with the customer version in force at midnight of the order day, published as a table."""
    return publish(spark, root, "fct_orders")


def fct_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Line facts with order header, customer and product versions, cost and margin, published as a table."""
    return publish(spark, root, "fct_order_items")


def mart_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per order day over recognised orders, published as a table."""
    return publish(spark, root, "mart_daily_revenue")


def mart_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Units, orders and line revenue per product as named and categorised when sold, published."""
    return publish(spark, root, "mart_top_products")


def mart_customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """First and last order day, orders, revenue and repeat flag per buying customer, published."""
    return publish(spark, root, "mart_customer_retention")


def mart_customer_churn(spark: SparkSession, root: str) -> DataFrame:
    """Days since each customer's last order, to the latest order in the data, with churn flags."""
    return publish(spark, root, "mart_customer_churn")


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Recognised revenue per calendar month, with buyers counted per month."""
    return marts.monthly_revenue(models(spark, root).fct_orders)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the most recognised line revenue."""
    return marts.top_products(models(spark, root).mart_top_products)


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ten categories (as sold) with the most recognised line revenue."""
    return marts.top_categories(models(spark, root).mart_top_products)


def new_vs_returning(spark: SparkSession, root: str) -> DataFrame:
    """Buyers per month split into new (first recognised order that month) and returning."""
    m = models(spark, root)
    return marts.new_vs_returning(m.fct_orders, m.mart_customer_retention)


def revenue_by_city_at_order(spark: SparkSession, root: str) -> DataFrame:
    """Monthly recognised revenue by the customer's city and country on the order day."""
    m = models(spark, root)
    return reports.revenue_by_city(m.fct_orders_table, m.dim_table("customers"))


def category_margin_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly line revenue, estimated cost and gross margin per category at sale time."""
    m = models(spark, root)
    return reports.category_margin(m.fct_order_items_table, m.dim_table("products")).select(
        "month", "category", "revenue", "estimated_cost", "gross_margin", "margin_ratio")


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each payment method's share of recognised orders and revenue per month."""
    return reports.payment_mix(models(spark, root).fct_orders_table)


def order_fulfilment_times(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders per month and hours from placing an order to its first completed record."""
    m = models(spark, root)
    return reports.fulfilment_times(m.staged("orders"), staging.clean_orders(m.visible("orders")))


def order_subtotal_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders whose subtotal does not match the sum of their staged lines."""
    m = models(spark, root)
    return reports.subtotal_reconciliation(m.staged("orders"), m.staged("order_items"))


def approx_daily_buyers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct buyers per day estimated with HyperLogLog++ (relative standard deviation ``rsd``)."""
    rec = marts.recognised(models(spark, root).fct_orders_table)
    return rec.groupBy("order_date").agg(
        F.count("order_id").alias("order_count"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


def active_buyers_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Per order day, estimated buyers so far and in the last 30, 60 and 90 days.

    One sketch of buyers per day is written, from which any period can be counted without reading orders again.
    """
    m = models(spark, root)
    return marts.active_buyers(m.kept_table("buyer_sketches", lambda: marts.buyer_sketches(m.staged_table("orders"))))


def approx_order_value_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of recognised order totals per month (rank error 1/accuracy)."""
    rec = marts.recognised(models(spark, root).fct_orders_table).where(
        F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = rec.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"), q.alias("_q"))
    return agg.select("month", "order_count", *[F.col("_q")[i].cast("double").alias(n)
                                                 for i, n in enumerate(("p50", "p90", "p99"))])


def approx_heavy_products(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Products selling at least 1% of recognised units, with their share."""
    lines = marts.recognised(models(spark, root).fct_order_items_table)
    hh = heavy_hitters(lines, "product_id", "quantity", min_share=min_share)
    return hh.select("product_id", F.col("approx_share").alias("approx_unit_share"))


def customer_cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Recognised buyers, orders and revenue per cohort month and months since the cohort's first order."""
    m = models(spark, root)
    return marts.cohort_revenue(m.fct_orders_table, m.mart_table("mart_customer_retention"))


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How orders move between statuses: consecutive changes across visible raw rows, per (from, to)."""
    return reports.order_status_moves(staging.clean_orders(models(spark, root).visible("orders")))
