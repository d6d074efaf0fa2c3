"""Profiles, lookups, filters and history reports over staging and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.jobs.common import models, tables
from ordermart.operators import filters
from ordermart.operators.joins import orphans
from ordermart.operators.quality import union_all
from ordermart.operators.ranking import positions, top_k
from ordermart.plans import reports, staging
from ordermart.schemas import CUSTOMERS, PRODUCTS

DEFAULT_CUSTOMER = "CUST0000000001"
DEFAULT_PRODUCT = "PROD0000000001"


def staging_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each staged entity."""
    m = models(spark, root)
    return union_all(m.staged(e).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(f"stg_{e}").alias("model"), "row_count")
                     for e in ("customers", "products", "orders", "order_items"))


def status_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows per customer, product and order status, largest first, NULL as a value."""
    m = models(spark, root)
    counts = union_all(
        m.staged(e).groupBy(F.col(c).alias("status")).count().select(F.lit(e).alias("entity"), "status",
                                                                        F.col("count").alias("row_count"))
        for e, c in (("customers", "customer_status"), ("products", "product_status"), ("orders", "order_status")))
    w = Window.partitionBy("entity").orderBy(F.col("row_count").desc(), F.col("status").asc_nulls_last())
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Order-line keys (trimmed) seen in more than one visible raw row."""
    visible = models(spark, root).visible("order_items")
    key = F.trim(F.col("order_item_id"))
    return (visible.where(key != "").groupBy(key.alias("order_item_id")).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def line_mismatch_sample(spark: SparkSession, root: str, tolerance: str = "0.01", n: int = 20) -> DataFrame:
    """The first staged lines (by id) whose stated amount differs from the recomputed one."""
    items = models(spark, root).staged("order_items")
    off = items.where(F.abs(F.col("line_amount_diff")) > F.lit(tolerance).cast("decimal(3,2)"))
    page = top_k(off, [F.col("order_item_id").asc()], n)
    return page.select("position", "order_item_id", "quantity", "unit_price", "discount_amount", "line_amount",
                       "calculated_line_amount", "line_amount_diff")


def newest_raw_row(spark: SparkSession, root: str, product_id: str = DEFAULT_PRODUCT) -> DataFrame:
    """The newest visible raw row of one product, as landed."""
    visible = models(spark, root).visible("products")
    return staging.newest_raw_rows(visible, PRODUCTS, [product_id])


def page_slice(spark: SparkSession, root: str, status: str = "active", limit: int = 50,
               offset: int = 100) -> DataFrame:
    """One limit/offset page of filtered customers in id order, with total, limit, offset and returned."""
    return filters.page(filters.filter_customers(models(spark, root).staged("customers"), status=status),
                        "customer_id", limit=limit, offset=offset)


def filter_changed_since(spark: SparkSession, root: str, ts: str | None = "2025-12-01T01:00:00+01:00") -> DataFrame:
    """Staged orders changed at or after an ISO-8601 instant."""
    return filters.changed_since(models(spark, root).staged("orders"), ts)


def filter_customers(spark: SparkSession, root: str, status: str | None = "churned", city: str | None = None,
                     country: str | None = "MARLIIA") -> DataFrame:
    """Staged customers by exact status and case-insensitive city and country."""
    return filters.filter_customers(models(spark, root).staged("customers"), status, city, country)


def filter_products(spark: SparkSession, root: str, category: str | None = "audio", brand: str | None = None,
                    status: str | None = "active") -> DataFrame:
    """Staged products by case-insensitive category and brand and exact status."""
    return filters.filter_products(models(spark, root).staged("products"), category, brand, status)


def filter_orders(spark: SparkSession, root: str, customer_id: str | None = DEFAULT_CUSTOMER,
                  status: str | None = "completed", payment_method: str | None = None) -> DataFrame:
    """Staged orders by exact customer, status and payment method."""
    return filters.filter_orders(models(spark, root).staged("orders"), customer_id, status, payment_method)


def filter_order_items(spark: SparkSession, root: str, order_id: str | None = None,
                       product_id: str | None = DEFAULT_PRODUCT) -> DataFrame:
    """Staged order lines by exact order and product."""
    return filters.filter_order_items(models(spark, root).staged("order_items"), order_id, product_id)


def lookup_current_customer(spark: SparkSession, root: str, customer_id: str = DEFAULT_CUSTOMER) -> DataFrame:
    """The current staged row of one customer."""
    return filters.lookup(models(spark, root).staged("customers"), "customer_id", customer_id)


def key_history(spark: SparkSession, root: str, customer_id: str = DEFAULT_CUSTOMER) -> DataFrame:
    """One customer's versions in time order after the latest snapshot run."""
    snap = models(spark, root).snapshot_table("customers")
    return reports.timeline(snap, "customer_id", customer_id)


def history_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Keys with several open versions, and versions without a start, in the persisted histories."""
    t = tables(spark, root)
    return union_all([reports.history_faults(t.history(CUSTOMERS), "customer_id", "customer_history"),
                      reports.history_faults(t.history(PRODUCTS), "product_id", "product_history")])


def history_version_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers with several versions: count, first and latest start, open versions."""
    summary = reports.version_summary(tables(spark, root).history(CUSTOMERS), "customer_id")
    ranked = positions(summary, [F.col("version_count").desc(), F.col("customer_id").asc()])
    return ranked.select("position", "customer_id", "version_count", "first_version_from", "latest_version_from",
                         "current_version_count")


def current_vs_staging_counts(spark: SparkSession, root: str) -> DataFrame:
    """Open versions after the snapshot beside the staged row count, per entity."""
    m = models(spark, root)
    return union_all(reports.current_counts(m.snapshot_table(e), m.staged_table(e), e)
                     for e in ("customers", "products"))


def hard_deleted_keys(spark: SparkSession, root: str) -> DataFrame:
    """Customers and products whose history is closed because they left the source."""
    m = models(spark, root)
    return union_all(reports.hard_deleted(m.snapshot_table(e), m.staged_table(e), ent.key, e)
                     for e, ent in (("customers", CUSTOMERS), ("products", PRODUCTS)))


def customers_as_of(spark: SparkSession, root: str, at: str = "2025-06-30 00:00:00") -> DataFrame:
    """Every customer's dimension version in force at a given instant."""
    dim = models(spark, root).dim_table("customers")
    return reports.versions_as_of(dim, F.to_timestamp(F.lit(at)))


def product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every list-price change between consecutive product versions."""
    return reports.price_changes(models(spark, root).dim_table("products"))


def customer_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Customer status changes between consecutive versions, per month of the change."""
    return reports.status_transitions(models(spark, root).dim_table("customers"))


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Staged order lines whose order is not among the staged orders."""
    m = models(spark, root)
    return orphans(m.staged("order_items"), m.staged("orders"), "order_id").select(
        "order_item_id", "order_id", "product_id", "line_amount")


def product_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Timeline of every product that changed, naming what changed in each version."""
    return reports.change_history(models(spark, root).dim_table("products"), PRODUCTS)


def late_landing_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per order day, the revenue of orders that landed only after the day's mart was first built."""
    m = models(spark, root)
    return reports.late_landing(m.staged_table("orders"), m.mart_table("mart_daily_revenue"), m.tables.raw("orders"), m.load_runs)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """How often each pair of products is bought in the same order, for offers and bundles."""
    m = models(spark, root)
    return reports.bought_together(m.staged_table("orders"), m.staged_table("order_items"))
