"""Business marts and reports over the facts.

Only recognised orders (paid, shipped, completed) count as revenue.  Sums are
exact decimals; mart sums are cast back to money and fail the job when a value
does not fit, report sums stay wide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.schemas import MONEY, RECOGNISED_STATUSES, WIDE_MONEY

UNKNOWN = "unknown"


def recognised(df: DataFrame, status: str = "order_status") -> DataFrame:
    """Rows whose order counts as revenue; a NULL status does not."""
    return df.where(F.col(status).isin(list(RECOGNISED_STATUSES)))


def average(total: Column, count: Column, dtype=MONEY) -> Column:
    """total / count rounded half up to cents; NULL when count is 0."""
    return F.round(F.try_divide(total, count), 2).cast(dtype)


def version_attributes(dim: DataFrame, sk: str, columns: dict[str, str]) -> DataFrame:
    """One row per version key with the given attributes renamed (``{source: alias}``).

    A history with exactly repeated versions repeats their key; reading one row
    per key keeps lookups from multiplying fact rows.
    """
    picked = dim.where(F.col(sk).isNotNull()).groupBy(F.col(sk).alias("_sk")).agg(
        F.max(F.struct(*[F.col(c).alias(a) for c, a in columns.items()])).alias("_a"))
    return picked.select("_sk", *[F.col(f"_a.{a}").alias(a) for a in columns.values()])


def daily_revenue(fct_orders: DataFrame) -> DataFrame:
    """Per order day: orders, buyers, gross (subtotal) and net (total) revenue, average order value.

    order_id is the key of the order facts, so counting it counts distinct orders
    without a second distinct aggregate.
    """
    agg = recognised(fct_orders).groupBy("order_date").agg(
        F.count("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("subtotal").cast(MONEY).alias("gross_revenue"),
        F.sum("total_amount").cast(MONEY).alias("net_revenue"),
    )
    return agg.select("order_date", "order_count", "customer_count", "gross_revenue", "net_revenue",
                      average(F.col("net_revenue"), F.col("order_count")).alias("avg_order_value"))


def product_sales(fct_order_items: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units, orders and line revenue per product and the name and category it had when sold.

    Lines are summed per version before versions get their names, so few rows are joined.  An order has one
    day and so one version of a product: orders of different versions are different ones.
    """
    attrs = version_attributes(dim_product, "product_version_sk", {"product_name": "_name", "category": "_cat"})
    sold = recognised(fct_order_items).groupBy("product_id", "product_version_sk").agg(
        F.sum("quantity").alias("_units"), F.count_distinct("order_id").alias("_orders"), F.sum("line_amount").alias("_revenue"))
    named = sold.join(attrs, sold["product_version_sk"] == attrs["_sk"], "left")
    return (named.groupBy("product_id",
                          F.coalesce("_name", F.lit(UNKNOWN)).alias("product_name"),
                          F.coalesce("_cat", F.lit(UNKNOWN)).alias("category"))
            .agg(F.sum("_units").cast("int").alias("units_sold"),
                 F.sum("_orders").alias("order_count"),
                 F.sum("_revenue").cast(MONEY).alias("revenue")))


def retention(fct_orders: DataFrame, repeat_at: int = 2) -> DataFrame:
    """Per customer with a recognised order: first and last day, orders, revenue, repeat flag."""
    agg = recognised(fct_orders).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").cast(MONEY).alias("total_revenue"),
    )
    return agg.withColumn("is_repeat_customer", F.col("total_orders") >= repeat_at)


def churn(retention_mart: DataFrame, thresholds: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Days from each customer's last order to the latest order in the mart, with churn flags."""
    as_of_day = retention_mart.select(F.max("last_order_date")).scalar()
    days = F.datediff(as_of_day, F.col("last_order_date")).cast("int")
    flags = [F.coalesce(F.col("days_since_last_order") > t, F.lit(False)).alias(f"churn_flag_{t}d")
             for t in thresholds]
    return (retention_mart.withColumn("days_since_last_order", days)
            .select("customer_id", "last_order_date", "days_since_last_order", *flags,
                    F.col("total_orders").alias("lifetime_orders"),
                    F.col("total_revenue").alias("lifetime_revenue")))


def monthly_revenue(fct_orders: DataFrame) -> DataFrame:
    """Recognised revenue per calendar month; buyers are counted per month, not summed from days."""
    rec = recognised(fct_orders).where(F.col("order_date").isNotNull())
    agg = rec.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("subtotal").cast(WIDE_MONEY).alias("gross_revenue"),
        F.sum("total_amount").cast(WIDE_MONEY).alias("net_revenue"),
    )
    return agg.withColumn("avg_order_value", average(F.col("net_revenue"), F.col("order_count"), WIDE_MONEY))


def _ranked(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """Top ``k`` rows by ``order`` with their rank; a global top-k keeps k rows per task before merging."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_products(product_sales_mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most revenue over all names and categories they had."""
    per = product_sales_mart.groupBy("product_id").agg(
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        F.sum("revenue").cast(WIDE_MONEY).alias("revenue"))
    ranked = _ranked(per, k, [F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()])
    return ranked.select("rank", "product_id", "units_sold", "revenue")


def top_categories(product_sales_mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories (as they were when sold) with the most revenue."""
    per = product_sales_mart.groupBy("category").agg(
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        F.sum("revenue").cast(WIDE_MONEY).alias("revenue"))
    ranked = _ranked(per, k, [F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last()])
    return ranked.select("rank", "category", "units_sold", "revenue")


def new_vs_returning(fct_orders: DataFrame, retention_mart: DataFrame) -> DataFrame:
    """Buyers per month, new when their first recognised order falls in that month."""
    rec = (recognised(fct_orders)
           .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
           .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    first = retention_mart.select("customer_id", F.trunc("first_order_date", "month").alias("_first_month"))
    tagged = rec.join(first, "customer_id", "left")
    agg = tagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_first_month") == F.col("month")).alias("new_buyers"))
    return agg.select("month", "buyers", "new_buyers",
                      (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers"))


def cohort_revenue(fct_orders: DataFrame, retention_mart: DataFrame) -> DataFrame:
    """Recognised orders by cohort (month of a customer's first recognised order) and months since it."""
    rec = recognised(fct_orders).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    first = retention_mart.select("customer_id", F.trunc("first_order_date", "month").alias("cohort_month"))
    tagged = rec.join(first, "customer_id").withColumn("_month", F.trunc("order_date", "month"))
    age = F.months_between("_month", "cohort_month").cast("int")
    return tagged.groupBy("cohort_month", age.alias("months_since_first")).agg(
        F.count_distinct("customer_id").alias("buyers"),
        F.count("order_id").alias("orders"),
        F.sum("total_amount").cast(WIDE_MONEY).alias("net_revenue"))


def buyer_sketches(orders: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per order day a HyperLogLog sketch of its recognised buyers (16 KB at most, error below 1%)."""
    known = recognised(orders).where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return known.groupBy("order_date").agg(F.hll_sketch_agg("customer_id", lg_k).alias("buyers"))


def active_buyers(sketches: DataFrame, periods: Sequence[int] = (30, 60, 90)) -> DataFrame:
    """Per order day, buyers up to it and within each period of days before it, from daily sketches alone.

    The window has one row for each day with orders, however many orders there are.
    """
    by_day = Window.orderBy(F.unix_date("order_date"))

    def distinct(frame) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("buyers").over(frame)).cast("double")

    return sketches.select("order_date", distinct(by_day.rangeBetween(Window.unboundedPreceding, 0)).alias("buyers_to_date"),
                           *[distinct(by_day.rangeBetween(-n, 0)).alias(f"active_{n}d") for n in periods])
