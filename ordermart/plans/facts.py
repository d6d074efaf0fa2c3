"""Order and order-line facts with the customer and product versions at order day.

Facts look history up at 00:00 UTC of the order day, so an order placed after
a same-day change still sees the old version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import apart, as_of, hot_keys
from ordermart.schemas import MONEY

ORDER_FACT_COLUMNS = (
    "order_id", "customer_id", "customer_version_sk", "order_date", "order_status", "payment_method",
    "shipping_city", "shipping_country", "subtotal", "discount_amount", "shipping_fee", "total_amount",
    "order_created_at", "order_updated_at", "ingested_at",
)

ITEM_FACT_COLUMNS = (
    "order_item_id", "order_id", "customer_id", "customer_version_sk", "product_id", "product_version_sk",
    "order_date", "order_status", "payment_method", "shipping_city", "shipping_country", "quantity",
    "sold_unit_price", "item_discount_amount", "line_amount", "product_unit_price_at_order",
    "product_cost_at_order", "estimated_cost_amount", "estimated_gross_margin_amount",
    "order_item_created_at", "order_item_updated_at", "ingested_at",
)


def order_facts(stg_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every staged order (any status) with the customer version in force at midnight of its day."""
    probe = stg_orders.withColumn("_at", F.to_timestamp("order_date"))
    joined = as_of(probe, dim_customer, key="customer_id", at="_at", fact_key="order_id",
                   take={"customer_version_sk": "customer_version_sk"}, rank="customer_version_number")
    return joined.select(
        "order_id", "customer_id", "customer_version_sk", "order_date", "order_status", "payment_method",
        "shipping_city", "shipping_country", "subtotal", "discount_amount", "shipping_fee", "total_amount",
        F.col("created_at").alias("order_created_at"), F.col("updated_at").alias("order_updated_at"),
        "ingested_at",
    )


def with_margin(items: DataFrame) -> DataFrame:
    """Estimated cost (quantity x cost at order) and gross margin (line amount - cost)."""
    cost = (F.col("quantity") * F.col("product_cost_at_order")).cast(MONEY)
    return (items.withColumn("estimated_cost_amount", cost)
            .withColumn("estimated_gross_margin_amount",
                        (F.col("line_amount") - F.col("estimated_cost_amount")).cast(MONEY)))


HOT_PRODUCT_SHARE = 0.02


def item_facts(stg_order_items: DataFrame, fct_orders: DataFrame, dim_product: DataFrame,
               hot_share: float | None = HOT_PRODUCT_SHARE) -> DataFrame:
    """Every staged line with its order header, both version keys, list price, cost and margin.

    Lines whose order is missing keep NULL header columns and get no product
    version (there is no order day to look it up at).  A few products can hold
    a large share of all lines; the versions of products above ``hot_share`` of
    the lines are broadcast in the version lookup.
    """
    header = fct_orders.select(
        F.col("order_id").alias("_oid"), "customer_id", "customer_version_sk", "order_date", "order_status",
        "payment_method", "shipping_city", "shipping_country")
    lines = stg_order_items.join(header, apart(stg_order_items["order_id"], ["order_item_id"]) == header["_oid"], "left").drop("_oid")
    probe = lines.withColumn("_at", F.to_timestamp("order_date"))
    hot = hot_keys(stg_order_items, "product_id", hot_share) if hot_share else None
    joined = as_of(probe, dim_product, key="product_id", at="_at", fact_key="order_item_id",
                   take={"product_version_sk": "product_version_sk", "unit_price": "product_unit_price_at_order",
                         "cost": "product_cost_at_order"},
                   rank="product_version_number", hot=hot)
    facts = with_margin(
        joined.withColumnRenamed("unit_price", "sold_unit_price")
        .withColumnRenamed("discount_amount", "item_discount_amount")
        .withColumnRenamed("created_at", "order_item_created_at")
        .withColumnRenamed("updated_at", "order_item_updated_at"))
    return facts.select(*ITEM_FACT_COLUMNS)
