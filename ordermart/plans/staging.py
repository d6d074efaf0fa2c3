"""Staging: cleaned current state of each entity, one row per cleaned key.

Each stage cleans the raw columns, drops rows without a key and keeps the
newest row per key (latest updated_at, then ingested_at, NULL oldest, then the
remaining output columns, greatest first), so row order and exact repeats in
raw never change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.clean import clean_email, clean_enum, clean_text, money
from ordermart.operators.dedup import latest
from ordermart.schemas import (
    CUSTOMER_STATUSES, CUSTOMERS, LINE_MONEY, ORDER_ITEMS, ORDER_STATUSES, ORDERS,
    PAYMENT_METHODS, PRODUCT_STATUSES, PRODUCTS, Entity,
)


def _newest(df: DataFrame, entity: Entity) -> DataFrame:
    return latest(df, entity.key).select(*entity.staged_columns)


def clean_customers(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        clean_text("customer_id").alias("customer_id"),
        clean_text("customer_name").alias("customer_name"),
        clean_email("email").alias("email"),
        clean_text("phone").alias("phone"),
        clean_text("city").alias("city"),
        clean_text("country").alias("country"),
        clean_enum("customer_status", CUSTOMER_STATUSES).alias("customer_status"),
        "created_at", "updated_at", "ingested_at", *keep,
    )


def clean_products(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        clean_text("product_id").alias("product_id"),
        clean_text("product_name").alias("product_name"),
        clean_text("category").alias("category"),
        clean_text("brand").alias("brand"),
        money("unit_price").alias("unit_price"),
        money("cost").alias("cost"),
        clean_enum("product_status", PRODUCT_STATUSES).alias("product_status"),
        "created_at", "updated_at", "ingested_at", *keep,
    )


def clean_orders(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        clean_text("order_id").alias("order_id"),
        clean_text("customer_id").alias("customer_id"),
        F.to_date("order_date").alias("order_date"),
        F.col("order_date").alias("order_timestamp"),
        clean_enum("order_status", ORDER_STATUSES).alias("order_status"),
        clean_enum("payment_method", PAYMENT_METHODS).alias("payment_method"),
        clean_text("shipping_city").alias("shipping_city"),
        clean_text("shipping_country").alias("shipping_country"),
        money("subtotal").alias("subtotal"),
        money("discount_amount", "0.00").alias("discount_amount"),
        money("shipping_fee", "0.00").alias("shipping_fee"),
        money("total_amount").alias("total_amount"),
        "created_at", "updated_at", "ingested_at", *keep,
    )


def reconcile_lines(items: DataFrame) -> DataFrame:
    """Add the recomputed line amount (quantity x price - discount) and its difference."""
    calc = F.round(F.col("quantity") * F.col("unit_price") - F.col("discount_amount"), 2).cast(LINE_MONEY)
    return (items.withColumn("calculated_line_amount", calc)
            .withColumn("line_amount_diff", (F.col("line_amount") - F.col("calculated_line_amount")).cast(LINE_MONEY)))


def clean_order_items(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    cleaned = raw.select(
        clean_text("order_item_id").alias("order_item_id"),
        clean_text("order_id").alias("order_id"),
        clean_text("product_id").alias("product_id"),
        F.col("quantity").cast("int").alias("quantity"),
        money("unit_price").alias("unit_price"),
        money("discount_amount", "0.00").alias("discount_amount"),
        money("line_amount").alias("line_amount"),
        "created_at", "updated_at", "ingested_at", *keep,
    )
    return reconcile_lines(cleaned)


def stage_customers(visible_raw: DataFrame) -> DataFrame:
    return _newest(clean_customers(visible_raw), CUSTOMERS)


def stage_products(visible_raw: DataFrame) -> DataFrame:
    return _newest(clean_products(visible_raw), PRODUCTS)


def stage_orders(visible_raw: DataFrame) -> DataFrame:
    return _newest(clean_orders(visible_raw), ORDERS)


def stage_order_items(visible_raw: DataFrame) -> DataFrame:
    return _newest(clean_order_items(visible_raw), ORDER_ITEMS)


STAGERS = {
    "customers": stage_customers,
    "products": stage_products,
    "orders": stage_orders,
    "order_items": stage_order_items,
}


CLEANERS = {
    "customers": clean_customers,
    "products": clean_products,
    "orders": clean_orders,
    "order_items": clean_order_items,
}


def newest_raw_rows(visible_raw: DataFrame, entity: Entity, keys: list[str] | DataFrame | None = None) -> DataFrame:
    """Newest visible raw row per cleaned key, chosen as staging chooses, with raw columns as stored.

    ``keys`` (a list, or a DataFrame with the key column) restricts the result
    to those cleaned keys; the restriction is applied before the shuffle.
    """
    raw_cols = visible_raw.columns
    tagged = CLEANERS[entity.name](visible_raw.withColumn("_row", F.struct(*raw_cols)), keep=("_row",))
    if isinstance(keys, DataFrame):
        tagged = tagged.join(keys.select(entity.key), entity.key, "left_semi")
    elif keys is not None:
        tagged = tagged.where(F.col(entity.key).isin(list(keys)))
    ties = [c for c in entity.staged_columns if c not in (entity.key, "updated_at", "ingested_at")]
    return latest(tagged, entity.key, ties=ties).select("_row.*")
