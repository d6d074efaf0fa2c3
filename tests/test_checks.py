"""Every check on small made-up tables, with violations counted by hand."""

from decimal import Decimal as D

import pytest
from ordermart.plans.marts import active_buyers, buyer_sketches
from tests.builders import  ts

NOW = "2025-06-01 02:00:00"
GOOD = {
    "customers": {"customer_id": "C1", "customer_status": "active"},
    "products": {"product_id": "P1", "unit_price": D("2.00"), "cost": D("1.00"), "product_status": "active"},
    "orders": {"order_id": "O1", "customer_id": "C1", "order_date": ts("2025-05-01 10:00:00"), "order_status": "paid", "subtotal": D("10.00"),
               "discount_amount": D("1.00"), "shipping_fee": D("2.00"), "total_amount": D("11.00")},
    "order_items": {"order_item_id": "I1", "order_id": "O1", "product_id": "P1", "quantity": 2, "unit_price": D("3.00"),
                    "discount_amount": D("1.00"), "line_amount": D("5.01")},
}
# What differs from the good row in each further row.
OTHERS = {
    "customers": [{"customer_id": " ", "customer_status": "Active"}, {"raw_payload": None}],
    "products": [{"product_id": None, "unit_price": None, "product_status": None}, {"cost": D("-1.00")}],
    "orders": [{"customer_id": "C7", "order_date": ts("2019-12-31 23:59:59"), "order_status": "lost", "total_amount": D("11.02")},
               {"order_id": "", "order_date": None, "total_amount": None}, {"order_id": "O4", "customer_id": " C1", "order_date": ts("2025-06-02 02:00:01")}],
    "order_items": [{"order_id": "O9", "product_id": "P9", "quantity": 0, "line_amount": D("-1.00")},
                    {"order_item_id": None, "quantity": None, "unit_price": D("-3.00")}],
}
VIOLATIONS = {
    "raw_customers_row_count_gt_0": 0, "raw_products_row_count_gt_0": 0, "raw_orders_row_count_gt_0": 0, "raw_order_items_row_count_gt_0": 0,
    "raw_customers_customer_id_not_null": 1, "raw_products_product_id_not_null": 1, "raw_orders_keys_not_null": 1, "raw_order_items_keys_not_null": 1,
    "raw_orders_order_date_valid": 3, "raw_products_price_and_cost_valid": 2, "raw_order_items_quantity_positive": 2,
    "raw_order_items_price_and_discount_valid": 1, "raw_order_items_line_amount_valid": 2, "raw_orders_total_amount_valid": 2,
    "raw_customers_status_valid": 1, "raw_products_status_valid": 1, "raw_orders_status_valid": 1, "raw_technical_metadata_not_null": 1,
    "raw_orders_customer_id_exists_in_customers": 2, "raw_order_items_order_id_exists_in_orders": 1, "raw_order_items_product_id_exists_in_products": 1,
    "raw_customers_duplicate_customer_id": 1, "raw_products_duplicate_product_id": 1, "raw_orders_duplicate_order_id": 1,
    "raw_order_items_duplicate_order_item_id": 1,
}


def test_active_buyers_from_daily_sketches(spark):
    """Within 5% of exact counts, days without orders and far dates included."""
    orders = spark.range(60_000).selectExpr(
        "cast(id % 9000 AS string) AS customer_id", "date_add(date'2025-01-01', cast(pow(id % 211, 1.1) AS int)) AS order_date",
        "if(id % 10 = 0, 'pending', 'paid') AS order_status")
    orders = orders.unionByName(spark.sql("SELECT 'far' customer_id, date'2090-01-01' order_date, 'paid' order_status UNION ALL SELECT NULL, date'2091-01-01', 'paid'"))
    got = {r["order_date"]: r for r in active_buyers(buyer_sketches(orders)).collect()}
    exact = {}
    for r in orders.where("order_status = 'paid' AND customer_id IS NOT NULL").distinct().collect():
        exact.setdefault(r["order_date"], set()).add(r["customer_id"])
    assert got.keys() == exact.keys()
    for day, row in got.items():
        for column, n in (("buyers_to_date", 10**6), ("active_30d", 30), ("active_60d", 60), ("active_90d", 90)):
            want = len(set().union(*(who for other, who in exact.items() if 0 <= (day - other).days <= n)))
            assert abs(row[column] - want) <= 0.05 * want
