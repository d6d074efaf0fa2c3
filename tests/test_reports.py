"""Reports over small made-up tables, with rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from ordermart.plans import reports
from ordermart.schemas import CUSTOMERS, PRODUCTS
from tests.builders import load_runs, ts


def test_change_history_names_what_changed(spark):
    def version(key, number, category, price, current):
        return (key, number, ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00"), current, category, "Brand", D(price), None, "active")

    dim = spark.createDataFrame([
        version("P1", 1, "Home", "1.00", False), version("P1", 2, None, "2.00", False), version("P1", 3, None, "2.00", True),
        version("P2", 1, "Home", "1.00", True)],
        "product_id string, product_version_number long, valid_from timestamp, valid_to timestamp, is_current boolean, "
        "category string, brand string, unit_price decimal(12,2), cost decimal(12,2), product_status string")
    got = [(r["product_id"], r["product_version_number"], r["version_count"], r["current_version_count"], r["changed_columns"])
           for r in reports.change_history(dim, PRODUCTS).orderBy("product_version_number").collect()]
    assert got == [("P1", 1, 3, 1, None), ("P1", 2, 3, 1, "category,unit_price"), ("P1", 3, 3, 1, "")]


def test_late_landing_counts_orders_that_came_after_the_first_build(spark):
    runs = load_runs(spark, [("b1", "incremental", "2024-01-02 02:00:00", "succeeded"), ("bad", "incremental", "2024-01-02 12:00:00", "failed"),
                             ("b2", "incremental", "2024-01-03 02:00:00", "succeeded"), ("b3", "incremental", "2024-01-04 02:00:00", "succeeded")])
    first, last = dt.date(2024, 1, 1), dt.date(2024, 1, 9)
    orders = spark.createDataFrame([("O1", first, "paid", D("5.00")), ("O2", first, "paid", D("7.00")), ("O3", first, "paid", None),
                                    ("O4", first, "cancelled", D("9.00")), ("O5", last, "paid", D("1.00")), ("O6", None, "paid", D("1.00"))],
                                   "order_id string, order_date date, order_status string, total_amount decimal(12,2)")
    # O1 landed in time and again later; O2 only later; O3 in a failed run, then later.
    raw = spark.createDataFrame([("O1", ts("2024-01-02 02:00:01"), "b1"), (" O1 ", ts("2024-01-04 02:00:01"), "b3"), ("O2", ts("2024-01-03 02:00:00"), "b2"),
                                 ("O3", ts("2024-01-02 12:00:00"), "bad"), ("O3", ts("2024-01-04 02:00:01"), None), ("O4", ts("2024-01-04 02:00:01"), "b3"),
                                 ("O5", ts("2024-01-04 02:00:01"), "b3"), ("O6", ts("2024-01-04 02:00:01"), "b3")],
                                "order_id string, ingested_at timestamp, batch_id string")
    mart = spark.createDataFrame([(first, 3, D("12.00")), (last, 1, D("1.00")), (None, 1, D("1.00"))], "order_date date, order_count long, net_revenue decimal(12,2)")
    got = {r["order_date"]: (r["first_built_at"] is not None, r["late_order_count"], r["late_net_revenue"])
           for r in reports.late_landing(orders, mart, raw, runs).collect()}
    assert got == {first: (True, 2, D("7.00")), last: (False, 0, D("0.00")), None: (False, 0, D("0.00"))}


def test_products_bought_together_count_orders_once(spark):
    orders = spark.createDataFrame([("O1", "paid"), ("O2", "shipped"), ("O3", "cancelled")], "order_id string, order_status string")
    lines = spark.createDataFrame([("O1", "A"), ("O1", "A"), ("O1", "B"), ("O2", "A"), ("O2", None), ("O3", "A"), ("O3", "C"), (None, "C")],
                                  "order_id string, product_id string")
    assert [tuple(r) for r in reports.bought_together(orders, lines).collect()] == [("A", "B", 1, 2, 1)]


def test_payload_field_changes(spark):
    """Made-up payloads: a new field, one named twice, a null value, missing fields, and text that is no object."""
    fields = [name for name, _ in CUSTOMERS.raw_fields]
    full = ", ".join(f'"{name}": null' for name in fields)
    few = ", ".join(f'"{name}": 1' for name in fields if name != "phone")
    payloads = [f"{{{full}}}", f'{{{full}, "tier": 1, "tier": 2}}', f'{{"Phone": 1, {few}}}', f'{{{few}, "tier": {{"x": 1}}}}', f"{{{few}}} x", f"[{{{few}}}]", "{'x': 1}", "", None]
    rows = spark.createDataFrame([(ts(f"2025-01-0{i + 1} 00:00:00"), p) for i, p in enumerate(payloads)], "ingested_at timestamp, raw_payload string")
    got = {(r["field"], r["change"]): (r["record_count"], r["first_ingested_at"].day, r["last_ingested_at"].day) for r in reports.payload_field_changes(rows, CUSTOMERS).collect()}
    assert got == {("tier", "added"): (2, 2, 4), ("Phone", "added"): (1, 3, 3), ("phone", "missing"): (2, 3, 4)}
    empty = reports.payload_field_changes(rows.where("raw_payload = '{}'").unionByName(rows.limit(0)), CUSTOMERS)
    assert empty.collect() == []
