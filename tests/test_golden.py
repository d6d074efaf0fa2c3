"""A small shop followed end to end: two snapshot runs, then dimensions, facts and marts.

All rows are made up for the test.  Run 1 (2024-01-02) lands customers and
products updated on 2024-01-01; run 2 (2024-03-05, a full extract) changes
CUST1's city, CUST2's phone (untracked), drops CUST3, and reprices and
recategorises PROD1, with changes stamped 2024-03-01 12:00.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ordermart.plans import facts, history, marts
from ordermart.plans.staging import stage_customers, stage_order_items, stage_orders, stage_products
from ordermart.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, history_columns

UTC = dt.timezone.utc


def t(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def _empty_history(spark, entity):
    from pyspark.sql import types as T
    fields = {f.name: f.dataType for f in entity.raw_schema.fields}
    fields.update({"scd_id": T.StringType(), "valid_from": T.TimestampType(), "valid_to": T.TimestampType()})
    schema = T.StructType([T.StructField(c, fields[c], True) for c in history_columns(entity)])
    return spark.createDataFrame([], schema)


@pytest.fixture(scope="module")
def shop(spark):
    c1, c2 = t("2024-01-01 00:00:00"), t("2024-03-01 12:00:00")
    lin1, lin2 = t("2024-01-02 00:00:00"), t("2024-03-05 00:00:00")
    cust = lambda cid, email, status, city, phone, up, ing, b: (
        cid, "Name", email, phone, city, "Norway", status, c1, up, ing, b, "shop_api", "{}")
    run1_c = spark.createDataFrame([
        cust("CUST1", " ANN@Example.com ", " Active ", "Oslo", "111", c1, lin1, "b1"),
        cust("CUST2", "b@x.example", "active", "Oslo", None, c1, lin1, "b1"),
        cust("CUST3", "c@x.example", "active", "Oslo", "333", c1, lin1, "b1")], CUSTOMERS.raw_schema)
    run2_c = spark.createDataFrame([
        cust("CUST1", " ANN@Example.com ", " Active ", "Bergen", "111", c2, lin2, "b2"),
        cust("CUST2", "b@x.example", "active", "Oslo", "222", c2, lin2, "b2")], CUSTOMERS.raw_schema)
    prod = lambda pid, name, cat, price, cost, up, ing, b: (
        pid, name, cat, "Brand", D(price), D(cost), "active", c1, up, ing, b, "shop_api", "{}")
    run1_p = spark.createDataFrame([prod("PROD1", "Lamp", "Home", "20.00", "8.00", c1, lin1, "b1"),
                                    prod("PROD2", "Ball", "Sports", "10.00", "4.00", c1, lin1, "b1")],
                                   PRODUCTS.raw_schema)
    run2_p = spark.createDataFrame([prod("PROD1", "Lamp", "Decor", "30.00", "11.00", c2, lin2, "b2"),
                                    prod("PROD2", "Ball", "Sports", "10.00", "4.00", c1, lin2, "b2")],
                                   PRODUCTS.raw_schema)

    h_c = _empty_history(spark, CUSTOMERS)
    h_p = _empty_history(spark, PRODUCTS)
    for raw_c, raw_p, at in ((run1_c, run1_p, lin1), (run2_c, run2_p, lin2)):
        h_c = history.snapshot(CUSTOMERS, h_c, stage_customers(raw_c), F.lit(at).cast("timestamp"))
        h_p = history.snapshot(PRODUCTS, h_p, stage_products(raw_p), F.lit(at).cast("timestamp"))
        h_c = spark.createDataFrame(h_c.collect(), h_c.schema)
        h_p = spark.createDataFrame(h_p.collect(), h_p.schema)

    order = lambda oid, cid, when, st, sub, disc, ship, tot: (
        oid, cid, t(when), st, "cod", "Oslo", "Norway", D(sub), None if disc is None else D(disc),
        None if ship is None else D(ship), D(tot), t(when), t(when), lin2, "b2", "shop_api", "{}")
    raw_o = spark.createDataFrame([
        order("ORD1", "CUST1", "2024-01-10 09:00:00", "completed", "39.00", "0.00", "1.01", "40.01"),
        order("ORD2", "CUST2", "2024-01-10 23:59:00", "paid", "10.00", None, None, "10.00"),
        order("ORD3", "CUST1", "2024-03-01 18:00:00", "shipped", "30.00", "3.00", "0.00", "27.00"),
        order("ORD4", "CUST1", "2024-03-10 08:00:00", "completed", "60.00", "0.00", "5.00", "65.00"),
        order("ORD5", "CUST3", "2024-04-09 10:00:00", "paid", "10.00", "0.00", "0.00", "10.00"),
        order("ORD6", "CUST2", "2024-05-01 10:00:00", "cancelled", "10.00", "0.00", "0.00", "10.00"),
    ], ORDERS.raw_schema)
    item = lambda iid, oid, pid, q, price, disc, line: (
        iid, oid, pid, q, D(price), None if disc is None else D(disc), D(line), lin2, lin2, lin2, "b2",
        "shop_api", "{}")
    raw_i = spark.createDataFrame([
        item("ITEM1", "ORD1", "PROD1", 2, "20.00", "1.00", "39.00"),
        item("ITEM2", "ORD2", "PROD2", 1, "10.00", None, "10.00"),
        item("ITEM3", "ORD3", "PROD1", 1, "30.00", "0.00", "30.00"),
        item("ITEM4", "ORD4", "PROD1", 2, "30.00", "0.00", "60.00"),
        item("ITEM5", "ORD5", "PROD9", 1, "10.00", "0.00", "10.00"),
        item("ITEM6", "ORD6", "PROD2", 1, "10.00", "0.00", "10.00"),
        item("ITEM7", "ORD9", "PROD2", 1, "10.00", "0.00", "10.00"),
    ], ORDER_ITEMS.raw_schema)

    dim_c = history.dimension(CUSTOMERS, h_c)
    dim_p = history.dimension(PRODUCTS, h_p)
    fo = facts.order_facts(stage_orders(raw_o), dim_c)
    fi = facts.item_facts(stage_order_items(raw_i), fo, dim_p)
    return {"dim_c": dim_c, "dim_p": dim_p, "fo": fo, "fi": fi}


def test_dimensions(shop):
    dim = {}
    for r in shop["dim_c"].collect():
        dim.setdefault(r["customer_id"], []).append(r)
    assert [r["city"] for r in sorted(dim["CUST1"], key=lambda r: r["customer_version_number"])] == ["Oslo", "Bergen"]
    assert dim["CUST1"][0]["email"] == "ann@example.com"
    (c2,) = dim["CUST2"]
    assert c2["phone"] is None and c2["is_current"]
    (c3,) = dim["CUST3"]
    assert not c3["is_current"] and c3["valid_to"] == dt.datetime(2024, 3, 5)
    prods = sorted((r["product_id"], r["product_version_number"], r["category"]) for r in shop["dim_p"].collect())
    assert prods == [("PROD1", 1, "Home"), ("PROD1", 2, "Decor"), ("PROD2", 1, "Sports")]


def test_order_versions_at_midnight(shop):
    dim = {r["customer_version_sk"]: (r["customer_id"], r["customer_version_number"])
           for r in shop["dim_c"].collect()}
    got = {r["order_id"]: dim.get(r["customer_version_sk"]) for r in shop["fo"].collect()}
    assert got["ORD3"] == ("CUST1", 1) and got["ORD4"] == ("CUST1", 2) and got["ORD5"] is None


def test_line_costs_and_margins(shop):
    got = {r["order_item_id"]: (r["product_cost_at_order"], r["estimated_cost_amount"],
                                r["estimated_gross_margin_amount"]) for r in shop["fi"].collect()}
    assert got["ITEM1"] == (D("8.00"), D("16.00"), D("23.00"))
    assert got["ITEM3"] == (D("8.00"), D("8.00"), D("22.00"))      # midnight probe: old version
    assert got["ITEM4"] == (D("11.00"), D("22.00"), D("38.00"))
    assert got["ITEM5"] == (None, None, None) and got["ITEM7"] == (None, None, None)


def test_daily_revenue(shop):
    got = {r["order_date"].isoformat(): tuple(r)[1:] for r in marts.daily_revenue(shop["fo"]).collect()}
    assert got == {
        "2024-01-10": (2, 2, D("49.00"), D("50.01"), D("25.01")),
        "2024-03-01": (1, 1, D("30.00"), D("27.00"), D("27.00")),
        "2024-03-10": (1, 1, D("60.00"), D("65.00"), D("65.00")),
        "2024-04-09": (1, 1, D("10.00"), D("10.00"), D("10.00")),
    }


def test_product_sales(shop):
    got = sorted(tuple(r) for r in marts.product_sales(shop["fi"], shop["dim_p"]).collect())
    assert got == [("PROD1", "Lamp", "Decor", 2, 1, D("60.00")), ("PROD1", "Lamp", "Home", 3, 2, D("69.00")),
                   ("PROD2", "Ball", "Sports", 1, 1, D("10.00")), ("PROD9", "unknown", "unknown", 1, 1, D("10.00"))]


def test_retention_and_churn(shop):
    retention = marts.retention(shop["fo"])
    ret = {r["customer_id"]: (r["total_orders"], r["total_revenue"], r["is_repeat_customer"])
           for r in retention.collect()}
    assert ret == {"CUST1": (3, D("132.01"), True), "CUST2": (1, D("10.00"), False),
                   "CUST3": (1, D("10.00"), False)}
    churn = {r["customer_id"]: (r["days_since_last_order"], r["churn_flag_30d"], r["churn_flag_60d"],
                                r["churn_flag_90d"]) for r in marts.churn(retention).collect()}
    assert churn == {"CUST1": (30, False, False, False), "CUST2": (90, True, True, False),
                     "CUST3": (0, False, False, False)}
