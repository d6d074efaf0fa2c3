"""Approximate queries against exact answers computed by DuckDB from the reference fact SQL."""

import bisect
from collections import defaultdict

from ordermart.jobs import modelling
from ordermart.jobs.reference_sql import FCT_ORDER_ITEMS_SQL, FCT_ORDERS_SQL
from tests.compare import duckdb_rows
from tests.conftest import data_dir

RECOGNISED = {"paid", "shipped", "completed"}


def _facts(sql, folder):
    cols, rows = duckdb_rows(sql, folder)
    return [dict(zip(cols, r)) for r in rows]


def test_approx_daily_buyers_within_five_percent(spark):
    folder = f"{data_dir()}/sf0.01"
    buyers = defaultdict(set)
    for r in _facts(FCT_ORDERS_SQL, folder):
        if r["order_status"] in RECOGNISED:
            day = buyers[r["order_date"]]
            if r["customer_id"] is not None:
                day.add(r["customer_id"])
    got = {r["order_date"]: r["approx_customers"] for r in modelling.approx_daily_buyers(spark, folder).collect()}
    assert set(got) == set(buyers)
    for day, exact in buyers.items():
        assert abs(got[day] - len(exact)) <= 0.05 * len(exact)


def test_approx_quantiles_within_one_percent_rank(spark):
    folder = f"{data_dir()}/sf0.01"
    values = defaultdict(list)
    for r in _facts(FCT_ORDERS_SQL, folder):
        if r["order_status"] in RECOGNISED and r["order_date"] is not None and r["total_amount"] is not None:
            values[r["order_date"].replace(day=1)].append(float(r["total_amount"]))
    for row in modelling.approx_order_value_quantiles(spark, folder).collect():
        v = sorted(values[row["month"]])
        n = len(v)
        assert row["order_count"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            lo, hi = bisect.bisect_left(v, got), bisect.bisect_right(v, got)
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


def test_approx_heavy_products_bounds(spark):
    folder = f"{data_dir()}/sf0.01"
    units = defaultdict(int)
    for r in _facts(FCT_ORDER_ITEMS_SQL, folder):
        if r["order_status"] in RECOGNISED and r["product_id"] is not None and r["quantity"] is not None:
            units[r["product_id"]] += r["quantity"]
    total = sum(units.values())
    got = {r["product_id"]: r["approx_unit_share"] for r in modelling.approx_heavy_products(spark, folder).collect()}
    for product, u in units.items():
        share = u / total
        if share >= 0.01:
            assert product in got
        if share < 0.005:
            assert product not in got
        if product in got:
            assert abs(got[product] - share) <= 0.0025
