"""Product sales from streams of orders and lines that land in any order.  All rows are made up."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.jobs import streams
from ordermart.plans.marts import recognised
from ordermart.plans.staging import stage_order_items, stage_orders
from ordermart.schemas import ORDER_ITEMS, ORDERS
from ordermart.session import new_run_dir
from ordermart.streaming import state
from tests.builders import load_runs, ts
from tests.compare import multiset


def _rows(entity, rng, count):
    out = []
    for _ in range(count):
        at = ts(f"2024-01-0{rng.randint(1, 9)} 0{rng.randint(1, 9)}:00:00")
        row = {"updated_at": at, "ingested_at": at, "batch_id": rng.choice(["b1", "b1", None, "b2"]), "order_id": rng.choice(["O1", " O1", "O2", "O3", "O4", None]),
               "order_status": rng.choice(["paid", "shipped", "cancelled", None]), "order_item_id": rng.choice(["L1", "L2", "L3", "L4", "L5", "L6", ""]),
               "product_id": rng.choice(["P1", "P2", None]), "quantity": rng.choice([None, 1, 2]), "line_amount": rng.choice([None, Decimal("2.50"), Decimal("4.00")])}
        out.append(tuple(row.get(c) for c in entity.raw_columns))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_sales_after_each_arrival_equal_those_of_the_staged_tables(spark, tmp_path, monkeypatch, seed):
    """Also when a call stops and a later one goes on, and when changes were merged in between."""
    monkeypatch.setattr(state, "MERGE_EVERY", 2)
    folder, base, rng = str(tmp_path / "shop"), new_run_dir(spark, "test"), random.Random(seed)
    load_runs(spark, [("b1", "incremental", "2024-01-02 02:00:00", "succeeded"), ("b2", "incremental", "2024-01-03 02:00:00", "failed")]).write.parquet(f"{folder}/load_runs.parquet")
    landed = {ORDERS: [], ORDER_ITEMS: []}
    # Lines first, without any order yet.
    for counts in ({ORDERS: 0, ORDER_ITEMS: 12}, {ORDERS: 9, ORDER_ITEMS: 0}, {ORDERS: 3, ORDER_ITEMS: 3}, {ORDERS: 2, ORDER_ITEMS: 4}):
        for entity, count in counts.items():
            new = _rows(entity, rng, count)
            landed[entity] += new
            spark.createDataFrame(new, entity.raw_schema).coalesce(1).write.mode("append").parquet(f"{folder}/{entity.raw_table}.parquet")
        got = streams.stream_product_sales(spark, folder, base=base)
        orders, lines = (spark.createDataFrame(rows, e.raw_schema).where("batch_id IS NULL OR batch_id = 'b1'") for e, rows in landed.items())
        sold = stage_order_items(lines).join(recognised(stage_orders(orders)).select("order_id"), "order_id")
        want = sold.groupBy("product_id").agg(F.sum("quantity"), F.count_distinct("order_id"), F.sum("line_amount").cast("decimal(22,2)"))
        assert multiset(got.collect()) == multiset(want.collect())
    assert got.count() and state.store.list_dirs(spark, f"{base}/lines/merged")


def test_a_repeated_micro_batch_counts_once_and_later_ones_write_only_changes(spark):
    """The second one changes one order's status: only that order's sales are written."""
    from ordermart.operators.visibility import RunMarks
    from ordermart.streaming.product_sales import ProductSales, both

    def rows(entity, values):
        return spark.createDataFrame([tuple(v.get(c) for c in entity.raw_columns) for v in values], entity.raw_schema)

    at = {"updated_at": ts("2024-01-01 01:00:00"), "ingested_at": ts("2024-01-01 02:00:00")}
    orders = [at | {"order_id": f"O{i}", "order_status": "paid"} for i in range(20)]
    lines = [at | {"order_item_id": f"L{i}", "order_id": f"O{i}", "product_id": "P1", "quantity": 2, "line_amount": Decimal("3.00")} for i in range(20)]
    sales = ProductSales(spark, new_run_dir(spark, "test"), RunMarks(None, None, ()))
    for _ in range(2):
        sales.apply(both(rows(ORDERS, orders), rows(ORDER_ITEMS, lines)), 0)
        assert [tuple(r) for r in sales.current().collect()] == [("P1", 40, 20, Decimal("60.00"))]
    left = both(rows(ORDERS, [orders[3] | {"order_status": "refunded", "updated_at": ts("2024-01-05 01:00:00")}]), rows(ORDER_ITEMS, []))
    for _ in range(2):
        sales.apply(left, 1)
        assert [tuple(r) for r in sales.current().collect()] == [("P1", 38, 19, Decimal("57.00"))]
    written = {part: getattr(sales, part).changes().count() for part in ("orders", "lines", "sales")}
    assert written == {"orders": 21, "lines": 20, "sales": 21}
