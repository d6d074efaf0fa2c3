"""Raw checks after each landing run, against a whole report per run.  All rows are made up."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from ordermart.jobs import quality
from ordermart.schemas import ENTITIES
from tests.builders import load_runs, ts

RUNS = [
    ("b1", "full_refresh", "2024-01-02 02:00:00", "succeeded"), ("b2", "incremental", "2024-01-03 02:00:00", "succeeded"),
    ("b3", "incremental", "2024-01-04 02:00:00", "failed"), ("b4", "incremental", "2024-01-05 02:00:00", "succeeded"),
    ("b5", "full_refresh", "2024-01-06 02:00:00", "succeeded"), ("b6", "incremental", "2024-01-07 02:00:00", "succeeded"),
    ("b7", "incremental", "2024-01-08 02:00:00", "succeeded"), ("b7", "incremental", "2024-01-08 09:00:00", "succeeded"),
]
STARTS = {b: s for b, _, s, _ in RUNS}


class Shop:
    """Made-up raw tables as they are after the first ``landed`` runs."""

    def __init__(self, spark, landed):
        self.spark, self.seen = spark, RUNS[:landed]
        self.load_runs = load_runs(spark, self.seen)

    def raw(self, entity):
        rng, schema, rows = random.Random(entity), ENTITIES[entity].raw_schema, []
        for batch in ["b1"] * 12 + ["b2"] * 5 + ["b3"] * 4 + ["b4"] * 6 + [None] * 3 + ["b5"] * 8 + ["b6"] * 5 + ["b7"] * 5:
            at = STARTS.get(batch, "2024-01-04 05:00:00")
            row = {"ingested_at": ts(at), "batch_id": batch, "source_system": rng.choice(["shop_api", None]), "raw_payload": "{}", "updated_at": ts(at)}
            for c in ("customer_id", "product_id", "order_id", "order_item_id"):
                row[c] = rng.choice([None, " ", "K1", "K2", "K3", "K4", "K5", "K6"])
            for c in ("unit_price", "cost", "subtotal", "discount_amount", "shipping_fee", "total_amount", "line_amount"):
                row[c] = rng.choice([None, Decimal("-1.00"), Decimal("0.00"), Decimal("0.00"), Decimal("2.00")])
            row |= {"quantity": rng.choice([None, 0, 1, 1]), "order_date": rng.choice([None, *(ts(f"{d} 02:00:00") for d in ("2019-01-01", "2024-01-02", "2024-01-06", "2024-01-07", "2024-01-08", "2030-01-01"))])}
            row |= {c: rng.choice(["active", "paid", None]) for c in ("customer_status", "product_status", "order_status")}
            if at <= self.seen[-1][2]:
                rows.append(tuple(row.get(c) for c in schema.fieldNames()))
        return self.spark.createDataFrame(rows, schema)


def _figures(df):
    rows = df.collect()
    assert len({(r["started_at"], r["check_name"]) for r in rows}) == len(rows)
    return {(r["started_at"], r["check_name"]): (r["violation_count"], r["status"], r["violation_change"]) for r in rows}


def test_last_run_agrees_with_the_report(spark, sf0001):
    rows = quality.raw_checks_by_run(spark, sf0001)
    last = rows.where(F.col("started_at") == rows.agg(F.max("started_at")).first()[0]).collect()
    report = quality.raw_check_report(spark, sf0001).collect()
    assert {(r["check_name"], r["violation_count"], r["status"]) for r in last} == {(r["check_name"], r["violation_count"], r["status"]) for r in report}
