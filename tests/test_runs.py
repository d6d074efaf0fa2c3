"""Figures and history by landing run, and the comparison with the source, against brute force.  All rows are made up."""

from pyspark.sql import functions as F

from ordermart.jobs.history_jobs import known_history
from ordermart.operators.dedup import latest
from ordermart.plans import marts
from ordermart.plans.history import as_known, replay_rows, run_table
from ordermart.plans.reconcile import differences
from ordermart.plans.restatements import restatements
from ordermart.plans.staging import clean_customers, clean_orders
from ordermart.schemas import CUSTOMERS, ORDERS
from ordermart.session import new_run_dir
from tests.builders import history_rows, load_runs, raw_customer, raw_customers, ts
from tests.compare import multiset
from tests.test_history import _brute_force

RUNS = [
    ("b1", "full_refresh", "2024-01-02 02:00:00", "succeeded"),
    ("b2", "incremental", "2024-01-03 02:00:00", "succeeded"),
    ("b3", "incremental", "2024-01-04 02:00:00", "failed"),
    ("b4", "incremental", "2024-01-05 02:00:00", "succeeded"),
    ("b5", "full_refresh", "2024-01-06 02:00:00", "succeeded"),
    ("b6", "incremental", "2024-01-07 02:00:00", "succeeded"),
]


def _order(key, batch, updated, day="2024-01-01", status="paid", total="10.00"):
    at = ts(dict((b, s) for b, _, s, _ in RUNS).get(batch, "2024-01-04 05:00:00"))
    row = dict.fromkeys(ORDERS.raw_columns) | {
        "order_id": key, "customer_id": "C1", "order_date": ts(f"{day} 10:00:00") if day else None, "order_status": status,
        "total_amount": total, "updated_at": ts(updated), "ingested_at": at, "batch_id": batch, "source_system": "shop_api"}
    return tuple(row[c] for c in ORDERS.raw_columns)


def _orders(spark):
    from decimal import Decimal
    at = ORDERS.raw_columns.index("total_amount")
    rows = [
        _order("O1", "b1", "2024-01-01 11:00:00"), _order("O1", "b1", "2024-01-01 11:00:00"),
        _order("O2", "b1", "2024-01-01 12:00:00", status="pending"), _order("O3", "b1", "2024-01-01 12:00:00", total=None),
        _order(" O2", "b2", "2024-01-02 12:00:00", total="7.50"), _order("O4", "b2", "2024-01-02 12:00:00", day=None),
        _order("O1", "b3", "2024-01-03 12:00:00", status="refunded"),
        _order("O1", "b4", "2024-01-04 12:00:00", day="2024-01-02", total="10.05"), _order("O5", None, "2024-01-04 04:00:00"),
        _order("O1", "b5", "2024-01-05 12:00:00", day="2024-01-02", total="10.05"), _order("O4", "b5", "2024-01-02 12:00:00", day=None, total="3.00"),
        _order("O2", "b6", "2024-01-06 12:00:00", status="cancelled"), _order("O6", "b6", "2024-01-06 12:00:00", day="2024-01-06"),
    ]
    rows = [tuple(Decimal(v) if i == at and v else v for i, v in enumerate(r)) for r in rows]
    return spark.createDataFrame(rows, ORDERS.raw_schema)


def test_restatements_against_a_mart_per_run(spark):
    raw, runs = _orders(spark), run_table(load_runs(spark, RUNS))
    rows, before, want = replay_rows(ORDERS, raw, runs, clean_orders), {}, []
    for r in runs.orderBy("_run").collect():
        seen = rows.where((F.col("_run") <= r["_run"]) & (F.col("_epoch").isNull() | (F.col("_epoch") == r["_epoch"])))
        mart = marts.daily_revenue(latest(seen.drop("_run", "_epoch"), "order_id")).collect()
        now = {m["order_date"]: (m["order_count"], m["net_revenue"] or 0) for m in mart}
        for day in now.keys() | before.keys():
            old, new = before.get(day, (0, 0)), now.get(day, (0, 0))
            if old != new:
                want.append((r["batch_id"], str(day), old[0], new[0], float(old[1]), float(new[1])))
        before = now
    got = [(r[0], str(r[1]), r[2], r[3], float(r[4]), float(r[5])) for r in restatements(raw, runs).collect()]
    assert sorted(got) == sorted(want) and len(want) == 7


class _Tables:
    def __init__(self, spark, raw, runs):
        self.spark, self.load_runs, self._raw = spark, runs, raw

    def raw(self, entity):
        return self._raw


def test_history_after_any_run_is_a_filter(spark):
    raw = raw_customers(spark, [
        raw_customer("C1", "2024-01-01 00:00:00", "2024-01-02 02:00:01", "b1"),
        raw_customer("C2", "2024-01-01 00:00:00", "2024-01-02 02:00:01", "b1", city="Rome"),
        raw_customer("C1", "2024-01-02 10:00:00", "2024-01-03 02:00:01", "b2", city="Bergen"),
        raw_customer("C2", "2024-01-03 10:00:00", "2024-01-04 02:00:01", "b3", city="Paris"),
        raw_customer("C3", None, "2024-01-05 02:00:01", "b4", status="Active\t"),
        raw_customer("C1", "2024-01-05 00:00:00", "2024-01-06 02:00:01", "b5", status="churned"),
        raw_customer("C2", "2024-01-06 00:00:00", "2024-01-07 02:00:01", "b6", city="Rome"),
    ])
    history = history_rows(spark, [
        ("C9", "Oslo", "active", "z@x.example", "2023-06-01 00:00:00", "h9", "2023-06-01 00:00:00", None),
        ("C9", "Oslo", "active", "z@x.example", "2023-06-01 00:00:00", "h9", "2023-06-01 00:00:00", None),
        ("C1", "Rome", "active", "a@x.example", "2023-05-01 00:00:00", "h0", "2023-05-01 00:00:00", "2023-06-01 00:00:00"),
        ("C1", "Oslo", "active", "a@x.example", "2023-06-01 00:00:00", "h1", "2023-06-01 00:00:00", None),
    ])
    whole, resumed = new_run_dir(spark, "test_known"), new_run_dir(spark, "test_known")
    states = known_history(_Tables(spark, raw, load_runs(spark, RUNS)), CUSTOMERS, history, whole)
    runs = run_table(load_runs(spark, RUNS))
    rows = replay_rows(CUSTOMERS, raw, runs, clean_customers)
    for r in runs.collect():
        want = _brute_force(spark, history, rows, runs.where(F.col("_run") <= r["_run"]))
        assert multiset(as_known(states, F.lit(r["_r"])).select(*history.columns).collect()) == multiset(want.collect())
    assert multiset(as_known(states).collect()) == multiset(want.select(*as_known(states).columns).collect())
    for count in (2, 5, 6, 6):  # runs land one after the other, and only new ones are applied
        landed = raw.where(F.col("batch_id").isin([b for b, *_ in RUNS[:count]]))
        later = known_history(_Tables(spark, landed, load_runs(spark, RUNS[:count])), CUSTOMERS, history, resumed)
    assert multiset(later.collect()) == multiset(states.collect())


def test_every_kind_of_difference_from_the_source(spark):
    def row(key, updated="2024-01-01 00:00:00", ingested="2024-01-05 00:00:00", **kwargs):
        return raw_customer(key, updated, ingested, "b1", **kwargs)

    source = raw_customers(spark, [row("same"), row(" changed", city="Rome"), row("new"), row("partly"), row("moved", "2024-01-03 00:00:00"), row(None)])
    unreadable = raw_customers(spark, [row("broken"), row("partly", "2024-01-09 00:00:00"), row("unseen")])
    landed = raw_customers(spark, [
        row("same", ingested="2024-01-02 00:00:00"), row("same", "2023-01-01 00:00:00", city="Rome"), row("changed"),
        row("gone", "2024-01-02 00:00:00"), row("broken"), row("partly"), row("moved"), row("  ")])
    found = differences(CUSTOMERS, source, unreadable, landed)
    got = {r["record_key"]: (r["difference"], *(str(x)[:10] for x in r[3:])) for r in found.collect()}
    assert got == {
        "changed": ("changed", "2024-01-01", "2024-01-01"), "moved": ("changed", "2024-01-03", "2024-01-01"),
        "new": ("missing", "2024-01-01", "None"), "gone": ("deleted", "None", "2024-01-02"),
        "broken": ("unreadable", "None", "2024-01-01"), "unseen": ("unreadable", "None", "None")}
    # One aggregate takes all sides, so each row is shuffled once.
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hashpartitioning") == 1
