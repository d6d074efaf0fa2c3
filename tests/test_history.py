"""Type 2 history: single-run transitions, the multi-run replay against a run-by-run loop, dimensions."""

from pyspark.sql import functions as F

from ordermart.operators.dedup import latest
from ordermart.operators.scd2_replay import replay
from ordermart.plans.history import dimension, replay_rows, run_table, snapshot
from ordermart.plans.staging import clean_customers, stage_customers
from ordermart.schemas import CUSTOMERS
from tests.builders import history_rows, load_runs, raw_customer, raw_customers, ts
from tests.compare import multiset


def _run(spark, history, raw, at):
    return snapshot(CUSTOMERS, history, stage_customers(raw), F.lit(ts(at)).cast("timestamp"))


def _by_key(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["customer_id"], []).append(r)
    for v in out.values():
        v.sort(key=lambda r: (r["valid_from"] is None, r["valid_from"], r["valid_to"] is None, r["valid_to"]))
    return out


def test_snapshot_transitions(spark):
    history = history_rows(spark, [
        ("C1", "Oslo", "active", "a@x.example", "2024-01-01 00:00:00", "h1", "2024-01-01 00:00:00", None),
        ("C2", "Rome", "active", "b@x.example", "2024-01-01 00:00:00", "h2", "2024-01-01 00:00:00", None),
        ("C3", "Oslo", "active", "c@x.example", "2024-01-01 00:00:00", "h3", "2024-01-01 00:00:00", None),
        ("C5", "Oslo", "active", "e@x.example", "2024-01-01 00:00:00", "h5", "2024-01-01 00:00:00",
         "2024-02-01 00:00:00"),
    ])
    raw = raw_customers(spark, [
        # C1 changes city; C2 changes only phone (untracked); C3 is gone; C4 is new; C5 returns.
        raw_customer(" C1 ", "2024-03-01 12:00:00", "2024-03-05 00:00:00", "b1", city="Bergen"),
        raw_customer("C2", "2024-03-01 12:00:00", "2024-03-05 00:00:00", "b1", city="Rome",
                     email="b@x.example", phone="222"),
        raw_customer("C4", "2024-03-02 00:00:00", "2024-03-05 00:00:00", "b1", email="d@x.example"),
        raw_customer("C5", "2024-01-15 00:00:00", "2024-03-05 00:00:00", "b1", email="e@x.example"),
    ])
    out = _by_key(_run(spark, history, raw, "2024-03-05 00:00:00"))
    c1 = out["C1"]
    assert [r["city"] for r in c1] == ["Oslo", "Bergen"]
    assert c1[0]["valid_to"] == c1[1]["valid_from"].replace() and c1[1]["valid_to"] is None
    assert [r["phone"] for r in out["C2"]] == [None]          # untracked change keeps the old row
    assert out["C3"][0]["valid_to"] is not None                # closed at the run time
    assert len(out["C4"]) == 1 and out["C4"][0]["valid_to"] is None
    c5 = out["C5"]                                             # returning key: start raised to its last bound
    assert len(c5) == 2 and c5[1]["valid_from"] >= c5[0]["valid_to"]


def test_snapshot_is_idempotent(spark):
    history = history_rows(spark, [
        ("C1", "Oslo", "active", "a@x.example", "2024-01-01 00:00:00", "h1", "2024-01-01 00:00:00", None)])
    raw = raw_customers(spark, [raw_customer("C1", "2024-03-01 12:00:00", "2024-03-05 00:00:00", "b1",
                                             city="Bergen", status=None)])
    once = _run(spark, history, raw, "2024-03-05 00:00:00")
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = _run(spark, once, raw, "2024-03-05 00:00:00")
    assert multiset(once.collect()) == multiset(twice.collect())


def test_null_equals_null_on_tracked_columns(spark):
    history = history_rows(spark, [
        ("C1", None, "active", "a@x.example", "2024-01-01 00:00:00", "h1", "2024-01-01 00:00:00", None)])
    raw = raw_customers(spark, [raw_customer("C1", "2024-03-01 00:00:00", "2024-03-05 00:00:00", "b1", city="  ")])
    assert _run(spark, history, raw, "2024-03-05 00:00:00").count() == 1


def _brute_force(spark, history, rows, runs):
    h = history
    for r in runs.orderBy("_run").collect():
        vis = rows.where((F.col("_run") <= r["_run"]) & (F.col("_epoch").isNull() | (F.col("_epoch") == r["_epoch"])))
        staged = latest(vis.drop("_run", "_epoch"), "customer_id").select(*CUSTOMERS.staged_columns)
        h = snapshot(CUSTOMERS, h, staged, F.lit(r["_r"]).cast("timestamp"))
        h = spark.createDataFrame(h.collect(), history.schema)
    return h


def test_replay_matches_run_by_run(spark):
    runs = load_runs(spark, [
        ("b1", "full_refresh", "2024-01-02 02:00:00", "succeeded"),
        ("b2", "incremental", "2024-01-03 02:00:00", "succeeded"),
        ("b3", "incremental", "2024-01-04 02:00:00", "failed"),
        ("b4", "incremental", "2024-01-05 02:00:00", "succeeded"),
        ("b5", "full_refresh", "2024-01-06 02:00:00", "succeeded"),
        ("b6", "incremental", "2024-01-07 02:00:00", "succeeded"),
    ])
    raw = raw_customers(spark, [
        raw_customer("C1", "2024-01-01 00:00:00", "2024-01-02 02:00:01", "b1"),
        raw_customer("C2", "2024-01-01 00:00:00", "2024-01-02 02:00:01", "b1", city="Rome"),
        raw_customer("C1", "2024-01-02 10:00:00", "2024-01-03 02:00:01", "b2", city="Bergen"),
        raw_customer("C1", "2024-01-02 11:00:00", "2024-01-03 02:00:01", "b2", city="Oslo"),  # collapses
        raw_customer("C2", "2024-01-03 10:00:00", "2024-01-04 02:00:01", "b3", city="Paris"),  # failed run
        raw_customer("C3", None, "2024-01-05 02:00:01", "b4", status="Active\t"),            # NULL time
        raw_customer("C4", "2024-01-04 00:00:00", "2024-01-05 02:00:01", None, city="Lima"),  # no batch
        raw_customer("C1", "2024-01-05 00:00:00", "2024-01-06 02:00:01", "b5", status="churned"),
        raw_customer("C2", "2024-01-06 00:00:00", "2024-01-07 02:00:01", "b6", city="Rome"),  # returns
        raw_customer("C3", "2024-01-01 00:00:00", "2024-01-07 02:00:01", "b6", status="inactive"),
    ])
    history = history_rows(spark, [
        ("C9", "Oslo", "active", "z@x.example", "2023-06-01 00:00:00", "h9", "2023-06-01 00:00:00", None),
        ("C1", "Oslo", "active", "a@x.example", "2023-06-01 00:00:00", "h1", "2023-06-01 00:00:00", None),
        ("C1", "Oslo", "inactive", "a@x.example", "2023-06-01 00:00:00", "h1b", "2023-07-01 00:00:00", None),
    ])
    table = run_table(runs)
    table = spark.createDataFrame(table.collect(), table.schema)
    rows = replay_rows(CUSTOMERS, raw, table, clean_customers)
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    expected = _brute_force(spark, history, rows, table)
    one_pass = replay(history, rows, table, "customer_id", CUSTOMERS.tracked, 1, 5)
    stepped = replay(history, rows, table, "customer_id", CUSTOMERS.tracked, 1, 2)
    stepped = spark.createDataFrame(stepped.select(*history.columns).collect(), history.schema)
    stepped = replay(stepped, rows, table, "customer_id", CUSTOMERS.tracked, 3, 5)
    assert multiset(one_pass.select(*history.columns).collect()) == multiset(expected.collect())
    assert multiset(stepped.select(*history.columns).collect()) == multiset(expected.collect())


def test_dimension_bounds(spark):
    history = history_rows(spark, [
        ("C1", "Oslo", "active", "a@x.example", "2024-01-01 00:00:00", "h1", "2024-01-01 00:00:00",
         "2024-03-01 12:00:00"),
        ("C1", "Bergen", "active", "a@x.example", "2024-03-01 12:00:00", "h2", "2024-03-01 12:00:00", None),
    ])
    dim = {r["customer_version_number"]: r for r in dimension(CUSTOMERS, history).collect()}
    assert dim[1]["valid_from"].year == 1900 and not dim[1]["is_current"]
    assert dim[2]["valid_to"].year == 9999 and dim[2]["is_current"]
