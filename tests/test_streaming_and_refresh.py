"""Streaming jobs end in the batch results; the daily refresh stops at the gate and resumes."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ordermart.jobs import modelling, streams
from ordermart.jobs.refresh import STEPS, daily_refresh
from ordermart.operators.scd2_replay import replay
from ordermart.operators.visibility import RunMarks
from ordermart.plans.history import replay_rows, run_table, snapshot
from ordermart.plans.staging import clean_customers, stage_customers
from ordermart.schemas import CUSTOMERS, ORDERS
from ordermart.session import new_run_dir
from ordermart.streaming import customers as stream_customers
from ordermart.streaming.orders import OrderStream
from tests.builders import history_rows, load_runs, raw_customer, raw_customers, ts
from tests.compare import multiset
from tests.conftest import data_dir


def test_stream_latest_orders_equals_staging(spark):
    folder = f"{data_dir()}/sf0.001"
    assert multiset(streams.stream_latest_orders(spark, folder).collect()) == \
        multiset(modelling.stg_orders(spark, folder).collect())


def test_stream_daily_revenue_restart_does_not_double_count(spark):
    folder = f"{data_dir()}/sf0.001"
    base = new_run_dir(spark, "test_stream_daily_revenue")
    first = streams.stream_daily_revenue(spark, folder, base=base).collect()
    again = streams.stream_daily_revenue(spark, folder, base=base).collect()
    expected = modelling.mart_daily_revenue(spark, folder).collect()
    assert multiset(first) == multiset(expected) == multiset(again)


def test_per_batch_history_never_closes_absent_keys(spark):
    runs = load_runs(spark, [("b1", "full_refresh", "2024-01-02 02:00:00", "succeeded"),
                             ("b2", "incremental", "2024-01-03 02:00:00", "succeeded")])
    raw = raw_customers(spark, [
        raw_customer("C1", "2024-01-01 00:00:00", "2024-01-02 02:00:01", "b1"),
        raw_customer("C2", "2024-01-01 00:00:00", "2024-01-02 02:00:01", "b1"),
        raw_customer("C1", "2024-01-02 10:00:00", "2024-01-03 02:00:01", "b2", city="Bergen"),
    ])
    history = history_rows(spark, [])
    table = run_table(runs)
    rows = replay_rows(CUSTOMERS, raw, table, clean_customers)
    out = replay(history, rows, table, "customer_id", CUSTOMERS.tracked, 1, 2, cumulative=False,
                 close_missing=False).select(*history.columns)
    expected = history
    for batch, at in (("b1", "2024-01-02 02:00:00"), ("b2", "2024-01-03 02:00:00")):
        staged = stage_customers(raw.where(F.col("batch_id") == batch))
        expected = snapshot(CUSTOMERS, expected, staged, F.to_timestamp(F.lit(at)), close_missing=False)
        expected = spark.createDataFrame(expected.collect(), history.schema)
    got = out.collect()
    assert multiset(got) == multiset(expected.collect())
    assert [r for r in got if r["customer_id"] == "C2"][0]["valid_to"] is None


def test_daily_refresh_fails_on_model_tests_after_publishing(spark):
    from ordermart.jobs.refresh import MODEL_TESTS, ModelTestsFailed, _load_report
    from ordermart.sources.store import read_latest

    folder = f"{data_dir()}/sf0.001"
    base = new_run_dir(spark, "test_daily_refresh_skip_gate")
    with pytest.raises(ModelTestsFailed):
        daily_refresh(spark, folder, base=base, skip_gate=True, fail_on_test_failure=True)
    report = _load_report(spark, base)
    failed = {step for step in STEPS if report[step][0] == "failed"}
    assert failed and failed <= set(MODEL_TESTS)
    assert all(report[step][0] == "done" for step in STEPS if step not in failed)
    assert read_latest(spark, f"{base}/steps/mart_check_report").count() == 15


@pytest.mark.parametrize("files", [[[0, 1, 2, 3, 4]], [[3], [4, 1], [2, 0]]])
def test_stream_customer_snapshot_matches_per_batch_loop(spark, tmp_path, files, monkeypatch):
    """Also when later runs arrive first and a run is split over files."""
    monkeypatch.setattr(stream_customers, "MERGE_EVERY", 2)
    folder = str(tmp_path / "shop")
    runs = load_runs(spark, [("b1", "full_refresh", "2024-01-02 02:00:00", "succeeded"),
                             ("b2", "incremental", "2024-01-03 02:00:00", "failed"),
                             ("b3", "incremental", "2024-01-04 02:00:00", "succeeded")])
    raw = raw_customers(spark, [
        raw_customer("C1", "2024-01-01 00:00:00", "2024-01-02 02:00:01", "b1"),
        raw_customer("C2", "2024-01-01 00:00:00", "2024-01-02 02:00:01", "b1", city="Rome"),
        raw_customer("C1", "2024-01-02 09:00:00", "2024-01-03 02:00:01", "b2", city="Lima"),   # failed run
        raw_customer("C1", "2024-01-03 09:00:00", "2024-01-04 02:00:01", "b3", city="Bergen"),
        raw_customer("C3", "2024-01-03 09:00:00", "2024-01-04 02:00:01", None),                # no batch
    ])
    history = history_rows(spark, [
        ("C2", "Rome", "active", "a@x.example", "2023-06-01 00:00:00", "h2", "2023-06-01 00:00:00", None)])
    rows = raw.collect()
    for some in files:
        part = spark.createDataFrame([rows[i] for i in some], raw.schema).coalesce(1)
        part.write.mode("append").parquet(f"{folder}/raw_customers.parquet")
    runs.write.parquet(f"{folder}/load_runs.parquet")
    history.write.parquet(f"{folder}/customer_history.parquet")

    expected = history
    for batch, at in (("b1", "2024-01-02 02:00:00"), ("b3", "2024-01-04 02:00:00")):
        staged = stage_customers(raw.where(F.col("batch_id") == batch))
        expected = snapshot(CUSTOMERS, expected, staged, F.to_timestamp(F.lit(at)), close_missing=False)
        expected = spark.createDataFrame(expected.collect(), history.schema)
    got = streams.stream_customer_snapshot(spark, folder, max_files_per_trigger=1).select(*history.columns)
    assert multiset(got.collect()) == multiset(expected.collect())


def test_a_repeated_micro_batch_changes_revenue_once(spark):
    """After a stop between the write of orders and that of revenue, the batch runs again."""
    def orders(*rows):
        common = {"order_status": "paid", "subtotal": Decimal("5.00"), "total_amount": Decimal("4.00"), "ingested_at": ts("2025-01-09 00:00:00")}
        values = [common | {"order_id": key, "customer_id": buyer, "order_date": ts(f"2025-01-0{day} 10:00:00"), "updated_at": ts(f"2025-01-0{day} 10:00:00")} for key, buyer, day in rows]
        return spark.createDataFrame([tuple(v.get(c) for c in ORDERS.raw_columns) for v in values], ORDERS.raw_schema)

    state = OrderStream(spark, new_run_dir(spark, "test"), RunMarks(None, None, ()))
    state.take_revenue(orders(("O1", "C1", 1), ("O2", "C1", 1), ("O3", None, 1)), 0)
    moved = orders(("O1", "C1", 2))
    state.take_orders(moved, 1)
    for _ in range(2):
        state.take_revenue(moved, 1)
        got = {r["order_date"].day: tuple(r)[1:] for r in state.daily_revenue().collect()}
        assert got == {1: (2, 1, Decimal("10.00"), Decimal("8.00"), Decimal("4.00")), 2: (1, 1, Decimal("5.00"), Decimal("4.00"), Decimal("4.00"))}
    # The second batch wrote its order and two changed days, not the rest.
    assert state.orders.changes().count() == 4 and state.revenue.changes().count() == 4
