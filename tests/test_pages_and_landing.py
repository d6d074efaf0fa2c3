"""API pages: unnesting, strict casts with quarantine, landing twice, full refresh refusal."""

import datetime as dt

import pytest
from ordermart.session import new_run_dir
from ordermart.sources import landing

PAGE_SCHEMA = ("page_id long, base_url string, endpoint string, updated_after string, request_offset int, "
               "request_limit int, http_status int, fetched_at timestamp, body string")

# Page bodies below are made up for the tests.
ITEM_OK = ('{"order_item_id": "I1", "order_id": "O1", "product_id": "P1", "quantity": 2, "unit_price": "12.50", '
           '"discount_amount": 0.5, "line_amount": 24.5, "created_at": "2026-01-01T00:00:00Z", '
           '"updated_at": "2026-01-01T01:00:00+00:00", "extra": 1}')
ITEM_BAD_QTY = '{"order_item_id": "I2", "quantity": "two", "unit_price": "1.00"}'
ITEM_BAD_MONEY = '{"order_item_id": "I3", "quantity": "3", "unit_price": "12,5O"}'


def _pages(spark, bodies):
    at = dt.datetime(2026, 1, 1, 2, 0, 20)
    return spark.createDataFrame([(i, "https://shop.example", ep, None, 0, 500, st, at, b)
                                  for i, (ep, st, b) in enumerate(bodies)], PAGE_SCHEMA)


def test_landing_twice_appends_nothing_new(spark):
    pages = _pages(spark, [("customers", 200, '{"data": [{"customer_id": "C1"}]}'),
                           ("products", 200, '{"data": []}'), ("orders", 200, '{"data": []}'),
                           ("order_items", 200, '{"data": [' + ITEM_OK + ']}')])
    target = new_run_dir(spark, "test_landing")
    empty_log = spark.createDataFrame([], "batch_id string, load_mode string, started_at timestamp, "
                                          "finished_at timestamp, run_status string")
    first = {(r["dataset"], r["rows_appended"]) for r in landing.land_pages(pages, target, empty_log).collect()}
    assert first == {("customers", 1), ("products", 0), ("orders", 0), ("order_items", 1)}
    log = spark.read.parquet(f"{target}/load_runs")
    assert [r["batch_id"] for r in log.collect()] == ["api_ingestion_20260101_020000"]
    landing.land_pages(pages, target, log)
    assert spark.read.parquet(f"{target}/raw_customers").count() == 1


def test_full_refresh_refuses_empty_datasets(spark):
    pages = _pages(spark, [("customers", 200, '{"data": [{"customer_id": "C1"}]}'),
                           ("products", 200, '{"data": []}')])
    with pytest.raises(landing.EmptyExtract, match="products"):
        landing.full_refresh(pages, new_run_dir(spark, "test_full_refresh"))


def _extract(spark):
    """One day's full extract: three customers (one with an unreadable time), a product, an order and a line."""
    customers = ",".join(f'{{"customer_id": "{key}", "updated_at": "{at}"}}' for key, at in (
        ("C1", "2025-12-30T00:00:00Z"), ("C2", "2025-12-31T00:00:00Z"), ("C3", "yesterday")))
    return _pages(spark, [("customers", 200, f'{{"data": [{customers}]}}'),
                          ("products", 200, '{"data": [{"product_id": "P1"}]}'),
                          ("orders", 200, '{"data": [{"order_id": "O1"}]}'),
                          ("order_items", 200, '{"data": [' + ITEM_OK + ']}'), ("customers", 503, "unavailable")])


def test_full_refresh_replaces_all_four_tables(spark):
    target = new_run_dir(spark, "test_full_refresh")
    loaded = {r["dataset"]: r["rows_loaded"] for r in landing.full_refresh(_extract(spark), target).collect()}
    assert loaded == {"customers": 2, "products": 1, "orders": 1, "order_items": 1}
    (run,) = spark.read.parquet(f"{target}/load_runs").collect()
    assert (run["batch_id"], run["load_mode"], run["run_status"]) == ("api_ingestion_20260101_020000", "full_refresh", "succeeded")
    version = f"{target}/full_refresh/*"
    assert {r["customer_id"] for r in spark.read.parquet(f"{version}/raw_customers.parquet").collect()} == {"C1", "C2"}
    assert [r["failing_field"] for r in spark.read.parquet(f"{version}/quarantine").collect()] == ["updated_at"]


def test_incremental_load_appends_from_the_mark_on(spark):
    from ordermart.schemas import ENTITIES
    from tests.builders import raw_customer, raw_customers
    target = new_run_dir(spark, "test_incremental")
    landed = raw_customers(spark, [raw_customer("C2", "2025-12-31 00:00:00", "2025-12-31 02:00:00", "b1")])

    def visible(name):
        return landed if name == "customers" else spark.createDataFrame([], ENTITIES[name].raw_schema)

    for turn in (1, 2):  # the mark is inclusive, so the newest customer comes again each time
        got = {r["dataset"]: (r["rows_loaded"], r["rows_quarantined"]) for r in landing.incremental_load(_extract(spark), visible, target).collect()}
        assert got == {"customers": (1, 1), "products": (1, 0), "orders": (1, 0), "order_items": (1, 0)}
        assert [r["customer_id"] for r in spark.read.parquet(f"{target}/changes/raw_customers").collect()] == ["C2"] * turn
        assert spark.read.parquet(f"{target}/load_runs").count() == turn
