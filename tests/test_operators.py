"""Cleaning, deduplication, point-in-time joins, quality rules, ranking and sketches on hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart.functions.clean import clean_enum, clean_text
from ordermart.operators import filters
from ordermart.operators.dedup import latest
from ordermart.operators.joins import as_of, hot_keys
from ordermart.operators.quality import Rule, evaluate, rows_where, surplus_rows
from ordermart.operators.ranking import positions, top_k
from ordermart.operators.sketches import heavy_hitters
from ordermart.plans.staging import stage_customers
from tests.builders import raw_customer, raw_customers


def test_clean_text_keeps_tabs(spark):
    df = spark.createDataFrame([(" a ",), ("   ",), (None,), ("\tb",)], "v string")
    assert [r[0] for r in df.select(clean_text("v")).collect()] == ["a", None, None, "\tb"]
    df = spark.createDataFrame([(" Active ",), ("Active\t",), ("archived",)], "v string")
    assert [r[0] for r in df.select(clean_enum("v", ["active"])).collect()] == ["active", None, None]


def test_staging_merges_padded_keys_and_breaks_ties(spark):
    raw = raw_customers(spark, [
        raw_customer(" C1 ", "2024-01-02 00:00:00", "2024-01-03 00:00:00", "b1", city="Oslo"),
        raw_customer("C1", "2024-01-02 00:00:00", "2024-01-03 00:00:00", "b1", city="Bergen"),  # tie on both times
        raw_customer("C1", None, "2024-01-09 00:00:00", "b2", city="Rome"),                    # NULL time is oldest
        raw_customer("  ", "2024-01-05 00:00:00", "2024-01-06 00:00:00", "b1"),                # blank key dropped
    ])
    rows = stage_customers(raw).collect()
    assert len(rows) == 1 and rows[0]["customer_id"] == "C1" and rows[0]["city"] == "Oslo"
    again = stage_customers(raw.orderBy(F.rand(7)).union(raw)).collect()
    assert again == rows


def test_latest_keeps_one_row_per_key_with_hot_key(spark):
    rows = [("hot", i, None) for i in range(500)] + [("k2", 1, None), ("k2", 3, None)]
    df = spark.createDataFrame(rows, "k string, updated_at int, ingested_at int").repartition(8)
    out = {r["k"]: r["updated_at"] for r in latest(df, "k").collect()}
    assert out == {"hot": 499, "k2": 3}


def _t(s):
    return dt.datetime.fromisoformat(s)


def test_as_of_probes_midnight_and_picks_highest_version(spark):
    facts = spark.createDataFrame([
        ("o1", "c1", dt.date(2024, 3, 1)), ("o2", "c1", dt.date(2024, 3, 2)), ("o3", None, dt.date(2024, 3, 2)),
        ("o4", "c9", dt.date(2024, 3, 2))], "order_id string, customer_id string, order_date date") \
        .withColumn("_at", F.to_timestamp("order_date"))
    dim = spark.createDataFrame([
        ("v1", "c1", _t("1900-01-01 00:00:00"), _t("2024-03-01 12:00:00"), 1),
        ("v2", "c1", _t("2024-03-01 12:00:00"), _t("9999-12-31 00:00:00"), 2),
        ("v3", "c1", _t("2024-03-01 12:00:00"), _t("9999-12-31 00:00:00"), 3)],
        "sk string, customer_id string, valid_from timestamp, valid_to timestamp, n int")
    out = {r["order_id"]: r["sk"] for r in as_of(facts, dim, "customer_id", "_at", "order_id", {"sk": "sk"}, "n")
           .collect()}
    assert out == {"o1": "v1", "o2": "v3", "o3": None, "o4": None}
    hot = hot_keys(facts, "customer_id", 0.5)
    spread = {r["order_id"]: r["sk"] for r in as_of(facts, dim, "customer_id", "_at", "order_id", {"sk": "sk"}, "n",
                                                    hot=hot).collect()}
    assert spread == out


def test_surplus_rows_counts_repeats_beyond_first(spark):
    df = spark.createDataFrame([("C1",), ("C1",), ("C1",), (" C1",), ("",), (None,), ("C2",)], "k string")
    (row,) = evaluate(df, [Rule("dup", surplus_rows("k"), "dup", "WARN"),
                           Rule("blank", rows_where(F.col("k") == ""))]).collect()[:1]
    assert row["violation_count"] == 2


def test_positions_match_a_sort(spark):
    df = spark.createDataFrame([(i % 7, f"k{i:03d}") for i in range(200)], "n int, k string").repartition(5)
    got = [(r["position"], r["k"]) for r in positions(df, [F.col("n").desc(), F.col("k")]).collect()]
    want = sorted(((n, k) for n, k in ((i % 7, f"k{i:03d}") for i in range(200))), key=lambda x: (-x[0], x[1]))
    assert sorted(got) == [(i + 1, k) for i, (_, k) in enumerate(want)]
    page = top_k(df, [F.col("k")], 5, offset=10).collect()
    assert [(r["position"], r["k"]) for r in page] == [(i + 1, f"k{10 + i:03d}") for i in range(5)]


def test_positions_keep_every_row_over_many_ranges(spark):
    """Ranges are sized by sampled bytes, so uneven wide rows would shift them between two evaluations."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        df = spark.range(60_000).select((F.col("id") % 97).alias("n"), F.col("id").alias("k"),
                                        F.repeat(F.lit("wide"), (F.col("id") % 40).cast("int")).alias("text"))
        row = positions(df, [F.col("n").desc(), F.col("k")]).agg(
            F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tuple(row) == (60_000, 60_000, 1, 60_000)


def test_page_limits(spark):
    df = spark.createDataFrame([("a",)], "customer_id string")
    with pytest.raises(ValueError):
        filters.page(df, "customer_id", limit=501)
    out = filters.page(df, "customer_id", limit=10, offset=5).collect()
    assert out == []


def test_heavy_hitters_against_exact_shares(spark):
    rows = [("hot", 5)] * 300 + [(f"p{i % 40}", 1) for i in range(2000)] + [("mid", 1)] * 40 + [(None, 9)]
    df = spark.createDataFrame(rows, "product_id string, quantity int").repartition(6)
    total = sum(q for k, q in rows if k is not None)
    exact = {}
    for k, q in rows:
        if k is not None:
            exact[k] = exact.get(k, 0) + q
    got = {r["product_id"]: r["approx_share"] for r in heavy_hitters(df, "product_id", "quantity").collect()}
    for k, v in exact.items():
        share = v / total
        if share >= 0.01:
            assert k in got
        if share < 0.005:
            assert k not in got
        if k in got:
            assert abs(got[k] - share) <= 0.0025
