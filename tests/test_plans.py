"""Plan shape: filters reach the scan, no Python in the model path, no cartesian products."""

from ordermart.plans.models import ShopModels
from ordermart.sources.tables import ShopTables
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_visible_rows_filter_is_pushed_to_the_scan(spark):
    m = ShopModels(ShopTables(spark, f"{data_dir()}/sf0.001"))
    plan = _plan(m.visible("orders").select("order_id"))
    assert "PushedFilters" in plan and "batch_id" in plan.split("PushedFilters")[1][:400]


def test_mart_plans_stay_in_the_jvm(spark):
    m = ShopModels(ShopTables(spark, f"{data_dir()}/sf0.001"))
    for df in (m.mart_daily_revenue, m.mart_top_products, m.fct_order_items):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_staging_limits_each_key_before_the_shuffle(spark):
    m = ShopModels(ShopTables(spark, f"{data_dir()}/sf0.001"))
    df = m.staged("order_items")
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_line_facts_have_no_nested_loop_join(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        m = ShopModels(ShopTables(spark, f"{data_dir()}/sf0.001"))
        df = m.fct_order_items
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "SortMergeJoin" in plan


def test_version_lookup_does_not_shuffle_facts_again(spark):
    from ordermart.operators.joins import as_of
    facts = spark.range(1000).selectExpr("cast(id AS string) AS line", "'p' AS product", "timestamp'2024-01-01' AS at")
    versions = spark.range(3).selectExpr("'p' AS product", "id AS n", "timestamp'2023-01-01' AS valid_from",
                                         "timestamp'2025-01-01' AS valid_to")
    plan = _plan(as_of(facts, versions, "product", "at", "line", {"n": "version"}, "n"))
    assert "Window" not in plan and "hashpartitioning(line" not in plan
