"""Raw checks, the raw gate, mart checks and model tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.jobs.common import job_tables, models
from ordermart.operators.quality import union_all
from ordermart.plans import checks, checks_by_run
from ordermart.plans.history import run_table
from ordermart.plans.models import MODEL_NAMES, ShopModels
from ordermart.schemas import ENTITIES
from ordermart.session import new_run_dir
from ordermart.sources import store
from ordermart.sources.tables import ShopTables


def _counts(df: DataFrame) -> DataFrame:
    return df.select("check_name", "violation_count")


def check_non_empty(spark: SparkSession, root: str) -> DataFrame:
    """Flag each raw table that has no visible rows."""
    return checks.non_empty(models(spark, root).visible)


def check_keys_present(spark: SparkSession, root: str) -> DataFrame:
    """Visible raw rows whose identifying keys are NULL or blank, per table."""
    return _counts(checks.evaluate_rules(models(spark, root).visible, checks.key_rules()))


def check_order_dates(spark: SparkSession, root: str) -> DataFrame:
    """Visible raw orders whose order time is missing, before 2020 or more than a day after the last run."""
    m = models(spark, root)
    return _counts(checks.evaluate_rules(m.visible, checks.order_date_rules(m.run_ts)))


def check_numeric_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Visible raw rows with missing or negative money, or a missing or non-positive quantity."""
    return _counts(checks.evaluate_rules(models(spark, root).visible, checks.numeric_rules()))


def check_line_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Visible raw lines whose amount is missing, negative or off from quantity x price - discount."""
    return _counts(checks.evaluate_rules(models(spark, root).visible, checks.line_amount_rules()))


def check_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Visible raw orders whose amounts are missing, negative or do not balance."""
    return _counts(checks.evaluate_rules(models(spark, root).visible, checks.order_total_rules()))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Visible raw child rows whose stored foreign key matches no parent row."""
    return _counts(checks.references(models(spark, root).visible))


def check_status_domains(spark: SparkSession, root: str) -> DataFrame:
    """Visible raw rows whose status is NULL or outside its domain (exact comparison)."""
    return _counts(checks.evaluate_rules(models(spark, root).visible, checks.status_rules()))


def check_lineage_present(spark: SparkSession, root: str) -> DataFrame:
    """Visible raw rows of the four tables missing a lineage column."""
    return _counts(checks.lineage_present(models(spark, root).visible))


def check_surplus_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows beyond the first per stored key value, per raw table (a warning)."""
    return _counts(checks.evaluate_rules(models(spark, root).visible, checks.surplus_rules()))


def raw_report_of(m: ShopModels) -> DataFrame:
    """The 25 raw checks of a model graph as one sorted report."""
    return checks.raw_report(m.visible, m.run_ts)


def raw_check_report(spark: SparkSession, root: str) -> DataFrame:
    """All 25 raw checks as one sorted report with severity, status and details."""
    return raw_report_of(models(spark, root))


def raw_gate(spark: SparkSession, root: str, fail_on_warn: bool = False) -> DataFrame:
    """Failed and warned raw checks and the exit code that stops or passes the daily run."""
    return checks.raw_gate(raw_report_of(models(spark, root)), fail_on_warn)


def checked_runs(shop: ShopTables, base: str) -> DataFrame:
    """The raw checks after every landing run, kept under ``base`` with the counts they come from.

    Only batches landed since the last call are read, and rows without a batch id.  Rows reported once
    never change later.  A stopped call leaves no report, so the next one starts over.
    """
    spark = shop.spark
    reports = [f"{base}/reports/{v}" for v in store.committed_versions(spark, f"{base}/reports")]
    ends = [int(path.rsplit("/", 1)[1][1:9]) for path in reports]
    applied = max(ends, default=0)
    runs = run_table(shop.load_runs)
    # One row per landing run, the same ones in all steps.
    runs = spark.createDataFrame(runs.collect(), runs.schema)
    count = runs.count()
    if reports and applied >= count:
        return spark.read.parquet(*reports).drop("_run")

    new = [r["batch_id"] for r in runs.where(F.col("_run") > applied).select("batch_id").collect()]
    landed = F.col("batch_id").isNull() | F.col("batch_id").isin(new) if applied else F.lit(True)
    fresh = checks_by_run.partial_counts(lambda entity: shop.raw(entity).where(landed), runs)
    counts = checks_by_run.PartialCounts(*(
        spark.read.parquet(store.write_version(part, f"{base}/{name}", seq=count)) for name, part in vars(fresh).items()))
    if applied:
        # Earlier batches still visible, each under the last run of its id; rows without one were counted anew.
        epoch = runs.where(F.col("_run") == applied).first()["_epoch"]
        last = F.broadcast(runs.groupBy("batch_id").agg(F.max("_run").alias("_run")).select("_run"))

        def earlier(name: str) -> DataFrame:
            newest = {int(v[1:9]): f"{base}/{name}/{v}" for v in store.committed_versions(spark, f"{base}/{name}")}
            return spark.read.parquet(*(newest[end] for end in ends)).where(F.col("_epoch") >= epoch).join(last, "_run", "left_semi")

        counts = counts.plus(checks_by_run.PartialCounts(earlier("violations"), earlier("keys")))
    before = spark.read.parquet(reports[-1]).where(F.col("_run") == applied) if reports else None
    found = checks_by_run.after_each_run(counts, runs).where(F.col("_run") > applied)
    reports.append(store.write_version(checks_by_run.report(found, runs, before), f"{base}/reports", seq=count))
    return spark.read.parquet(*reports).drop("_run")


def raw_checks_by_run(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """All raw checks as they stood after each load, to see which load brought or cured which fault.

    With the same ``warehouse`` folder, a later call only reads what was landed since.
    """
    return checked_runs(job_tables(spark, root, warehouse), f"{warehouse or new_run_dir(spark, 'raw_checks_by_run')}/checked_runs")


def mart_report_of(m: ShopModels) -> DataFrame:
    """The mart business checks of a model graph."""
    return checks.mart_checks(m.mart_table("mart_daily_revenue"), m.mart_table("mart_top_products"),
                              m.mart_table("mart_customer_retention"), m.mart_table("mart_customer_churn"))


def mart_check_report(spark: SparkSession, root: str) -> DataFrame:
    """The 15 business checks on the four marts, with a failed-row count each."""
    return mart_report_of(models(spark, root))


def test_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per declared unique model column: values that occur more than once."""
    return checks.unique_tests(models(spark, root).model_table)


def test_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Per declared model relationship: child rows whose value has no parent."""
    return checks.relationship_tests(models(spark, root).model_table)


def test_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Per enumerated model column: distinct non-NULL values outside its accepted list."""
    return checks.accepted_values_tests(models(spark, root).model_table)


def model_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every column of the staged, core and mart models."""
    m = models(spark, root)
    return union_all(checks.null_counts(name, m.model_table(name)) for name in MODEL_NAMES)


def model_test_report(spark: SparkSession, root: str) -> DataFrame:
    """All declared column tests of the models in one report: unique, relationships, accepted values, not null."""
    return checks.model_tests(models(spark, root).model_table)


def customer_record_faults(spark: SparkSession, root: str) -> DataFrame:
    """Visible raw customer rows breaking the source's record contract, with every fault named."""
    return checks.customer_record_faults(models(spark, root).visible("customers"))


def product_record_faults(spark: SparkSession, root: str) -> DataFrame:
    """Visible raw product rows breaking the source's record contract, with every fault named."""
    return checks.record_faults(models(spark, root).visible("products"), ENTITIES["products"])


def order_record_faults(spark: SparkSession, root: str) -> DataFrame:
    """Visible raw order rows breaking the source's record contract, with every fault named."""
    return checks.record_faults(models(spark, root).visible("orders"), ENTITIES["orders"])


def order_item_record_faults(spark: SparkSession, root: str) -> DataFrame:
    """Visible raw order-line rows breaking the source's record contract, with every fault named."""
    return checks.record_faults(models(spark, root).visible("order_items"), ENTITIES["order_items"])
