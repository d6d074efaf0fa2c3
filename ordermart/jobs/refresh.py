"""The daily run: land pending pages, gate on the raw checks, then rebuild and test every model.

Every step's output is written under the run folder before the next step
starts, and the step report is saved after each step, so a rerun with the
same folder resumes with the first step not yet done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.jobs.common import catalogue, entries
from ordermart.plans import checks
from ordermart.plans.models import LAYERS, ShopModels
from ordermart.session import new_run_dir, prepare
from ordermart.sources import landing, store
from ordermart.sources.tables import LandedTables

STEPS = (
    "land_pending_pages", "raw_check_report", "raw_gate", "stg_customers", "stg_products", "stg_orders",
    "stg_order_items", "snapshot_customers", "snapshot_products", "dim_customer", "dim_product", "fct_orders",
    "fct_order_items", "mart_daily_revenue", "mart_top_products", "mart_customer_retention",
    "mart_customer_churn", "test_unique_keys", "test_relationships", "test_accepted_values", "mart_check_report",
)
LAST_MODEL = "mart_customer_churn"
MODEL_TESTS = ("test_unique_keys", "test_relationships", "test_accepted_values")
REPORT_SCHEMA = "position int, step string, status string, row_count bigint"


class ModelTestsFailed(RuntimeError):
    """A model test failed after the models were published."""


def _report_path(base: str) -> str:
    return f"{base}/_steps"


def _load_report(spark: SparkSession, base: str) -> dict[str, tuple[str, int | None]]:
    latest = store.read_latest(spark, _report_path(base))
    if latest is None:
        return {}
    return {r["step"]: (r["status"], r["row_count"]) for r in latest.collect()}


def _save_report(spark: SparkSession, base: str, done: dict[str, tuple[str, int | None]]) -> DataFrame:
    rows = [(i + 1, s, *done.get(s, ("skipped", None))) for i, s in enumerate(STEPS)]
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    store.write_version(df, _report_path(base))
    return df


def daily_refresh(spark: SparkSession, root: str, base: str | None = None, skip_gate: bool = False,
                  fail_on_test_failure: bool = False, warehouse: str | None = None) -> DataFrame:
    """Run (or resume) the daily refresh; returns one row per step with its status and row count.

    ``base`` holds one run and is given again to resume it.  ``warehouse`` holds what one day leaves to
    the next: landed batches and the published models, histories included.  After a stop at the gate the
    raw checks run anew.  A failing model test shows in its step's status; with ``fail_on_test_failure`` it
    also raises ``ModelTestsFailed``, after the models are published.
    """
    prepare(spark)
    base = base or new_run_dir(spark, "daily_refresh")
    done = _load_report(spark, base)
    if done.get("raw_gate", ("",))[0] == "stopped":
        del done["raw_check_report"], done["raw_gate"]
    landed = warehouse or f"{base}/landed"
    tables = LandedTables(spark, root, landed)
    m = ShopModels(tables, workdir=f"{base}/models", reuse=True)

    def finish(step: str, written: DataFrame, status: str = "done") -> None:
        done[step] = (status, written.count())
        _save_report(spark, base, done)

    def kept(step: str, report: DataFrame) -> DataFrame:
        return store.publish(report, f"{base}/steps/{step}")

    for step in STEPS:
        if done.get(step, ("",))[0] == "done":
            continue
        if step == "land_pending_pages":
            finish(step, landing.land_pages(tables.api_pages, landed, tables.load_runs))
        elif step == "raw_check_report":
            finish(step, kept(step, checks.raw_report(m.visible, m.run_ts)))
        elif step == "raw_gate":
            gate = kept(step, checks.raw_gate(store.read_latest(spark, f"{base}/steps/raw_check_report")))
            code = gate.first()["exit_code"]
            if code == 1 and not skip_gate:
                finish(step, gate, "stopped")
                return _save_report(spark, base, done)
            finish(step, gate)
        elif step.startswith("snapshot_"):
            finish(step, m.snapshot_table(step[len("snapshot_"):]))
        elif step in MODEL_TESTS:
            tests = {"test_unique_keys": checks.unique_tests, "test_relationships": checks.relationship_tests,
                     "test_accepted_values": checks.accepted_values_tests}[step]
            verdicts = kept(step, tests(m.model_table))
            finish(step, verdicts, "failed" if verdicts.where(F.col("status") == "fail").head(1) else "done")
        elif step == "mart_check_report":
            finish(step, kept(step, checks.mart_checks(
                m.mart_table("mart_daily_revenue"), m.mart_table("mart_top_products"),
                m.mart_table("mart_customer_retention"), m.mart_table("mart_customer_churn"))))
        else:
            written = m.model_table(step)
            if step == LAST_MODEL:
                # All models are complete, so readers switch to them.
                catalogue(spark, tables.catalogue_folder).publish(entries(m, LAYERS, landed))
            finish(step, written)
    report = _save_report(spark, base, done)
    failed = [t for t in MODEL_TESTS if done[t][0] == "failed"]
    if failed and fail_on_test_failure:
        raise ModelTestsFailed(f"{', '.join(failed)} failed; the models are published")
    return report
