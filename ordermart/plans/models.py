"""The shop's model graph: visible raw -> staging -> history -> dimensions -> facts -> marts.

``ShopModels`` builds each model once per instance.  Models asked for directly
stay lazy DataFrames.  Models that feed other models are written once as
tables in the instance's work folder (as a warehouse keeps one table per
layer) and read back, so each layer's shuffles run once, later layers read
pruned Parquet, and a lost executor never forces a rebuild from raw.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame

from ordermart.operators.visibility import RunMarks, committed, run_marks
from ordermart.plans import facts, history, marts, staging
from ordermart.schemas import CUSTOMERS, ENTITIES, PRODUCTS
from ordermart.session import new_run_dir
from ordermart.sources import store
from ordermart.sources.landing import run_together
from ordermart.sources.tables import ShopTables

MODEL_NAMES = (
    "stg_customers", "stg_products", "stg_orders", "stg_order_items", "dim_customer", "dim_product",
    "fct_orders", "fct_order_items", "mart_daily_revenue", "mart_top_products", "mart_customer_retention",
    "mart_customer_churn",
)

#: Published models and their layers.  Models of the staging layer are views, the others tables.
LAYERS = {
    "stg_customers": "staging", "stg_products": "staging", "stg_orders": "staging", "stg_order_items": "staging",
    "snp_customers": "snapshots", "snp_products": "snapshots",
    "dim_customer": "core", "dim_product": "core", "fct_orders": "core", "fct_order_items": "core",
    "mart_daily_revenue": "marts", "mart_top_products": "marts", "mart_customer_retention": "marts",
    "mart_customer_churn": "marts",
}

#: Models that can be written side by side, once those before them are.
STEPS = (
    ("stg_customers", "stg_products", "stg_orders", "stg_order_items"), ("snp_customers", "snp_products"),
    ("dim_customer", "dim_product"), ("fct_orders",), ("fct_order_items", "mart_daily_revenue", "mart_customer_retention"),
    ("mart_top_products", "mart_customer_churn"),
)


class ShopModels:
    def __init__(self, tables: ShopTables, workdir: str | None = None,
                 histories: dict[str, DataFrame] | None = None, run_ts: Column | None = None,
                 reuse: bool = False, marks: RunMarks | None = None):
        """``workdir`` holds the written models; with ``reuse`` a model already written
        there (a complete version) is read instead of rebuilt."""
        self.tables = tables
        if marks is not None:
            self.__dict__["marks"] = marks
        self._workdir = workdir
        self._reuse = reuse
        self._lazy: dict[str, DataFrame] = {}
        self._kept: dict[str, DataFrame] = {}
        self._paths: dict[str, str] = {}
        self._histories = dict(histories or {})
        self._run_ts = run_ts

    @property
    def spark(self):
        return self.tables.spark

    @property
    def workdir(self) -> str:
        if self._workdir is None:
            self._workdir = new_run_dir(self.spark, "models")
        return self._workdir

    def _model(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._lazy:
            self._lazy[name] = build()
        return self._lazy[name]

    def kept_table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The model written once to the work folder, for use by later models."""
        if name not in self._kept:
            base = f"{self.workdir}/{name}"
            path = store.latest_version(self.spark, base) if self._reuse else None
            if path is None:
                path = store.write_version(self._model(name, build), base)
            self._kept[name], self._paths[name] = self.spark.read.parquet(path), path
        return self._kept[name]

    @cached_property
    def load_runs(self) -> DataFrame:
        return self.tables.load_runs

    @cached_property
    def marks(self) -> RunMarks:
        return run_marks(self.load_runs)

    @property
    def run_ts(self) -> Column:
        """Time of the latest succeeded landing run: the snapshot's run time and the checks' 'now'."""
        if self._run_ts is None:
            self._run_ts = self.marks.last_run
        return self._run_ts

    def visible(self, entity: str) -> DataFrame:
        return self._model(f"visible_{entity}",
                           lambda: committed(self.tables.raw(entity), self.load_runs, self.marks))

    def staged(self, entity: str) -> DataFrame:
        return self._model(f"stg_{entity}", lambda: staging.STAGERS[entity](self.visible(entity)))

    def staged_table(self, entity: str) -> DataFrame:
        return self.kept_table(f"stg_{entity}", lambda: self.staged(entity))

    def history_before(self, entity: str) -> DataFrame:
        if entity in self._histories:
            return self._histories[entity]
        return self.tables.history(ENTITIES[entity])

    def snapshot(self, entity: str) -> DataFrame:
        """History after applying the current staged state at the latest run."""
        e = ENTITIES[entity]
        return self._model(f"snapshot_{entity}", lambda: history.snapshot(
            e, self.history_before(entity), self.staged_table(entity), self.run_ts))

    def snapshot_table(self, entity: str) -> DataFrame:
        return self.kept_table(f"snapshot_{entity}", lambda: self.snapshot(entity))

    @property
    def dim_customer(self) -> DataFrame:
        return self._model("dim_customer", lambda: history.dimension(CUSTOMERS, self.snapshot_table("customers")))

    @property
    def dim_product(self) -> DataFrame:
        return self._model("dim_product", lambda: history.dimension(PRODUCTS, self.snapshot_table("products")))

    def dim_table(self, entity: str) -> DataFrame:
        """The dimension, written once: facts, marts, reports and tests all read it."""
        name = "dim_customer" if entity == "customers" else "dim_product"
        return self.kept_table(name, lambda: getattr(self, name))

    @property
    def fct_orders(self) -> DataFrame:
        return self._model("fct_orders", lambda: facts.order_facts(
            self.staged_table("orders"), self.dim_table("customers")))

    @property
    def fct_orders_table(self) -> DataFrame:
        return self.kept_table("fct_orders", lambda: self.fct_orders)

    @property
    def fct_order_items(self) -> DataFrame:
        return self._model("fct_order_items", lambda: facts.item_facts(
            self.staged_table("order_items"), self.fct_orders_table, self.dim_table("products")))

    @property
    def fct_order_items_table(self) -> DataFrame:
        return self.kept_table("fct_order_items", lambda: self.fct_order_items)

    @property
    def mart_daily_revenue(self) -> DataFrame:
        return self._model("mart_daily_revenue", lambda: marts.daily_revenue(self.fct_orders_table))

    @property
    def mart_top_products(self) -> DataFrame:
        return self._model("mart_top_products", lambda: marts.product_sales(
            self.fct_order_items_table, self.dim_table("products")))

    @property
    def mart_customer_retention(self) -> DataFrame:
        return self._model("mart_customer_retention", lambda: marts.retention(self.fct_orders_table))

    @property
    def mart_customer_churn(self) -> DataFrame:
        return self._model("mart_customer_churn", lambda: marts.churn(self.mart_table("mart_customer_retention")))

    def mart_table(self, name: str) -> DataFrame:
        return self.kept_table(name, lambda: getattr(self, name))

    def model(self, name: str) -> DataFrame:
        """A model by its table name (stg_*, dim_*, fct_*, mart_*), as a lazy DataFrame."""
        if name.startswith("stg_"):
            return self.staged(name[len("stg_"):])
        return getattr(self, name)

    def model_table(self, name: str) -> DataFrame:
        """A model by its table name, written once and read back."""
        if name.startswith("snp_"):
            return self.snapshot_table(name[len("snp_"):])
        if name.startswith("stg_"):
            return self.staged_table(name[len("stg_"):])
        if name.startswith("dim_"):
            return self.dim_table("customers" if name == "dim_customer" else "products")
        if name == "fct_orders":
            return self.fct_orders_table
        if name == "fct_order_items":
            return self.fct_order_items_table
        return self.mart_table(name)

    def write_all(self) -> None:
        """Write every model that isn't written yet, independent ones as concurrent Spark jobs."""
        for names in STEPS:
            run_together([partial(self.model_table, name) for name in names])

    def written(self, name: str) -> str:
        """Folder of a model's written rows, by its table name (snp_* for histories)."""
        self.model_table(name)
        return self._paths[name.replace("snp_", "snapshot_")]
