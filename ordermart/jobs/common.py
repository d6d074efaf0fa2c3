"""Helpers shared by the job entry points.

Jobs over the same shop share the models they write: models live in a folder
named after a fingerprint of the input tables (file counts, sizes and
modification times) and of the library's code, so a model is built once per
state of its inputs and every later job reads it.  Any change to an input or
to the code gives a new folder and a rebuild.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.visibility import RunMarks, run_marks
from ordermart.plans.models import LAYERS, ShopModels
from ordermart.session import prepare, shared_root
from ordermart.sources import store
from ordermart.sources.catalogue import Catalogue, Entry
from ordermart.sources.tables import LandedTables, ShopTables

MODEL_INPUTS = ("raw_customers", "raw_products", "raw_orders", "raw_order_items", "load_runs",
                "customer_history", "product_history")


def _code_digest() -> str:
    package = Path(__file__).resolve().parents[1]
    h = hashlib.sha256()
    for f in sorted(package.rglob("*.py")):
        h.update(f.relative_to(package).as_posix().encode())
        h.update(f.read_bytes())
    return h.hexdigest()


CODE_DIGEST = _code_digest()
_MARKS: dict[str, RunMarks] = {}


def tables(spark: SparkSession, root: str) -> ShopTables:
    """The shop's tables under ``root``, with the session prepared for the jobs."""
    return ShopTables(prepare(spark), root)


def job_tables(spark: SparkSession, root: str, warehouse: str | None) -> ShopTables:
    """The shop's tables as given, or as earlier jobs left them in a ``warehouse`` folder."""
    return tables(spark, root) if warehouse is None else LandedTables(prepare(spark), root, warehouse)


def model_dir(spark: SparkSession, root: str) -> str:
    """Shared folder of the models built from ``root`` in its current state."""
    paths = [f"{root.rstrip('/')}/{name}.parquet" for name in MODEL_INPUTS]
    state = repr((CODE_DIGEST, store.fingerprint(spark, paths)))
    return f"{shared_root(spark)}/ordermart/models/{hashlib.sha256(state.encode()).hexdigest()[:24]}"


def models(spark: SparkSession, root: str, shared: bool = True, warehouse: str | None = None) -> ShopModels:
    """The model graph of the shop at ``root``; with ``shared`` it reuses models written by earlier jobs.

    With a ``warehouse`` folder the models are built anew from the tables as earlier jobs left them there.
    """
    if warehouse is not None:
        return ShopModels(LandedTables(prepare(spark), root, warehouse), workdir=f"{warehouse}/models/{store.new_version_name()}")
    t = tables(spark, root)
    if not shared:
        return ShopModels(t)
    workdir = model_dir(spark, root)
    if workdir not in _MARKS:
        _MARKS[workdir] = run_marks(t.load_runs)
    return ShopModels(t, workdir=workdir, reuse=True, marks=_MARKS[workdir])


def catalogue_dir(spark: SparkSession, root: str, warehouse: str | None = None) -> str:
    """Stable folder of the catalogue of a shop's published models."""
    if warehouse is not None:
        return f"{warehouse}/catalogue"
    shop = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/ordermart/warehouse/{shop}/catalogue"


def view(spark: SparkSession, definition: str) -> DataFrame:
    """A published view: its staged model built from the shop's tables as they are now."""
    of = json.loads(definition)
    return ShopModels(job_tables(spark, of["root"], of["warehouse"])).staged(of["entity"])


def catalogue(spark: SparkSession, folder: str) -> Catalogue:
    """The catalogue in a folder, to read published models by layer and name."""
    return Catalogue(prepare(spark), folder, view)


def entries(m: ShopModels, names: Sequence[str], warehouse: str | None = None) -> list[Entry]:
    """Catalogue entries of models; those that are tables are written unless they are already."""
    out = []
    for name in names:
        layer = LAYERS[name]
        if layer == "staging":
            definition = {"root": m.tables.root, "warehouse": warehouse, "entity": name[len("stg_"):]}
            out.append(Entry(layer, name, "view", json.dumps(definition)))
        else:
            out.append(Entry(layer, name, "table", m.written(name)))
    return out


def publish(spark: SparkSession, root: str, name: str, warehouse: str | None = None) -> DataFrame:
    """Publish one model of the shop and read back what its readers now see.

    The table is written once, for later models and for readers; they see the previous one until then.
    """
    published = catalogue(spark, catalogue_dir(spark, root, warehouse))
    published.publish(entries(models(spark, root, warehouse=warehouse), [name], warehouse))
    return published.read(LAYERS[name], name)
