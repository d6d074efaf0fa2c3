"""Published models by layer and name.

The catalogue is a small table of entries kept in versions.  A model's rows are written first; then a new
version of the catalogue makes readers of all its changed entries switch at once.  A table's entry names
the folder of its rows, a view's entry holds its definition, which is built anew at each reading.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources import store


class Entry(NamedTuple):
    layer: str
    model: str
    kind: str
    source: str


class UnknownModel(LookupError):
    """No model was published under this layer and name."""


class Catalogue:
    """The models published under a folder.  One job at a time may publish; any number may read."""

    def __init__(self, spark: SparkSession, folder: str, view: Callable[[SparkSession, str], DataFrame] | None = None):
        """``view`` builds a view from its definition; without it only tables can be read."""
        self.spark, self.folder, self.view = spark, folder, view

    def entries(self) -> list[Entry]:
        """What is published now: one entry for each model."""
        now = store.read_latest(self.spark, self.folder)
        return [] if now is None else [Entry(**row.asDict()) for row in now.collect()]

    def publish(self, changed: Iterable[Entry]) -> None:
        """Replace or add entries, all in one step."""
        all_entries = {(e.layer, e.model): e for e in [*self.entries(), *changed]}
        table = self.spark.createDataFrame(list(all_entries.values()), "layer string, model string, kind string, source string")
        store.write_version(table.coalesce(1), self.folder)

    def read(self, layer: str, model: str) -> DataFrame:
        for entry in self.entries():
            if (entry.layer, entry.model) == (layer, model):
                return self.view(self.spark, entry.source) if entry.kind == "view" else self.spark.read.parquet(entry.source)
        raise UnknownModel(f"no model {model!r} is published in layer {layer!r}")
