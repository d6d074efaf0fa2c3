"""Access to the shop's tables stored as Parquet under one root folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import ENTITIES, Entity
from ordermart.sources import landing
from ordermart.sources.catalogue import Catalogue, UnknownModel


@dataclass(frozen=True)
class ShopTables:
    """Tables of one shop: ``<root>/<name>.parquet`` (a file or a partitioned folder)."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def raw(self, entity: Entity | str) -> DataFrame:
        e = ENTITIES[entity] if isinstance(entity, str) else entity
        return self.table(e.raw_table)

    @property
    def load_runs(self) -> DataFrame:
        return self.table("load_runs")

    @property
    def api_pages(self) -> DataFrame:
        return self.table("api_pages")

    @property
    def full_pages(self) -> DataFrame:
        """Responses to requests for every record, as a full refresh makes them."""
        return self.table("full_pages")

    def history(self, entity: Entity | str) -> DataFrame:
        e = ENTITIES[entity] if isinstance(entity, str) else entity
        return self.table(f"{e.name[:-1]}_history")


class LandedTables(ShopTables):
    """The shop's tables as the jobs that wrote to the ``landed`` folder left them.

    Raw tables gain the batches, loads and amendments landed there; after a full refresh its tables
    replace the original ones.  History is the version published last.
    """

    def __init__(self, spark: SparkSession, root: str, landed: str):
        object.__setattr__(self, "spark", spark)
        object.__setattr__(self, "root", root)
        object.__setattr__(self, "landed", landed.rstrip("/"))

    def raw(self, entity: Entity | str) -> DataFrame:
        e = ENTITIES[entity] if isinstance(entity, str) else entity
        refresh = landing.current_refresh(self.spark, self.landed)
        base = super().raw(e) if refresh is None else self.spark.read.parquet(f"{refresh.folder}/{e.raw_table}.parquet")
        batches = landing.read_written(self.spark, f"{self.landed}/{e.raw_table}")
        changes = landing.read_written(self.spark, f"{self.landed}/{landing.CHANGES}/{e.raw_table}")
        if refresh is not None:
            # What was landed before the refresh is replaced, also under the refresh's own batch id.
            batches = batches and batches.where(F.col("batch_id") != refresh.batch_id)
            changes = changes and changes.where(F.col("_load") > refresh.position)
        for extra in (batches, changes):
            if extra is not None:
                base = base.unionByName(extra.select(*base.columns))
        return base

    @property
    def load_runs(self) -> DataFrame:
        landed = landing.read_written(self.spark, f"{self.landed}/load_runs")
        return self.table("load_runs") if landed is None else self.table("load_runs").unionByName(landed)

    @property
    def catalogue_folder(self) -> str:
        """Where jobs publish the models they build from these tables."""
        return f"{self.landed}/catalogue"

    def history(self, entity: Entity | str) -> DataFrame:
        e = ENTITIES[entity] if isinstance(entity, str) else entity
        try:
            return Catalogue(self.spark, self.catalogue_folder).read("snapshots", f"snp_{e.name}")
        except UnknownModel:
            return super().history(entity)
