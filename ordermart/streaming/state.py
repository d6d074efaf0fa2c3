"""State of a stream as appended changes: a micro-batch writes what it changed and nothing else."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.visibility import RunMarks, with_visible_batch
from ordermart.plans.staging import CLEANERS
from ordermart.schemas import Entity
from ordermart.sources import store

#: After this many micro-batches their changes are merged, so readers don't meet ever more small files.
MERGE_EVERY = 50


def newest(rows: DataFrame, entity: Entity) -> DataFrame:
    """The row per key that staging keeps.  A partial aggregate, so merging merged rows changes nothing."""
    order = ["updated_at", "ingested_at"] + [c for c in entity.staged_columns if c not in (entity.key, "updated_at", "ingested_at")]
    best = rows.groupBy(entity.key).agg(F.max(F.struct(*order)).alias("_best"))
    return best.select(entity.key, *[F.col(f"_best.{c}").alias(c) for c in order])


def staged_changes(raw: DataFrame, entity: Entity, marks: RunMarks) -> DataFrame:
    """A micro-batch's visible raw rows, cleaned, one per key."""
    cleaned = CLEANERS[entity.name](with_visible_batch(raw, marks))
    return newest(cleaned.where(F.col(entity.key).isNotNull()), entity)


class AppendedState:
    """A table kept as changes by micro-batch under ``base``.

    ``merge`` reduces any union of changes to the state they give; it must not matter in which order or
    grouping changes are merged.  A micro-batch that runs again replaces its own changes, so a restart
    neither loses nor doubles any.
    """

    def __init__(self, spark: SparkSession, base: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.base, self.merge = spark, base, merge

    def _by_epoch(self, part: str) -> dict[int, str]:
        """The last complete write of each micro-batch."""
        return {int(v[1:9]): f"{self.base}/{part}/{v}" for v in store.committed_versions(self.spark, f"{self.base}/{part}")}

    def append(self, changes: DataFrame, epoch: int) -> DataFrame:
        """Write a micro-batch's changes and read them back."""
        if epoch and epoch % MERGE_EVERY == 0 and epoch not in self._by_epoch("merged"):
            store.write_version(self.merge(self.changes(epoch)), f"{self.base}/merged", seq=epoch)
        return self.spark.read.parquet(store.write_version(changes, f"{self.base}/changes", seq=epoch))

    def changes(self, before: int | None = None) -> DataFrame | None:
        """All changes of the micro-batches before one (by default all), not merged; none if there are none."""
        merged = {e: path for e, path in self._by_epoch("merged").items() if before is None or e <= before}
        start = max(merged, default=0)
        paths = [path for e, path in self._by_epoch("changes").items() if e >= start and (before is None or e < before)]
        paths += [merged[start]] if merged else []
        return self.spark.read.parquet(*paths) if paths else None
