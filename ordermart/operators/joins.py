"""Joins: point-in-time (as-of) lookup with skew handling, orphans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of the non-NULL-key rows of ``df``.

    At most ``1 / share`` keys can qualify, so the result is safe to broadcast.
    Counting is a partial aggregate, cheap even for a very hot key.
    """
    keyed = df.where(F.col(key).isNotNull())
    total = keyed.select(F.count(F.lit(1))).scalar()
    return (keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= total * F.lit(share))
            .select(F.col(key).alias("_hot_key")))


def apart(key: Column, row_key: Sequence[str]) -> Column:
    """A join key that matches nothing where ``key`` is NULL, a different one for each row, so such rows
    spread over tasks instead of meeting in one."""
    return F.coalesce(key.cast("string"), F.concat(F.lit("\u0000"), F.xxhash64(*row_key).cast("string")))


def as_of(facts: DataFrame, dim: DataFrame, key: str, at: str, fact_key: str | Sequence[str],
          take: Mapping[str, str], rank: str, valid_from: str = "valid_from", valid_to: str = "valid_to",
          hot: DataFrame | None = None) -> DataFrame:
    """Left point-in-time join: for each fact row, the ``dim`` row of the same ``key`` whose
    ``[valid_from, valid_to)`` contains the fact's ``at``; the highest ``rank`` wins when
    several do.  ``take`` maps dim columns to output names (NULL when nothing matches).

    A key's versions are gathered into one array, highest rank first, so every fact meets one
    row and picks its version there, without another shuffle.  Facts with a NULL key join on a
    synthetic key that matches nothing, so they are spread over tasks instead of meeting in one.
    The versions of ``hot`` keys (a small frame with ``_hot_key``, e.g. from :func:`hot_keys`)
    are broadcast, and their facts are spread in the same way.
    """
    fact_keys = [fact_key] if isinstance(fact_key, str) else list(fact_key)
    version = F.struct(F.col(rank).alias("_rank"), F.col(valid_from).alias("_from"), F.col(valid_to).alias("_to"),
                       *[F.col(source).alias(name) for source, name in take.items()])
    by_key = dim.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("string").alias("_key")).agg(
        F.sort_array(F.collect_list(version), asc=False).alias("_versions"))
    probing, found = facts.withColumn("_probe", F.col(key).cast("string")), F.col("_versions")
    if hot is not None:
        few = hot.select(F.col("_hot_key").cast("string").alias("_hot"))
        few = by_key.join(F.broadcast(few), F.col("_key") == F.col("_hot")).select("_hot", F.col("_versions").alias("_hot_versions"))
        probing = (probing.join(F.broadcast(few), F.col("_probe") == F.col("_hot"), "left")
                   .withColumn("_probe", F.when(F.col("_hot").isNull(), F.col("_probe"))))
        found = F.coalesce("_hot_versions", "_versions")
    joined = probing.withColumn("_probe", apart(F.col("_probe"), fact_keys)).join(by_key, F.col("_probe") == F.col("_key"), "left")
    valid = F.filter(found, lambda v: (v["_from"] <= F.col(at)) & (F.col(at) < v["_to"]))
    return joined.withColumn("_version", F.get(valid, F.lit(0))).select(
        *facts.columns, *[F.col(f"_version.{name}").alias(name) for name in take.values()])


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` matches no parent value (exact comparison)."""
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.where(F.col(key).isNotNull()).join(parents, F.col(key) == F.col("_pk"), "left_anti")


def with_scalar(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Attach a one-value aggregate (a scalar subquery) to every row."""
    return df.withColumn(name, value)
