"""Versioned tables on a shared file system.

A table is a folder of versions.  A version becomes visible once Spark has
committed it (its ``_SUCCESS`` marker exists); readers take the newest
committed version, so a half-written version never replaces a complete one.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def new_version_name(seq: int | None = None) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    lead = f"{seq:08d}-" if seq is not None else ""
    return f"v{lead}{stamp}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, base: str) -> list[str]:
    return [v for v in list_dirs(spark, base) if v.startswith("v") and exists(spark, f"{base}/{v}/_SUCCESS")]


def write_version(df: DataFrame, base: str, seq: int | None = None, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of the table at ``base``; returns its path."""
    path = f"{base.rstrip('/')}/{new_version_name(seq)}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, base: str) -> str | None:
    versions = committed_versions(spark, base)
    return f"{base.rstrip('/')}/{versions[-1]}" if versions else None


def read_latest(spark: SparkSession, base: str) -> DataFrame | None:
    path = latest_version(spark, base)
    return spark.read.parquet(path) if path else None


def publish(df: DataFrame, base: str) -> DataFrame:
    """Replace the table at ``base`` by ``df`` (as a new version) and read it back."""
    path = write_version(df, base)
    return df.sparkSession.read.parquet(path)


def fingerprint(spark: SparkSession, paths: list[str]) -> list[tuple[str, int, int, int]]:
    """(path, files, bytes, newest modification) of each path, from a recursive file listing."""
    out = []
    for path in paths:
        fs, p = _fs(spark, path)
        files = size = newest = 0
        if fs.exists(p):
            it = fs.listFiles(p, True)
            while it.hasNext():
                st = it.next()
                files += 1
                size += int(st.getLen())
                newest = max(newest, int(st.getModificationTime()))
        out.append((path, files, size, newest))
    return out
