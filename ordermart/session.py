"""Session settings and the shared work folder for tables a job writes."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job relies on.  Times are UTC instants; AQE picks
# broadcast joins from measured sizes and splits skewed shuffle partitions.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Rows of keys and money shrink to a few bytes when shuffled, so a larger share would fill a task's memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even when the split costs one more shuffle
    # (the as-of pick after the join needs its key partitioning).
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.ansi.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "ordermart", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**JOB_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the cluster's checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``).  In local
    mode a folder is created when none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="ordermart-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/ordermart/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
