"""Landing API pages into the raw tables, full refreshes and manual amendments.

Raw tables are append-only Parquet folders partitioned by ``batch_id``.  A
batch becomes visible to modelling only when the load log records it as
succeeded, and that record is written after every table of the batch, so a
failed or half-written load is never read.  A batch is rewritten with
dynamic partition overwrite, so a retry replaces its own partial output
instead of duplicating it; batches already recorded are skipped.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import BATCH_PREFIX, ENTITIES, LOAD_RUNS_SCHEMA, Entity
from ordermart.sources.pages import typed_any, unnest_pages
from ordermart.sources.store import exists, list_dirs, new_version_name

DATASETS = ("customers", "products", "orders", "order_items")
SOURCE_SYSTEM = "shop_api"
# Folder, within a landing folder, of rows from incremental loads and amendments.
CHANGES = "changes"


def batch_of(day: Column) -> Column:
    """Batch id of a landing day: ``api_ingestion_<yyyyMMdd>_020000``."""
    return F.concat(F.lit(BATCH_PREFIX), F.date_format(day, "yyyyMMdd"), F.lit("_020000"))


def landing_time(day: Column) -> Column:
    """A landing day's run time: 02:00 UTC."""
    return F.to_timestamp(day) + F.expr("INTERVAL 2 HOURS")


def with_batch(df: DataFrame) -> DataFrame:
    day = F.to_date("fetched_at")
    return df.withColumn("batch_id", batch_of(day)).withColumn("_landed_at", landing_time(day))


def stamp(typed: DataFrame, entity: Entity, source_system: str = SOURCE_SYSTEM) -> DataFrame:
    """Raw rows: the entity's fields plus lineage (landing time, batch, source, record JSON)."""
    return typed.select(*[n for n, _ in entity.raw_fields], F.col("_landed_at").alias("ingested_at"),
                        "batch_id", F.lit(source_system).alias("source_system"),
                        F.col("record").alias("raw_payload"))


def write_batches(df: DataFrame, path: str, parts: tuple[str, ...] = ("batch_id",)) -> None:
    """Replace the partitions present in ``df`` under ``path`` (other partitions stay)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def run_together(jobs) -> None:
    """Run independent writes as concurrent Spark jobs and re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        for future in [pool.submit(job) for job in jobs]:
            future.result()


def record_runs(spark: SparkSession, runs: DataFrame, log_path: str) -> None:
    runs.select(*LOAD_RUNS_SCHEMA.fieldNames()).write.mode("append").parquet(log_path)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    if exists(spark, log_path):
        return spark.read.parquet(log_path)
    return spark.createDataFrame([], LOAD_RUNS_SCHEMA)


def land_records(pages: DataFrame, target: str, load_runs: DataFrame, source_system: str = SOURCE_SYSTEM,
                 epoch: int | None = None) -> None:
    """Write the records of ``pages`` into ``target/raw_<dataset>`` and ``target/quarantine`` (by dataset).

    Pages of batches that ``load_runs`` records as succeeded are skipped.  Output
    is partitioned by batch (and by ``_epoch`` when given, so that a stream's
    micro-batches never replace each other and a retried micro-batch replaces
    only its own output).  The (dataset, batch) pairs seen are kept in
    ``target/_seen`` so that empty batches are reported too.
    """
    spark = pages.sparkSession
    done = load_runs.where(F.col("run_status") == "succeeded").select(F.col("batch_id").alias("_done"))
    pending = with_batch(pages).join(done, F.col("batch_id") == F.col("_done"), "left_anti")
    pending = pending.drop("_done", "batch_id", "_landed_at")
    parts = ("batch_id", "_epoch") if epoch is not None else ("batch_id",)

    def tagged(df: DataFrame) -> DataFrame:
        return df.withColumn("_epoch", F.lit(epoch)) if epoch is not None else df

    # Parse once for all endpoints; every output reads the typed records.
    entities = [ENTITIES[n] for n in DATASETS]
    work = f"{target}/_typed" + (f"/_epoch={epoch}" if epoch is not None else "")
    recs = with_batch(unnest_pages(pending.where(F.col("endpoint").isin(list(DATASETS))), keep_variant=True))
    typed_any(recs, entities).drop("_rec").write.mode("overwrite").partitionBy("endpoint").parquet(work)
    typed = read_written(spark, work)
    seen = with_batch(pages).select(F.col("endpoint").alias("dataset"), "batch_id", "_landed_at").distinct()
    write_batches(tagged(seen), f"{target}/_seen", parts)
    if typed is None:
        return
    def land(name: str):
        mine = typed.where((F.col("endpoint") == name) & (F.size("_faults") == 0))
        return lambda: write_batches(tagged(stamp(mine, ENTITIES[name], source_system)),
                                     f"{target}/raw_{name}", parts)

    run_together([land(name) for name in DATASETS]
                 + [lambda: write_batches(tagged(quarantined(typed)), f"{target}/quarantine", ("dataset", *parts))])


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A folder this module wrote, or None when it holds no rows (an empty write leaves no data files)."""
    if not exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # no data files
            return None
        raise


def landing_summary(spark: SparkSession, target: str) -> DataFrame:
    """Rows appended and quarantined per dataset and batch seen, from the typed records written."""
    typed = read_written(spark, f"{target}/_typed")
    seen = spark.read.parquet(f"{target}/_seen").select("dataset", "batch_id").distinct()
    if typed is None:
        counts = spark.createDataFrame([], "dataset string, batch_id string, rows_appended bigint, "
                                           "rows_quarantined bigint")
    else:
        counts = typed.groupBy(F.col("endpoint").alias("dataset"), "batch_id").agg(
            F.count_if(F.size("_faults") == 0).alias("rows_appended"),
            F.count_if(F.size("_faults") > 0).alias("rows_quarantined"))
    return (seen.join(counts, ["dataset", "batch_id"], "left")
            .select("dataset", "batch_id",
                    F.coalesce("rows_appended", F.lit(0)).cast("bigint").alias("rows_appended"),
                    F.coalesce("rows_quarantined", F.lit(0)).cast("bigint").alias("rows_quarantined")))


def record_landed(spark: SparkSession, target: str, load_runs: DataFrame, mode: str = "incremental") -> None:
    """Record every batch landed under ``target`` and not yet recorded as a succeeded run."""
    done = load_runs.where(F.col("run_status") == "succeeded").select(F.col("batch_id").alias("_done"))
    mine = read_log(spark, f"{target}/load_runs").select(F.col("batch_id").alias("_done"))
    new_runs = (spark.read.parquet(f"{target}/_seen").select("batch_id", "_landed_at").distinct()
                .join(done.unionByName(mine), F.col("batch_id") == F.col("_done"), "left_anti")
                .select("batch_id", F.lit(mode).alias("load_mode"), F.col("_landed_at").alias("started_at"),
                        F.current_timestamp().alias("finished_at"), F.lit("succeeded").alias("run_status")))
    record_runs(spark, new_runs, f"{target}/load_runs")


def land_pages(pages: DataFrame, target: str, load_runs: DataFrame, source_system: str = SOURCE_SYSTEM,
               mode: str = "incremental") -> DataFrame:
    """Land every pending page into ``target/raw_<dataset>`` as daily batches.

    ``load_runs`` is the log as it stands (batches it records as succeeded are
    skipped); new runs are appended to ``target/load_runs`` only after all four
    tables are written.  Uncastable records go to ``target/quarantine`` (by dataset)
    with page_id, ordinal, record and failing field.  Returns one row per
    dataset and batch present in the pages: rows_appended, rows_quarantined.
    """
    spark = pages.sparkSession
    land_records(pages, target, load_runs, source_system)
    summary_path = f"{target}/_landing_summary/{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    landing_summary(spark, target).write.parquet(summary_path)
    record_landed(spark, target, load_runs, mode)
    return spark.read.parquet(summary_path)


class EmptyExtract(RuntimeError):
    """A full refresh found datasets without a landable record."""


def latest_day(pages: DataFrame) -> str | None:
    """The latest UTC day on which pages were fetched, as yyyy-MM-dd."""
    return pages.select(F.date_format(F.max(F.to_date("fetched_at")), "yyyy-MM-dd")).first()[0]


def day_records(pages: DataFrame, day: str | None, work: str) -> DataFrame:
    """One day's records of all datasets, typed once and written to ``work``: the full extract of the source."""
    day = day or latest_day(pages)
    wanted = pages.where((F.to_date("fetched_at") == F.to_date(F.lit(day))) & F.col("endpoint").isin(list(DATASETS)))
    typed = typed_any(with_batch(unnest_pages(wanted, keep_variant=True)), [ENTITIES[n] for n in DATASETS]).drop("_rec")
    typed.write.mode("overwrite").parquet(work)
    return pages.sparkSession.read.schema(typed.schema).parquet(work)


def quarantined(typed: DataFrame) -> DataFrame:
    """Records that did not cast, with where they came from and the fields at fault."""
    return typed.where(F.size("_faults") > 0).select(
        F.col("endpoint").alias("dataset"), "page_id", "ordinal", "record",
        F.array_join("_faults", ",").alias("failing_field"), "batch_id")


def run_of_day(spark: SparkSession, day: str, mode: str) -> DataFrame:
    """The load log's row for a succeeded run of one day."""
    d = F.to_date(F.lit(day))
    return spark.range(1).select(batch_of(d).alias("batch_id"), F.lit(mode).alias("load_mode"),
                                 landing_time(d).alias("started_at"), F.current_timestamp().alias("finished_at"),
                                 F.lit("succeeded").alias("run_status"))


def full_refresh(pages: DataFrame, target: str, day: str | None = None,
                 source_system: str = SOURCE_SYSTEM) -> DataFrame:
    """Replace the four raw tables with one day's extract, refusing before any write if a dataset is empty.

    The new tables are written to a fresh version folder, numbered by the full
    refreshes recorded before; the record in ``target/load_runs`` is written last,
    so readers switch to the new version only once all four tables are complete.
    """
    spark = pages.sparkSession
    day = day or latest_day(pages)
    log = read_log(spark, f"{target}/load_runs")
    position = log.count()
    version = f"{target}/full_refresh/{new_version_name(refreshes(log))}"
    typed = day_records(pages, day, f"{version}/_typed")
    good = typed.where(F.size("_faults") == 0)
    counts = {r["endpoint"]: r["count"] for r in good.groupBy("endpoint").count().collect()}
    empty = [n for n in DATASETS if n not in counts]
    if empty:
        raise EmptyExtract(f"full refresh of {day} refused: no landable records for {', '.join(empty)}")
    for n in DATASETS:
        stamp(good.where(F.col("endpoint") == n), ENTITIES[n], source_system) \
            .write.partitionBy("batch_id").parquet(f"{version}/raw_{n}.parquet")
    quarantined(typed).write.parquet(f"{version}/quarantine")
    run = run_of_day(spark, day, "full_refresh")
    run.withColumn("position", F.lit(position)).write.parquet(f"{version}/load_runs.parquet")
    record_runs(spark, run, f"{target}/load_runs")
    return spark.createDataFrame([(n, counts[n]) for n in DATASETS], "dataset string, rows_loaded bigint")


def refreshes(log: DataFrame) -> int:
    """Full refreshes recorded in a load log."""
    return log.where(F.col("load_mode") == "full_refresh").count()


class Refresh(NamedTuple):
    """A full refresh: the folder of its raw tables, its batch, and how many runs were recorded before it."""

    folder: str
    batch_id: str
    position: int


def current_refresh(spark: SparkSession, target: str) -> Refresh | None:
    """The latest recorded full refresh under ``target``."""
    number = refreshes(read_log(spark, f"{target}/load_runs"))
    if not number:
        return None
    # Of several attempts at one refresh only the last was recorded.
    lead = new_version_name(number - 1).split("-")[0]
    folder = f"{target}/full_refresh/" + [v for v in list_dirs(spark, f"{target}/full_refresh") if v.startswith(f"{lead}-")][-1]
    run = spark.read.parquet(f"{folder}/load_runs.parquet").first()
    return Refresh(folder, run["batch_id"], run["position"])


def amend(newest: DataFrame, changes: dict[str, Column], batch_id: str, ingested_at: str) -> DataFrame:
    """Copies of raw rows with ``changes`` applied, updated_at one day later and a new batch stamp."""
    out = newest
    for c, expr in changes.items():
        out = out.withColumn(c, expr)
    return (out.withColumn("updated_at", F.col("updated_at") + F.expr("INTERVAL 1 DAY"))
            .withColumn("batch_id", F.lit(batch_id))
            .withColumn("ingested_at", F.to_timestamp(F.lit(ingested_at)))
            .select(*newest.columns))


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Write rows into a new raw table folder (partitioned by batch) and return what was written."""
    df.write.partitionBy("batch_id").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_changes(rows: DataFrame, target: str, table: str, started_at: str) -> None:
    """Add an amendment's written rows to ``target`` and record its batch as a run, which makes them visible."""
    spark = rows.sparkSession
    number = read_log(spark, f"{target}/load_runs").count()
    write_batches(rows.withColumn("_load", F.lit(number)), f"{target}/{CHANGES}/{table}", ("batch_id", "_load"))
    run = rows.select("batch_id").distinct().select(
        "batch_id", F.lit("incremental").alias("load_mode"), F.to_timestamp(F.lit(started_at)).alias("started_at"),
        F.current_timestamp().alias("finished_at"), F.lit("succeeded").alias("run_status"))
    record_runs(spark, run, f"{target}/load_runs")


def high_water_mark(visible_raw: DataFrame, col: str = "updated_at") -> Column:
    """Scalar: the greatest ``col`` among the visible raw rows (NULL when there are none)."""
    return visible_raw.select(F.max(col)).scalar()


def changed_since(typed: DataFrame, mark: Column) -> DataFrame:
    """Records updated at or after the mark, and those whose update time can't be read; all without a mark.

    The mark is inclusive, so the newest rows of the previous load come again;
    staging keeps one row per key.
    """
    return typed.where(mark.isNull() | (F.col("updated_at") >= mark) | F.array_contains("_faults", "updated_at"))


def incremental_load(pages: DataFrame, visible: Callable[[str], DataFrame], target: str, day: str | None = None,
                     source_system: str = SOURCE_SYSTEM) -> DataFrame:
    """Append what changed at the source since the last load, for all four raw tables or none.

    ``visible`` gives a dataset's visible raw rows, whose newest ``updated_at`` is the mark.  Rows go to
    ``target/changes/raw_<dataset>`` and uncastable records to ``target/changes/quarantine``; the run is recorded in
    ``target/load_runs`` last, and rows count only from then on.  Each load has a partition numbered by
    the loads recorded before it, so a retry replaces its own partial output and nothing else.
    Returns per dataset the mark, rows_loaded and rows_quarantined.
    """
    spark = pages.sparkSession
    day = day or latest_day(pages)
    number = read_log(spark, f"{target}/load_runs").count()
    typed = day_records(pages, day, f"{target}/_changed/{number}")
    marks = None
    for n in DATASETS:
        mark = visible(n).agg(F.max("updated_at").alias("high_water_mark")).select(F.lit(n).alias("dataset"), "high_water_mark")
        marks = mark if marks is None else marks.unionByName(mark)
    # Four rows, read before anything is appended.
    marks = spark.createDataFrame(marks.collect(), marks.schema)
    joined = typed.join(F.broadcast(marks), F.col("endpoint") == F.col("dataset")).drop("dataset")
    changed = changed_since(joined, F.col("high_water_mark")).withColumn("_load", F.lit(number))
    good = F.size("_faults") == 0
    for n in DATASETS:
        rows = changed.where(good & (F.col("endpoint") == n))
        write_batches(stamp(rows, ENTITIES[n], source_system).withColumn("_load", F.lit(number)),
                      f"{target}/{CHANGES}/raw_{n}", ("batch_id", "_load"))
    write_batches(quarantined(changed).withColumn("_load", F.lit(number)), f"{target}/{CHANGES}/quarantine",
                  ("dataset", "batch_id", "_load"))
    counts = changed.groupBy(F.col("endpoint").alias("dataset")).agg(
        F.count_if(good).alias("rows_loaded"), F.count_if(~good).alias("rows_quarantined"))
    report = marks.join(counts, "dataset", "left").select(
        "dataset", "high_water_mark", F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce("rows_quarantined", F.lit(0)).cast("bigint").alias("rows_quarantined"))
    record_runs(spark, run_of_day(spark, day, "incremental"), f"{target}/load_runs")
    return report
