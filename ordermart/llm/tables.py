"""Intermediate tables in the shared folder, and joins that withstand very frequent keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.session import new_run_dir

#: A key held by at least one row in this many is frequent; there can't be more such keys than that.
FREQUENT_SHARE = 2000


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows as Parquet in the shared folder and read them back.

    What follows then starts from files, so a lost executor costs no recomputation and two uses
    see the same rows.
    """
    path = f"{new_run_dir(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """128 bits, d1 and d2, that name a document by its id and text; repeated rows share them."""
    return [F.xxhash64(doc_id, text).alias("d1"), F.xxhash64(F.lit("document"), text, doc_id).alias("d2")]


def join_keys(rows: DataFrame, keys: DataFrame, on: list[str], count: str) -> DataFrame:
    """Inner join of rows with one row per key, where ``count`` says how often a key occurs in rows.

    Keys held by more than one row in FREQUENT_SHARE are broadcast: there are at most
    FREQUENT_SHARE of them.  No other key is large enough to overload a task of the shuffled join.
    """
    total = keys.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * FREQUENT_SHARE > total
    few = F.broadcast(keys.filter(frequent))
    rest = rows.join(F.broadcast(keys.filter(frequent).select(*on)), on, "left_anti")
    return rows.join(few, on).unionByName(rest.join(keys.filter(~frequent), on))


def labelled_sample(documents: DataFrame, labels: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Labelled documents, at most so many ids of each ``label`` as ``sizes`` says.

    Ids are picked by their hash, so the sample is the same on every run.  Only ids are shuffled; the
    picked ones are few and broadcast to the documents.  ``labels`` has one row per doc_id.
    """
    known = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    picked = None
    for label, size in sizes.items():
        some = known.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        picked = some if picked is None else picked.unionByName(some)
    return documents.join(F.broadcast(picked), "doc_id")
