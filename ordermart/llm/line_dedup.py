"""Lines that many documents share, found with DataFrame operations alone.

Hashes of lines are dealt into ranges of (hash, document) and sorted, so a line that fills a third
of the corpus spreads over many tasks.  Passing through a range, the first occurrence of a line in
a document counts that document once; a key's counts from all ranges are then added up.  What
returns to a document isn't text but the runs of lines to keep, a run-length encoded bitmap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import text as T
from ordermart.llm.tables import join_keys, row_key, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: str) -> Column:
    """A text's lines; null or empty has one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def shared_lines(documents: DataFrame, min_documents: int) -> DataFrame:
    """Positions of the lines to drop, per document that has any: d1, d2 (see row_key), drop."""
    lines = documents.select(*row_key(), F.posexplode(lines_of("text")).alias("line", "value"))
    lines = lines.select("d1", "d2", "line", F.translate(F.btrim("value", F.lit(T.SPACES)), UPPER, LOWER).alias("key"))
    lines = lines.filter(F.col("key") != "").select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("line"), "key").alias("h2"), "d1", "d2", "line")
    ranged = lines.repartitionByRange("h1", "h2", "d1", "d2").sortWithinPartitions("h1", "h2", "d1", "d2", "line")
    # The range holds all rows of a (line, document) next to each other, so this needs no shuffle.
    firsts = stored(ranged.groupBy("h1", "h2", "d1", "d2").agg(F.collect_set("line").alias("lines")), "line-firsts")
    shared = firsts.groupBy("h1", "h2").agg(F.count("*").alias("documents")).filter(F.col("documents") >= min_documents)
    dropped = join_keys(firsts, stored(shared, "shared-lines"), ["h1", "h2"], "documents")
    return dropped.groupBy("d1", "d2").agg(F.array_sort(F.flatten(F.collect_list("lines"))).alias("drop"))


def runs_between(drop: Column, n_lines: Column) -> Column:
    """The runs (start, length) of lines between the dropped ones."""
    edges = F.concat(F.array(F.lit(-1)), F.coalesce(drop, F.array().cast("array<int>")), F.array(n_lines))
    runs = F.transform(F.slice(edges, F.lit(2), F.size(edges) - 1), lambda end, i: F.struct(
        (F.get(edges, i) + 1).alias("start"), (end - F.get(edges, i) - 1).alias("length")))
    return F.filter(runs, lambda run: run["length"] > 0)


def cut(lines: Column, keep: Column) -> Column:
    """The lines within the runs, joined by newlines."""
    return F.array_join(F.flatten(F.transform(keep, lambda run: F.slice(lines, run["start"] + 1, run["length"]))), "\n")


def deduplicated(documents: DataFrame, min_documents: int = 10) -> DataFrame:
    """Find the lines that at least ``min_documents`` documents share, and the text without them.

    A line's key has ASCII whitespace stripped at both ends and A-Z lower-cased; empty keys are
    never dropped.  Rows that repeat an id and its text count as one document, and each gets the
    result.  A null text counts as empty.  Returns, for each input row: row (a struct of all its
    columns), n_lines, keep (runs of kept lines) and kept_text.
    """
    rows = documents.select(F.struct("*").alias("row"), *row_key())
    rows = rows.join(shared_lines(documents, min_documents), ["d1", "d2"], "left").withColumn("lines", lines_of("row.text"))
    rows = rows.select("row", "lines", F.size("lines").alias("n_lines"), runs_between(F.col("drop"), F.size("lines")).alias("keep"))
    return rows.select("row", F.col("n_lines").cast("long").alias("n_lines"), "keep", cut(F.col("lines"), F.col("keep")).alias("kept_text"))
