"""Quality by hierarchical empirical Bayes: a document's own evidence and that of its site.

The classifier of :mod:`ordermart.llm.quality` gives each document a probability.  Their sums by
host, and by path within a host, are posterior rates, shrunk toward the level above: a path
with few documents takes its host's rate, a host with few documents the global one.  The
strength of each shrinkage is estimated from the spread between groups.  A document's verdict
then moves its own odds by how far its path's rate lies from the global one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Odds are kept off 0 and 1 by this much.
EDGE = 1e-6


def strength(groups: DataFrame, within: Column) -> Column:
    """Prior documents a group is worth, by the method of moments (a one-row aggregate).

    The spread of group rates beyond chance gives the strength: m(1-m)/spread - 1, between 1 and
    10,000; without any spread it's the upper end.
    """
    mean = F.sum("good") / F.sum("n")
    chance = F.sum(within * (1 - within)) / F.sum("n")
    spread = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - within, 2)) / F.sum("n") - chance
    return F.when(spread > 0, F.least(F.greatest(mean * (1 - mean) / spread - 1, F.lit(1.0)), F.lit(1e4))).otherwise(1e4)


def logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(EDGE)), F.lit(1 - EDGE))
    return F.ln(p / (1 - p))


def judged(scored: DataFrame, host: str, path: str, keep_at: float = 0.5) -> DataFrame:
    """``scored`` (doc_id, own_quality, and site columns) with site rates, posterior and verdict.

    Null hosts and paths form groups of their own.  Groups are summed before any shuffle of rows,
    and only their sums meet the documents.
    """
    rows = scored.select("doc_id", "own_quality", F.to_json(F.struct(F.col(host).alias("h"))).alias("host_key"),
                         F.to_json(F.struct(F.col(host).alias("h"), F.col(path).alias("p"))).alias("path_key"))
    paths = rows.groupBy("host_key", "path_key").agg(F.sum("own_quality").alias("good"), F.count("*").alias("n"))
    hosts = paths.groupBy("host_key").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = hosts.agg((F.sum("good") / F.sum("n")).alias("global_rate"))
    # One row each, so these joins add columns to the group sums.
    hosts = hosts.join(F.broadcast(total), F.lit(True))
    hosts = hosts.join(F.broadcast(hosts.agg(strength(hosts, F.col("global_rate")).alias("k"))), F.lit(True))
    hosts = hosts.select("host_key", "global_rate", ((F.col("good") + F.col("k") * F.col("global_rate")) / (F.col("n") + F.col("k"))).alias("host_rate"))
    paths = paths.join(hosts, "host_key")
    paths = paths.join(F.broadcast(paths.agg(strength(paths, F.col("host_rate")).alias("k"))), F.lit(True))
    paths = paths.select("path_key", "global_rate", "host_rate", ((F.col("good") + F.col("k") * F.col("host_rate")) / (F.col("n") + F.col("k"))).alias("path_rate"))
    odds = logit(F.col("own_quality")) + logit(F.col("path_rate")) - logit(F.col("global_rate"))
    return (rows.join(paths, "path_key")
            .withColumn("quality", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "own_quality", "host_rate", "path_rate", "quality", (F.col("quality") >= keep_at).alias("kept")))
