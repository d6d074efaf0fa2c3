"""From raw documents to a training mix: four filters and a sampler, each a stage of its own.

Run with ``run(spark, folder)``, where the folder holds documents, labels and benchmark tables.
Each stage takes what the one before it kept, and its rows are written before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import decontaminate, line_dedup, mixing, near_duplicates, toxicity
from ordermart.llm.jobs import table
from ordermart.llm.tables import stored
from ordermart.llm.text import tuned


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language, learned from the labelled ones."""
    tuned(spark)
    net = toxicity.fit(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return docs.filter(~toxicity.rejected(net, toxicity.score(net)))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    tuned(spark)
    found = line_dedup.deduplicated(docs)
    changed = {"text": F.when(F.col("row.text").isNotNull(), F.col("kept_text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(changed["text"]).cast("long")
    return found.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    tuned(spark)
    return near_duplicates.one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.clean(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: pieces of text by output shard and slot, sources at their target weights."""
    tuned(spark)
    return mixing.texts(mixing.mixed(docs), docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stage's result written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
