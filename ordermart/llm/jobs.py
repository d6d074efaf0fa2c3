"""Corpus jobs: each takes (spark, folder) and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (
    byte_model,
    collocations,
    decontaminate,
    licences,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    repeats,
    site_quality,
    token_counts,
    toxicity,
)
from ordermart.llm.tables import stored
from ordermart.llm.text import fold_of, tuned
from ordermart.session import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tuned(spark).read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds.

    Returns doc_id, held_out (in the fold not learned from), score, predicted (score at least 0.7)
    and rejected (score at least the threshold of the document's language).
    """
    documents = table(spark, folder, "documents")
    net = toxicity.fit(documents.filter(fold_of(3) != 1), table(spark, folder, "labels"))
    scored = documents.select("doc_id", "lang", (fold_of(3) == 1).alias("held_out"), toxicity.score(net).alias("score"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
                         toxicity.rejected(net, F.col("score")).alias("rejected"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and the quality classifier's verdict for every document."""
    documents = table(spark, folder, "documents")
    return quality.rules(documents, quality.fit(documents, table(spark, folder, "labels")))


def site_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document with the evidence of its source and the source's language section."""
    documents = table(spark, folder, "documents")
    model = quality.fit(documents, table(spark, folder, "labels"))
    scored = documents.select("doc_id", "source", "lang", quality.good_probability(model).alias("own_quality"))
    return site_quality.judged(stored(scored, "own-quality"), "source", "lang")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten documents or more share.

    Returns doc_id, n_lines, n_dropped, kept_sha256 (of the remaining text) and keep (the runs of
    kept lines).
    """
    found = line_dedup.deduplicated(table(spark, folder, "documents"))
    kept = F.aggregate("keep", F.lit(0).cast("long"), lambda n, run: n + run["length"])
    return found.select("row.doc_id", "n_lines", (F.col("n_lines") - kept).alias("n_dropped"),
                        F.sha2(F.col("kept_text"), 256).alias("kept_sha256"), "keep")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes of every document."""
    return mixing.taken(mixing.mixed(table(spark, folder, "documents")))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the place."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that names a licence, with the notice's line and similarity."""
    return licences.notices(table(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document by the byte model and by word unigrams.

    Both learn from six of seven folds; held_out marks the seventh.
    """
    documents = table(spark, folder, "documents")
    corpus = byte_model.learned(documents.filter(fold_of(7) != 2))
    rows = documents.select("doc_id", (fold_of(7) == 2).alias("held_out"), F.lit(corpus.tokens).cast("long").alias("train_tokens"), "text")
    return byte_model.scores(rows, corpus)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of near copies, over two-word shingles."""
    found = near_duplicates.duplicates(table(spark, folder, "documents"), width=2)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur again anywhere."""
    found = repeats.without_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, run: n + run["length"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, cache: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether they are more than ``limit``.

    The tokenizer is a file; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.  ``cache`` is
    a shared folder that keeps counts for later runs; by default nothing is kept.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = token_counts.counted(table(spark, folder, "documents"), tokenizer, cache or new_run_dir(spark, "stored-token-counts"))
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return collocations.collocations(table(spark, folder, "documents"))
