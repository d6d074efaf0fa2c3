"""Token counts of texts, each distinct text encoded once and remembered.

Counts are stored under two digests: that of the text and that of the tokenizer's file and library.
Texts found there aren't encoded again, by this run or a later one; a new tokenizer starts afresh.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import text as T
from ordermart.llm.tables import join_keys, stored
from ordermart.sources.store import exists

STORED = "tokenizer string, digest binary, n_tokens long"
#: White space (without U+001C to U+001F) and what follows it up to the next.
UNIT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Distinct units that a worker remembers, and the longest of them.
REMEMBERED, LONGEST = 300_000, 100


def by_unit(tokenizer: dict) -> bool:
    """Whether no token of a tokenizer (its file's content) holds white space after another character.

    That's so where the byte-level rule alone cuts texts.  The tokens of a text are then those of its units.
    """
    first = tokenizer.get("pre_tokenizer") or {}
    alone = first.get("type") == "ByteLevel" and first.get("use_regex", True) and not first.get("add_prefix_space")
    plain = all(not re.search(r"\s", x["content"]) and not x["lstrip"] and not x["rstrip"] and not x["single_word"] for x in tokenizer["added_tokens"])
    return bool(alone and plain and not tokenizer.get("normalizer") and not tokenizer.get("post_processor"))


def remembering(count: Callable[[list[str]], list[int]]) -> Callable[[list[str]], list[int]]:
    """Count tokens unit by unit, each distinct one once."""
    known: dict[str, int] = {}

    def total(texts: list[str]) -> list[int]:
        if len(known) > REMEMBERED:
            known.clear()
        units = [UNIT.findall(x) for x in texts]
        new = list(set().union(*units).difference(known))
        known.update(zip(new, count(new)))
        numbers = [sum(map(known.__getitem__, x)) for x in units]
        for unit in new:
            if len(unit) > LONGEST:
                del known[unit]
        return numbers

    return total


@lru_cache(maxsize=2)
def counter(kind: str, model: bytes) -> Callable[[list[str]], list[int]]:
    """Numbers of tokens of texts, without tokens at their ends and without cutting or filling up."""
    if kind == ".json":
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores.
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count(texts: list[str]) -> list[int]:
            return [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        return remembering(count) if by_unit(json.loads(model)) else count
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]
    raise ValueError(f"no tokenizer library is known for files that end in {kind!r}")


def version(kind: str, model: bytes) -> str:
    """A digest of all that decides a tokenizer's counts: its file and its library's version."""
    library = {".json": "tokenizers", ".model": "sentencepiece"}[kind]
    return hashlib.sha256(f"{library} {__import__(library).__version__}\n".encode() + model).hexdigest()


def encoded(kind: str, model: bytes, text: Column) -> Column:
    """A text's number of tokens."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        numbers: list[int] = []
        for some in T.slices((bytes(x) for x in texts), 1 << 20):
            numbers += counter(kind, model)([x.decode("utf-8", "replace") for x in some])
        return pd.Series(numbers, dtype="int64")

    return count(T.raw(text))


def digest(text: str) -> Column:
    """SHA-256 of a text as the tokenizer gets it: null as empty, invalid bytes replaced."""
    return F.unhex(F.sha2(F.make_valid_utf8(F.coalesce(F.col(text), F.lit(""))), 256))


def counted(documents: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """Count the tokens of every document with the tokenizer in a file (.json or .model).

    ``cache`` is a shared folder of stored counts, made on first use; what is missing there is added.  A
    stored row is right by itself, so a run that fails halfway, or two that add the same text, do no harm.
    Returns doc_id, n_bytes (UTF-8) and n_tokens for each row.  A null text counts as empty and repeated
    rows are counted each time; other columns don't matter; an empty table gives no rows.
    """
    spark, kind, model = documents.sparkSession, Path(tokenizer).suffix, Path(tokenizer).read_bytes()
    name = version(kind, model)
    texts = documents.select("doc_id", "text", digest("text").alias("digest"), F.xxhash64("doc_id").alias("holder"))
    rows = stored(texts.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "digest", "holder"), "text-digests")
    # Of equal texts the one held by this row is encoded.
    wanted = rows.groupBy("digest").agg(F.min("holder").alias("holder"), F.count("*").alias("held"))

    def known() -> DataFrame:
        if not exists(spark, f"{cache}/tokenizer={name}"):
            return spark.createDataFrame([], STORED).select("digest", "n_tokens")
        return spark.read.schema(STORED).parquet(cache).filter(F.col("tokenizer") == name).select("digest", "n_tokens")

    missing = wanted.join(known(), "digest", "left_anti").drop("held")
    new = texts.join(missing, ["digest", "holder"], "left_semi").dropDuplicates(["digest", "holder"])
    new = new.select(F.lit(name).alias("tokenizer"), "digest", encoded(kind, model, F.col("text")).alias("n_tokens"))
    new.write.mode("append").partitionBy("tokenizer").parquet(cache)
    counts = stored(wanted.select("digest", "held").join(known(), "digest").dropDuplicates(["digest"]), "token-counts")
    return join_keys(rows, counts, ["digest"], "held").select("doc_id", "n_bytes", "n_tokens")
