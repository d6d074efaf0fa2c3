"""Token counts against the tokenizers themselves.  All texts are made up for these tests."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordermart.llm import token_counts

TEXTS = ["Hello world", "Hello world", "", None, "é　 <|endoftext|> x", "a  b\n\n", "long word " * 50_000]


def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_and_stored_counts(spark, documents, tmp_path, name):
    path, cache = os.path.join(folder(), name), str(tmp_path / "counts")
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        def encode(text, tokenizer=Tokenizer.from_file(path)):
            return tokenizer.encode(text, add_special_tokens=False).ids
    else:
        from sentencepiece import SentencePieceProcessor

        encode = SentencePieceProcessor(model_file=path).encode
    rows = documents([(i, text, "a") for i, text in enumerate(TEXTS)] + [(0, TEXTS[0], "a"), (None, "no id", "b")])
    want = sorted((i, len((t or "").encode()), len(encode(t or ""))) for i, t in [*enumerate(TEXTS), (0, TEXTS[0]), (-1, "no id")])
    for _ in range(2):
        got = token_counts.counted(rows, path, cache).select(F.coalesce("doc_id", F.lit(-1)), "n_bytes", "n_tokens")
        assert sorted(map(tuple, got.collect())) == want
        # The second run finds all texts.
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS}) + 1
    spark.read.parquet(cache).withColumn("n_tokens", F.lit(7).cast("long")).write.partitionBy("tokenizer").parquet(f"{cache}-changed")
    assert {r["n_tokens"] for r in token_counts.counted(rows, path, f"{cache}-changed").collect()} == {7}


def test_no_documents_and_invalid_bytes(documents, tmp_path):
    path = os.path.join(folder(), "byte_bpe_50k.json")
    empty = documents([(1, "x", "a")]).filter("false")
    assert token_counts.counted(empty, path, str(tmp_path / "none")).count() == 0
    broken = documents([(1, "x", "a")]).withColumn("text", F.expr("cast(x'61FF62' as string)"))
    assert [r["n_bytes"] for r in token_counts.counted(broken, path, str(tmp_path / "some")).collect()] == [3]


def test_units_have_the_tokens_of_the_text():
    path = os.path.join(folder(), "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(2)
    spaces = [chr(x) for x in range(0x3001) if chr(x).isspace()]
    parts = [*spaces, " ", " ", "  ", "\n", "it's", "a", "é", "12", "!?", "<|endoftext|>", "\x00", "\u200b", "x" * 120]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(20_000)]
    count = token_counts.counter(".json", Path(path).read_bytes())
    assert count(texts) == [len(x) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
