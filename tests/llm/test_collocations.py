"""Collocations against counting every phrase.  All texts are made up for these tests."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermart.llm import collocations


def expected(rows, longest, min_count, top):
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang, text = lang or "und", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = tuple(re.findall("[^ \t]+", piece))
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(words[i : i + k] for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in often.items():
            if any(b >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("top", [5, 2000])
def test_collocations_against_counting(documents, monkeypatch, top):
    monkeypatch.setattr(collocations, "PART_BYTES", 2000)
    monkeypatch.setattr(collocations, "PART_ROWS", 50)
    rng = random.Random(5)
    fixed = ["New York City hall", "on the other hand", "x x x x", "ça va bien", "$1 % off"]
    texts = []
    for i in range(300):
        words = [rng.choice(fixed) if rng.random() < 0.3 else f"w{rng.randrange(30)}" for _ in range(30)]
        texts.append((i, "".join(w + rng.choice([" ", " ", "\t ", ", ", ".", "\n"]) for w in words), "a"))
    texts += [(900, None, None), (901, "", "a"), (902, " \n", "a"), (3, texts[3][1], "a"), (None, "on the other hand", "b")]
    rows = documents(texts).withColumn("lang", F.when(F.length("text") % 3 == 0, None).when(F.length("text") % 3 == 1, "en").otherwise("fr"))
    want = expected([(r["lang"], r["text"]) for r in rows.collect()], 5, 20, top)
    assert len(want) >= 15
    assert sorted(map(tuple, collocations.collocations(rows, min_count=20, top=top).collect())) == want


def test_counting_phrases_takes_bounded_memory():
    """20 MB of made-up words: two tasks that count their phrases have to fit one executor."""
    text = " ".join(f"w{i * 7919 % 10007}" for i in range(20_000)).encode()
    batches = (pd.DataFrame({"lang": "en", "text": [text] * 20}) for _ in range(9))
    pairs = 0
    tracemalloc.start()
    try:
        for langs, some in collocations.parts(batches):
            for length, _, codes in collocations.Part(langs, some).phrases(2, lambda length, codes: slice(None)):
                counts = np.unique(codes, return_counts=True)[1]
                pairs += int(counts.sum()) if length == 2 else 0
        assert tracemalloc.get_traced_memory()[1] < 120 << 20
    finally:
        tracemalloc.stop()
    assert pairs == 180 * 19_999


def test_products_beyond_64_bits(spark):
    n = 9 * 10**12
    rows = [("en", 0, "", n), ("en", 1, "a", n // 3 + 1), ("en", 1, "b", n // 7), ("en", 2, "a b", n // 8 - 5)]
    counts = spark.createDataFrame(rows, "lang string, length int, phrase string, n long")
    assert collocations.scored(counts).first()["score"] == 1000 * (n // 8 - 5) * n // ((n // 3 + 1) * (n // 7))


def test_no_documents(documents):
    assert collocations.collocations(documents([(1, "x", "a")]).filter("false")).count() == 0
