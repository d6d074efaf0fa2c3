"""Text quality: countable rules, and a hashed n-gram logistic regression behind them.

The regression sees words, pairs of neighbouring words and the character trigrams of each word,
hashed into one table.  It is fitted on a bounded sample of labelled rows, its output is scaled
to a probability on rows held back from the fit, and every document is scored in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import text as T
from ordermart.llm.tables import labelled_sample

BUCKETS = 1 << 18
SYMBOLS = "#*$%&|<>"
#: A text is kept when its probability of good quality reaches this.
KEEP_AT = 0.4


@dataclass
class Model:
    weights: np.ndarray
    bias: float
    scale: tuple[float, float] = (1.0, 0.0)


def trigrams(distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte trigrams of each word with its edges marked, and their number by word."""
    joined = np.frombuffer(b"".join(b"\x02" + w + b"\x03" for w in distinct), np.uint8).astype(np.uint64)
    lengths = np.array([len(w) for w in distinct], np.int64)
    code = joined[:-2] | joined[1:-1] << np.uint64(8) | joined[2:] << np.uint64(16)
    first = np.cumsum(lengths + 2) - lengths - 2
    inside = np.ones(len(joined), bool)
    inside[first + lengths], inside[first + lengths + 1] = False, False
    return (T.mixed(code[inside[:-2]] + np.uint64(1)) % np.uint64(BUCKETS)).astype(np.int64), lengths


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Word ids, word counts by text, buckets of words, buckets of word pairs (the last of a text is
    void), and trigram buckets with their number by distinct word."""
    ids, distinct, counts = T.words(texts)
    codes = T.hashed(distinct)
    own = (codes % np.uint64(BUCKETS)).astype(np.int64)
    at = codes[ids] if len(ids) else np.zeros(0, np.uint64)
    pairs = (T.mixed(at[:-1] * np.uint64(3) + at[1:]) % np.uint64(BUCKETS)).astype(np.int64)
    pairs[ids[1:] == ids[:-1]] = 0  # a word said twice is one sign, whatever the word
    return ids, counts, own, pairs, trigrams(distinct) if distinct else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def logits(model: Model, texts: list[bytes]) -> np.ndarray:
    """Each feature's weight averaged over the text's words, plus the bias."""
    out = []
    for some in T.slices(texts):
        ids, counts, own, pairs, (grams, lengths) = features(some)
        value = model.weights[own] + T.summed(model.weights[grams], lengths) / np.maximum(lengths, 1)
        total = value[ids]
        if len(pairs):
            total[:-1] += np.where(np.isin(np.arange(1, len(ids)), np.cumsum(counts)), 0, model.weights[pairs])
        out.append(T.summed(total, counts) / np.maximum(counts, 1) + model.bias)
    return np.concatenate(out) if out else np.zeros(0)


def trained(texts: list[bytes], good: np.ndarray, steps: int = 120, seed: int = 5) -> Model:
    """Fit by Adam on the whole sample at once; a fifth is held back for the scale."""
    held = np.random.default_rng(seed).random(len(texts)) < 0.2
    docs, places, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    fit = [t for t, h in zip(texts, held, strict=True) if not h]
    for i, some in enumerate(fit):
        ids, counts, own, pairs, (grams, lengths) = features([some])
        times = np.bincount(ids, minlength=len(own)) / max(1, len(ids))
        place = np.concatenate([own, pairs, grams])
        value = np.concatenate([times, np.full(len(pairs), 1 / max(1, len(ids))), np.repeat(times / np.maximum(lengths, 1), lengths)])
        place, inverse = np.unique(place, return_inverse=True)
        docs.append(np.full(len(place), i))
        places.append(place)
        values.append(np.bincount(inverse, value, len(place)))
    doc, place, value = map(np.concatenate, (docs, places, values))
    target = good[~held].astype(np.float64)
    share = min(max(target.mean() if len(target) else 0.5, 0.02), 0.98)
    weight = np.where(target == 1, 0.5 / share, 0.5 / (1 - share)) / max(1, len(target))
    w, bias = np.zeros(BUCKETS), 0.0
    m, v = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(doc, value * w[place], len(target)) + bias, -50, 50)))
        error = (p - target) * weight
        g = np.bincount(place, value * error[doc], BUCKETS) + 1e-8 * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.5 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
        bias -= 0.5 * error.sum()
    model = Model(w.astype(np.float32), float(bias))
    model.scale = scaled(logits(model, [t for t, h in zip(texts, held, strict=True) if h]), good[held])
    return model


def scaled(logit: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Platt scaling with smoothed targets; the identity when a class is missing."""
    if not 0 < good.sum() < len(good):
        return 1.0, 0.0
    goal = np.where(good == 1, (good.sum() + 1) / (good.sum() + 2), 1 / ((good == 0).sum() + 2))
    spread = logit.std() + 1e-9
    x, a, b = logit / spread, 1.0, 0.0
    for _ in range(60):
        q = 1 / (1 + np.exp(-np.clip(a * x + b, -50, 50)))
        s = q * (1 - q) + 1e-9
        g = np.array([((q - goal) * x).sum() + 1e-3 * a, (q - goal).sum()])
        h = np.array([[(s * x * x).sum() + 1e-3, (s * x).sum()], [(s * x).sum(), s.sum() + 1e-6]])
        a, b = np.array([a, b]) - np.clip(np.linalg.solve(h, g), -1, 1)
    return float(max(a, 1e-3) / spread), float(b)


def probability(model: Model, texts: list[bytes]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.scale[0] * logits(model, texts) + model.scale[1], -50, 50)))


def fit(documents: DataFrame, labels: DataFrame, rows: int = 6000) -> Model:
    """Train on at most ``rows`` labelled documents, half of them of bad quality where there are as many.

    Rows are picked by a hash of the id, so the sample is the same on every run.
    """
    marked = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("label"))
    chosen = labelled_sample(documents.select("doc_id", "text"), marked, {0: rows // 2, 1: rows // 2})
    sample = chosen.select(T.raw().alias("text"), "label", "doc_id").toPandas().sort_values(["doc_id", "text"])
    return trained(list(map(bytes, sample["text"])), sample["label"].to_numpy(np.int64))


def counted(texts: list[bytes]) -> pd.DataFrame:
    """The countable signs of each text: words and their characters, symbols, repeated lines, and
    words inside a three-word window that the text holds more than once."""
    out = []
    for some in T.slices(texts):
        ids, distinct, counts = T.words(some)
        size = np.array([len(w.decode("utf-8", "replace")) for w in distinct], np.int64)
        symbols = np.array([sum(w.count(c) for c in SYMBOLS.encode()) for w in distinct], np.int64)
        covered = np.zeros(len(ids), bool)
        lines = np.zeros(len(some), np.int64)
        start = 0
        for i, (text, n) in enumerate(zip(some, counts, strict=True)):
            if n >= 4:
                own = ids[start : start + n].astype(np.uint64)
                if len(distinct) <= 1 << 21:  # three ids fit one number
                    code = own[:-2] << np.uint64(42) | own[1:-1] << np.uint64(21) | own[2:]
                else:
                    pair = np.unique(own[:-1] << np.uint64(32) | own[1:], return_inverse=True)[1].astype(np.uint64)
                    code = pair[:-1] << np.uint64(32) | own[2:]
                order = np.argsort(code, kind="stable")
                same = code[order[1:]] == code[order[:-1]]
                again = np.zeros(len(code), bool)
                again[order[1:][same]] = True
                again[order[:-1][same]] = True
                at = start + np.flatnonzero(again)
                for j in range(3):
                    covered[at + j] = True
            start += n
            seen = set()
            for line in text.split(b"\n"):
                if line in seen:
                    lines[i] += 1
                elif line and line.strip(T.SPACES.encode()):
                    seen.add(line)
        none = np.zeros(len(ids), np.int64)
        out.append(pd.DataFrame({
            "n_words": counts,
            "word_chars": T.summed(size[ids] if len(ids) else none, counts),
            "n_symbols": T.summed(symbols[ids] if len(ids) else none, counts),
            "n_dup_lines": lines,
            "n_repeat_words": T.summed(covered.astype(np.int64), counts),
        }))
    return pd.concat(out) if out else pd.DataFrame()


def judged(model: Model, text: str = "text") -> Column:
    """A struct of the counts and the probability of good quality; null counts as the empty text."""

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, quality double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        all_ = [bytes(x) for x in texts]
        return counted(all_).assign(quality=probability(model, all_)).reset_index(drop=True)

    return judge(T.raw(text))


def good_probability(model: Model, text: str = "text") -> Column:
    """The probability of good quality alone."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(probability(model, [bytes(x) for x in texts]))

    return scored(T.raw(text))


def rules(documents: DataFrame, model: Model) -> DataFrame:
    """Per document: the counts, whether the base rules fail, and the final verdict.

    The base rules fail a text of under 50 words, or with over half of its words in repeated
    three-word windows.  The rest is kept when the regression's probability reaches KEEP_AT.
    Repeated rows are judged alike.
    """
    found = documents.select("doc_id", judged(model).alias("found")).select("doc_id", "found.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_AT))
