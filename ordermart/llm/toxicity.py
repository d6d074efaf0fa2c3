"""Toxicity: a small convolutional text classifier with thresholds calibrated by language.

Each word is embedded by hashed parts of itself (the word and two prefixes, so that inflected
forms share weight).  Filters one, two and three words wide slide over the text, the largest
response of each filter over the whole text is kept, and a logistic layer turns these into a
score.  The network is trained in numpy on a bounded sample of labelled documents and then
scores every document in Arrow batches, a slice of texts at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import text as T
from ordermart.llm.tables import labelled_sample

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 17, 8, 8, (1, 2, 3)
PUNCTUATION = b".,;:!?\"'()[]{}*_-"


@dataclass
class Network:
    embedding: np.ndarray  # (BUCKETS, SIZE)
    filters: list[np.ndarray]  # by width: (width, SIZE, FILTERS)
    output: np.ndarray  # pooled responses to logit
    bias: float
    scale: tuple[float, float] = (1.0, 0.0)  # Platt scaling of the logit
    thresholds: dict[str, float] | None = None  # by language; "" for any other


def parts(distinct: list[bytes]) -> np.ndarray:
    """Embedding rows of each word: the whole word and its first four and five bytes."""
    rows = np.empty((len(distinct), 3), np.int32)
    for i, word in enumerate(distinct):
        word = word.lower().strip(PUNCTUATION)
        rows[i] = [xxhash.xxh3_64_intdigest(x, seed) % BUCKETS for seed, x in enumerate((word, word[:4], word[:5]))]
    return rows


def pooled(net: Network, vectors: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest response of every filter over each text, and the word where it starts (-1: none).

    A text shorter than a filter has response 0, as has one whose responses are all negative.
    """
    best = np.zeros((len(counts), len(WIDTHS) * FILTERS), np.float32)
    where = np.full(best.shape, -1, np.int64)
    ends = np.cumsum(counts)
    for k, (width, weights) in enumerate(zip(WIDTHS, net.filters, strict=True)):
        if len(ids) < width:
            continue
        n = len(ids) - width + 1
        response = (vectors @ weights[0])[ids[:n]]
        for j in range(1, width):
            response += (vectors @ weights[j])[ids[j : n + j]]
        for i in np.flatnonzero(counts >= width):
            start = ends[i] - counts[i]
            own = response[start : ends[i] - width + 1]
            at = own.argmax(axis=0)
            top = own[at, np.arange(FILTERS)]
            best[i, k * FILTERS : (k + 1) * FILTERS] = np.maximum(top, 0)
            where[i, k * FILTERS : (k + 1) * FILTERS] = np.where(top > 0, start + at, -1)
    return best, where


def scores(net: Network, texts: list[bytes]) -> np.ndarray:
    """The calibrated probability that each text is toxic."""
    out = []
    for some in T.slices(texts):
        ids, distinct, counts = T.words(some)
        vectors = net.embedding[parts(distinct)].sum(axis=1) if distinct else np.zeros((0, SIZE), np.float32)
        out.append(pooled(net, vectors, ids, counts)[0] @ net.output + net.bias)
    logit = np.concatenate(out).astype(np.float64) if out else np.zeros(0)
    return 1 / (1 + np.exp(-np.clip(net.scale[0] * logit + net.scale[1], -50, 50)))


def trained(texts: list[bytes], toxic: np.ndarray, langs: list[str], steps: int = 700, seed: int = 7) -> Network:
    """Fit the network by AdaGrad in lots of 64 texts, each text 12 times at least.

    A fifth of the rows is held back for scaling and thresholds.
    """
    rng = np.random.default_rng(seed)
    prepared = []
    rows: list[np.ndarray] = []
    known: dict[bytes, int] = {}
    for text in texts:
        ids, distinct, _ = T.words([text])
        new = [w for w in distinct if w not in known]
        known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
        rows.append(parts(new))
        prepared.append(np.array([known[w] for w in distinct], np.int64)[ids] if len(ids) else np.zeros(0, np.int64))
    table = np.concatenate(rows) if rows else np.zeros((0, 3), np.int32)
    held = rng.random(len(texts)) < 0.2
    fit = np.flatnonzero(~held)
    net = started(prepared, table, toxic, fit, rng)
    params = [net.embedding, *net.filters, net.output]
    squares = [np.full_like(p, 1e-2) for p in params]
    squares[0] += 0.1
    positive = max(1, toxic[fit].sum())
    weight = np.where(toxic == 1, max(1.0, (len(fit) - positive) / positive) ** 0.5, 1.0)
    for _ in range(max(12, steps // max(1, len(fit) // 64))):
        rng.shuffle(fit)
        for lot in np.array_split(fit, max(1, len(fit) // 64)):
            if not len(lot):
                continue
            counts = np.array([len(prepared[i]) for i in lot])
            places = np.concatenate([prepared[i] for i in lot])
            used, ids = np.unique(places, return_inverse=True)
            vectors = net.embedding[table[used]].sum(axis=1)
            best, where = pooled(net, vectors, ids, counts)
            error = (1 / (1 + np.exp(-np.clip(best @ net.output + net.bias, -50, 50))) - toxic[lot]) * weight[lot] / len(lot)
            grads = [None, *(np.zeros_like(f) for f in net.filters), best.T @ error]
            touched, changes = [], []
            for k, width in enumerate(WIDTHS):
                for f in range(FILTERS):
                    column = k * FILTERS + f
                    own = np.flatnonzero(where[:, column] >= 0)
                    flow = (error[own] * net.output[column]).astype(np.float32)
                    for j in range(width):
                        at = ids[where[own, column] + j]
                        grads[k + 1][j, :, f] += flow @ vectors[at]
                        touched.append(table[used[at]])
                        changes.append(flow[:, None] * net.filters[k][j, :, f])
            net.bias -= 0.1 * error.sum()
            for p, s, g in zip(params[1:], squares[1:], grads[1:], strict=True):
                s += g * g
                p -= (0.05 * g / np.sqrt(s)).astype(p.dtype)
            at, change = np.concatenate(touched), np.concatenate(changes)
            for part in range(3):
                np.add.at(squares[0], at[:, part], change**2)
                np.add.at(net.embedding, at[:, part], -0.05 * change / np.sqrt(squares[0][at[:, part]]))
    calibrate(net, [t for t, h in zip(texts, held, strict=True) if h], toxic[held], [x for x, h in zip(langs, held, strict=True) if h])
    return net


def started(prepared: list[np.ndarray], table: np.ndarray, toxic: np.ndarray, fit: np.ndarray, rng: np.random.Generator) -> Network:
    """Random weights, with the first dimension of each embedding at its bucket's log-odds of toxic."""
    seen = np.ones((2, BUCKETS))
    for i in fit:
        if len(prepared[i]):
            seen[int(toxic[i]), np.unique(table[np.unique(prepared[i])])] += 1
    rates = seen / (np.array([[(toxic[fit] == 0).sum()], [(toxic[fit] == 1).sum()]]) + 2)
    embedding = rng.normal(0, 0.02, (BUCKETS, SIZE)).astype(np.float32)
    embedding[:, 0] = np.where(seen.sum(axis=0) >= 5, np.log(rates[1] / rates[0]) / 3, 0)
    filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[0, 0, :] = np.abs(f[0, 0, :]) + 0.3
    return Network(embedding, filters, np.full(len(WIDTHS) * FILTERS, 0.1), -1.0)


def calibrate(net: Network, texts: list[bytes], toxic: np.ndarray, langs: list[str]) -> None:
    """Scale logits to probabilities, then set the threshold of each language half-way between
    its clean and toxic documents where they part best."""
    if not 0 < toxic.sum() < len(toxic):
        net.thresholds = {"": 0.7}
        return
    p = scores(net, texts)
    logit = np.log(np.clip(p, 1e-12, 1) / np.clip(1 - p, 1e-12, 1))
    a, b = 1.0, 0.0
    # Platt's smoothed targets keep the scale finite when the classes part cleanly.
    goal = np.where(toxic == 1, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((toxic == 0).sum() + 2))
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(a * logit + b, -50, 50)))
        s = q * (1 - q) + 1e-9
        g = np.array([((q - goal) * logit).sum() + 1e-3 * (a - 1), (q - goal).sum()])
        h = np.array([[(s * logit * logit).sum() + 1e-3, (s * logit).sum()], [(s * logit).sum(), s.sum() + 1e-6]])
        a, b = np.array([a, b]) - np.clip(np.linalg.solve(h, g), -1, 1)
    net.scale = (float(max(a, 1e-3)), float(b))
    p = scores(net, texts)
    langs_ = np.array([x or "" for x in langs], dtype=object)
    net.thresholds = {"": parting(p, toxic)}
    for lang in set(langs_) - {""}:
        own = langs_ == lang
        if min(toxic[own].sum(), (1 - toxic[own]).sum()) >= 10:
            net.thresholds[lang] = parting(p[own], toxic[own])


def parting(p: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the fewest errors, a clean document's rejection counting double."""
    order = np.argsort(p)
    p, toxic = p[order], toxic[order]
    missed = np.concatenate([[0], np.cumsum(toxic)])
    wrong = np.concatenate([np.cumsum((1 - toxic)[::-1])[::-1], [0]])
    cost = missed + 2 * wrong
    best = np.flatnonzero(cost == cost.min())
    at = best[len(best) // 2]
    edges = np.concatenate([[0.0], p, [1.0]])
    return float(np.clip((edges[at] + edges[at + 1]) / 2, 0.05, 0.95))


def fit(documents: DataFrame, labels: DataFrame, rows: int = 6000) -> Network:
    """Train on at most ``rows`` labelled documents, up to a third of them toxic.

    Rows are picked by a hash of the id, so the sample is the same on every run.  Null texts count
    as empty; rows without a label are left out.
    """
    marked = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    chosen = labelled_sample(documents.select("doc_id", "text", "lang"), marked, {1: rows // 3, 0: rows - rows // 3})

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        some = list(frames)
        if some:
            sample = pd.concat(some).sort_values(["doc_id", "text"])
            net = trained(list(map(bytes, sample["text"])), sample["label"].to_numpy(np.int64), list(sample["lang"]))
            yield pd.DataFrame({"net": [pickle.dumps(net)]})

    # The sample is bounded, so one task takes it; only the weights come back.
    sample = chosen.select(T.raw().alias("text"), "lang", "label", "doc_id")
    found = sample.repartition(1).mapInPandas(learn, "net binary").first()
    return pickle.loads(found["net"]) if found else trained([], np.zeros(0, np.int64), [])


def score(net: Network, text: str = "text") -> Column:
    """The toxicity score of a text column, 0 to 1; null counts as the empty text."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(scores(net, [bytes(x) for x in texts]))

    return scored(T.raw(text))


def rejected(net: Network, value: Column, lang: str = "lang") -> Column:
    """Whether a score reaches the threshold of the document's language."""
    thresholds = dict(net.thresholds or {"": 0.7})
    limit = F.lit(thresholds.pop(""))
    for name, threshold in sorted(thresholds.items()):
        limit = F.when(F.col(lang) == name, threshold).otherwise(limit)
    return value >= limit
