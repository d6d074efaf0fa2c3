"""Language-model scores by prediction by partial matching over bytes.

A trie of byte contexts, up to six bytes long, holds how often each byte followed.  The first three
bytes of a word look back into the word before it, later ones to the word's own start.  Each byte
seen in a context gives half a count to its escape; an unseen byte takes the escape to the next
shorter context, where the bytes already ruled out are excluded.  The trie is counted over the whole
training corpus and grows with it: tasks hold its frequent nodes, and strings that need others are
joined with the stored trie.
Scores add up the logarithms over a text's words, each closed by a space, and its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import text as T
from ordermart.llm.tables import stored

ORDER = 6
#: Words and trie nodes with a smaller share of the corpus aren't shipped to every task.
SHARE = 1 << 22
#: The token that ends a text; no word contains a newline.
END = b"\n"
#: Rows that a counting task passes on at once.
ROWS = 50_000
#: Distinct words that a counting task holds before it passes their counts on.
HELD = 250_000


def sequence(texts: list[bytes], ids: dict[bytes, int] | None = None) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The texts' tokens as ids, END closing each, the distinct tokens, END first, and token counts."""
    ids, distinct, counts = T.words(texts, lower=True, ids={END: 0} if ids is None else ids)
    return np.insert(ids, np.cumsum(counts), 0), distinct, counts + 1


def edges_of(distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each token's last four bytes and its first three, zeros where END cuts either short.  A word brings the
    space that closes it."""
    # Both lie at fixed places of the padded tokens, so one pass over the joined bytes finds them all.
    padded = [b"\0 " + w + b" \0" if w != END else b"\0\0" + END + b"\0\0\0" + END + b"\0" for w in distinct]
    joined = np.frombuffer(b"".join(padded), np.uint8)
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    ends = np.cumsum(sizes)
    last, first = np.zeros((2, len(padded)), np.int64)
    for at in range(4):
        last = last << 8 | joined[ends - 5 + at]
    for at in range(3):
        first = first << 8 | joined[ends - sizes + 2 + at]
    return last, first


def heads_of(ids: np.ndarray, last: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each token seven bytes: the four before it and the first three of it.  A text begins after an END."""
    return last[np.roll(ids, 1)] << 24 | first[ids]


def head_strings(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of each head's own token, each with all before it: strings, sizes and heads' places."""
    codes = np.concatenate([heads >> 16, heads >> 8, heads])
    size = np.repeat([5, 6, 7], len(heads))
    real = codes & 255 != 0
    return codes[real], size[real], np.tile(np.arange(len(heads)), 3)[real]


def rest_strings(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's bytes after the third, with up to ORDER before them: strings, sizes, number by word."""
    parts = [b" " + w + b" " if w != END else b"" for w in words]
    joined = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64)
    sizes = np.array([len(x) for x in parts], np.int64)
    place = np.arange(len(joined)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    code = joined.copy()
    for back in range(1, ORDER + 1):
        code[back:] |= np.where(place[back:] >= back, joined[:-back] << (8 * back), 0)
    own = place > 3
    return code[own], np.minimum(place[own] + 1, ORDER + 1), np.maximum(sizes - 4, 0)


def totals(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key, count = key[order], count[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    return key[new], np.add.reduceat(count, np.flatnonzero(new))


def string_counts(words: list[bytes], times: np.ndarray, heads: np.ndarray, head_times: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The strings of some words and heads, as keys with their size above them, and how often each occurs.

    They come in parts, each with its own counts.
    """
    # Sizes go above the string's bytes, so strings of different sizes stay apart.
    for i in range(0, len(heads), ROWS):
        code, size, of = head_strings(heads[i : i + ROWS])
        yield totals([code | size << 56], [head_times[i : i + ROWS][of]])
    for i in range(0, len(words), ROWS):
        code, size, each = rest_strings(words[i : i + ROWS])
        yield totals([code | size << 56], [np.repeat(times[i : i + ROWS], each)])


def counts_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Local counts: rows of size 0 are word hashes, others strings of that many bytes."""
    def passed(words: list[bytes]) -> Iterator[pd.DataFrame]:
        for i in range(0, len(words), ROWS):
            yield pd.DataFrame({"size": np.int32(0), "key": T.hashed(words[i : i + ROWS]).view(np.int64), "n": times[i : i + ROWS]})
        for key, n in string_counts(words, times, *totals(heads, head_times)):
            yield pd.DataFrame({"size": (key >> 56).astype(np.int32), "key": key & ((1 << 56) - 1), "n": n})

    def empty() -> tuple:
        return {END: 0}, np.zeros(0, np.int64), np.zeros((2, 0), np.int64), [], []

    held, times, edges, heads, head_times = empty()
    # Words keep their ids from slice to slice, so small slices cost little more than large ones.
    for some in T.slices((bytes(x) for frame in frames for x in frame["text"])):
        ids, distinct, _ = sequence(some, held)
        edges = np.concatenate([edges, edges_of(distinct[edges.shape[1]:])], axis=1)
        now = np.bincount(ids, minlength=len(distinct))
        now[: len(times)] += times
        times = now
        head, n = np.unique(heads_of(ids, *edges), return_counts=True)
        heads.append(head)
        head_times.append(n)
        if sum(map(len, heads)) > 2 * HELD:
            head, n = totals(heads, head_times)
            heads, head_times = [head], [n]
        if len(held) > HELD:
            yield from passed(distinct)
            held, times, edges, heads, head_times = empty()
    if heads:
        yield from passed(list(held))


@dataclass
class Corpus:
    tokens: int
    words: int
    counts: DataFrame  # key (word hash), n: all words
    known: np.ndarray  # hashes of frequent words, sorted
    times: np.ndarray
    size: int  # bytes
    nodes: DataFrame  # key (string, its size above it), log: of the last byte's probability after the others
    escapes: DataFrame  # key (context, one more than its size above it), log
    strings: np.ndarray  # keys of frequent nodes, sorted
    logs: np.ndarray


def key_of(code: str, size: str = "size") -> Column:
    """A string's bytes with its size above them, so strings of different sizes stay apart."""
    return F.expr(f"shiftleft(cast({size} as long), 56) | ({code})")


def learned(documents: DataFrame) -> Corpus:
    """Count words and strings over all documents; null texts count as empty ones."""
    counted = documents.select(T.raw().alias("text")).mapInPandas(counts_of, "size int, key long, n long")
    counted = stored(counted.groupBy("size", "key").agg(F.sum("n").alias("n")), "corpus-counts")
    words = counted.filter("size = 0").select("key", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = words.filter(F.col("n") * SHARE >= tokens).toPandas().sort_values("key")
    strings = counted.filter("size > 0").withColumn("size", F.explode(F.sequence(F.lit(1), "size")))
    strings = strings.groupBy("size", F.expr("key & (shiftleft(1L, 8 * size) - 1)").alias("code")).agg(F.sum("n").alias("n"))
    # A context is followed by at most 256 different bytes.
    nodes = strings.groupBy("size", F.shiftright("code", 8).alias("context")).agg(F.sum("n").alias("total"), F.collect_list(F.struct("code", "n")).alias("next"))
    nodes = nodes.select("size", "context", "total", F.inline("next"))
    p = F.when(F.col("size") == 1, (F.col("n") + 1) / (F.col("total") + 256)).otherwise((F.col("n") - 0.5) / F.col("total"))
    nodes = stored(nodes.select("size", "context", "code", "n", key_of("code").alias("key"), p.alias("p")), "corpus-strings")
    size = nodes.filter("size = 1").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Whatever followed a context has also followed the shorter one.
    shorter = nodes.filter(f"size <= {ORDER}").select(F.col("key").alias("shorter"), F.col("p").alias("lower"))
    longer = nodes.filter("size > 1").select("size", "context", "p", key_of("code & (shiftleft(1L, 8 * (size - 1)) - 1)", "size - 1").alias("shorter"))
    left = [F.greatest(1 - F.sum(x), F.lit(1e-9)) for x in ("p", "lower")]
    escapes = longer.join(shorter, "shorter").groupBy(key_of("context").alias("key")).agg(F.log10(left[0] / left[1]).alias("log"))
    nodes = nodes.select("key", F.log10("p").alias("log"), "n")
    frequent = nodes.filter(F.col("n") * SHARE >= size).select("key", "log").toPandas().sort_values("key")
    return Corpus(tokens, distinct, words, known["key"].to_numpy(np.int64), known["n"].to_numpy(np.int64), size, nodes.select("key", "log"),
                  stored(escapes, "corpus-escapes"), frequent["key"].to_numpy(np.int64), frequent["log"].to_numpy(np.float64))


def logs_of(keys: DataFrame, corpus: Corpus) -> DataFrame:
    """Distinct strings (key) with the log-probability of their last byte after the bytes before it."""
    found = stored(keys.join(corpus.nodes, "key", "left"), "open-strings")
    bytes_of = "key & (shiftleft(1L, 56) - 1)"
    steps = found.filter("log IS NULL").select("key", F.explode(F.expr("sequence(1, cast(shiftright(key, 56) as int))")).alias("size"))
    steps = steps.withColumn("code", F.expr(f"({bytes_of}) & (shiftleft(1L, 8 * size) - 1)"))
    steps = steps.select("key", "size", F.explode(F.array(
        F.struct(F.lit(False).alias("escape"), key_of("code").alias("part")),
        F.struct(F.lit(True).alias("escape"), key_of("shiftright(code, 8)").alias("part")))).alias("x")).select("key", "size", "x.*")
    trie = corpus.nodes.withColumn("escape", F.lit(False)).unionByName(corpus.escapes.withColumn("escape", F.lit(True)))
    steps = steps.join(trie.withColumnRenamed("key", "part"), ["escape", "part"], "left")
    steps = steps.groupBy("key").agg(
        F.coalesce(F.max(F.expr("CASE WHEN NOT escape AND log IS NOT NULL THEN size END")), F.lit(0)).alias("longest"),
        F.max_by("log", F.expr("CASE WHEN NOT escape AND log IS NOT NULL THEN size END")).alias("last"),
        F.array_sort(F.collect_list(F.expr("CASE WHEN escape AND log IS NOT NULL THEN struct(size, log) END"))).alias("escapes"))
    escaped = F.expr("aggregate(filter(escapes, x -> x.size > longest), 0D, (sum, x) -> sum + x.log)")
    unseen = F.lit(-float(np.log10(corpus.size + 256)))
    return found.filter("log IS NOT NULL").unionByName(steps.select("key", (F.coalesce("last", unseen) + escaped).alias("log")))


def picked(values: np.ndarray, counts: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The values of each item in turn, where counts has the lengths of the items' shares."""
    own = counts[items]
    starts = (np.cumsum(counts) - counts)[items] - (np.cumsum(own) - own)
    return values[np.repeat(starts, own) + np.arange(own.sum())]


def scored(corpus: Corpus, text: str = "text") -> Column:
    """Struct of n_tokens, the scores of frequent strings and words, the count of these words, and the keys
    of other words and strings."""
    known, times, strings, string_logs = corpus.known, corpus.times, corpus.strings, corpus.logs
    base = np.log10((times + 1) / (corpus.tokens + corpus.words + 1))

    def split(key: np.ndarray, of: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For n items, each with strings: the sum of the frequent strings' logs, the number of others, and the others."""
        place = np.minimum(np.searchsorted(strings, key), max(len(strings) - 1, 0))
        hit = strings[place] == key if len(strings) else np.zeros(len(key), bool)
        of_others = of[~hit]
        order = np.argsort(of_others, kind="stable")
        return np.bincount(of[hit], string_logs[place[hit]], n), np.bincount(of_others, minlength=n), key[~hit][order]

    def learned_of(words: list[bytes]) -> tuple[np.ndarray, ...]:
        """What the scores of texts need of each word: log, number of rare strings, edges, hash, whether it's
        frequent, and its base score; then the rare strings of all words."""
        code, size, each = rest_strings(words)
        logs, others, rare = split(code | size << 56, np.repeat(np.arange(len(words)), each), len(words))
        keys = T.hashed(words).view(np.int64)
        place = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
        frequent = known[place] == keys if len(known) else np.zeros(len(keys), bool)
        value = np.where(frequent, base[place], 0) if len(known) else np.zeros(len(keys))
        return logs, others, *edges_of(words), keys, frequent, value, rare

    def shares(found: np.ndarray, numbers: np.ndarray, items: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        """Each text's strings, where numbers has how many each item has."""
        ends = np.cumsum(T.summed(numbers[items], counts))
        return np.split(picked(found, numbers, items), ends[:-1])

    @F.pandas_udf("n_tokens long, score double, base double, n_known long, rare array<long>, inner array<long>, outer array<long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        held, of_words = {END: 0}, learned_of([])
        # Words keep what was found for them from slice to slice; most of a slice's words were in an earlier one.
        for some in T.slices(bytes(x) for texts in batches for x in texts):
            if len(held) > HELD:
                held, of_words = {END: 0}, learned_of([])
            ids, distinct, counts = sequence(some, held)
            of_words = [np.concatenate(x) for x in zip(of_words, learned_of(distinct[len(of_words[0]):]))]
            logs, others, last, first, keys, frequent, value, rest = of_words
            heads, at = np.unique(heads_of(ids, last, first), return_inverse=True)
            code, size, of = head_strings(heads)
            code &= (1 << 8 * size) - 1
            head_logs, head_others, outer = split(code | size << 56, of, len(heads))
            rare = ~frequent[ids]
            ends = np.cumsum(T.summed(rare.astype(np.int64), counts))
            yield pd.DataFrame({
                "n_tokens": counts, "score": T.summed(logs[ids] + head_logs[at], counts), "base": T.summed(value[ids], counts),
                "n_known": T.summed(frequent[ids].astype(np.int64), counts), "rare": np.split(keys[ids[rare]], ends[:-1]),
                "inner": shares(rest, others, ids, counts), "outer": shares(outer, head_others, at, counts)})

    return score(T.raw(text))


def scores(documents: DataFrame, corpus: Corpus) -> DataFrame:
    """Each row of ``documents`` (doc_id, text and others but text kept) with n_tokens, n_known,
    base_score (add-one word unigrams) and score (the trie), both log10 probabilities of the text.

    Words and strings too rare to ship to every task are joined; none of them is frequent in the
    corpus, but one that only the scored texts repeat can still make a large task.
    """
    others = [c for c in documents.columns if c != "text"]
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.struct(*others).alias("other"), scored(corpus).alias("found"))
    rows = stored(rows, "text-scores")
    rare = rows.select("row", F.explode("found.rare").alias("key")).join(corpus.counts, "key", "left")
    value = F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(corpus.tokens + corpus.words + 1))
    rare = rare.groupBy("row").agg(F.sum(value).alias("more"), F.count("n").alias("n"))
    strings = rows.select("row", F.explode(F.concat("found.inner", "found.outer")).alias("key"))
    strings = strings.join(logs_of(strings.select("key").distinct(), corpus), "key").groupBy("row").agg(F.sum("log").alias("log"))
    out = rows.select("row", "other", "found.n_tokens", "found.score", "found.base", "found.n_known").join(rare, "row", "left").join(strings, "row", "left")
    return out.select("other.*", "n_tokens", (F.col("n_known") + F.coalesce("n", F.lit(0))).alias("n_known"),
                      (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
                      (F.col("score") + F.coalesce("log", F.lit(0.0))).alias("score"))
