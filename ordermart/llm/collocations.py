"""Phrases whose words keep together, counted exactly after mining shards of the corpus.

The corpus is dealt into SHARDS shards.  A phrase found ``min_count`` times in all is found at least
that often divided by SHARDS in one of them.  So each shard is mined completely at that lower support,
pairs first and then longer phrases made of frequent pairs, and what is frequent in any shard is
counted in all of them.  A shard spreads over many tasks, and there are always equally many shards:
with one for each task the lower support would soon fall to one, and every phrase would be a candidate.

Candidates are known by 64-bit codes and reach the tasks as a bitmap of bounded size.  Two phrases that
share a place in it cost a needless count, never a missing one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from ordermart.llm import text as T
from ordermart.llm.tables import stored

SHARDS = 8
#: Phrases never cross these.
ENDS = b".,;:!?\n\x0b\x0c\r"
#: Texts whose phrases a task counts together, and the rows that it passes on at once.
PART_BYTES, PART_ROWS = 4 << 20, 100_000
#: Places in the bitmap for each candidate, and the logarithms of the fewest and most in all (32 MB).
PLACES, FEWEST, MOST = 16, 20, 28
BUCKET = 32768

Wanted = Callable[[int, np.ndarray], np.ndarray | slice]


def parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[str], list[bytes]]]:
    """Languages and texts, in lists of about PART_BYTES; a longer text stands alone."""
    langs, texts, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if texts and size + len(text) > PART_BYTES:
                yield langs, texts
                langs, texts, size = [], [], 0
            langs.append(lang)
            texts.append(bytes(text))
            size += len(text)
    if texts:
        yield langs, texts


class Part:
    """The words of some texts in order, where word 0 stands for the end of a piece."""

    def __init__(self, langs: list[str], texts: list[bytes]):
        end = bytes.maketrans(ENDS, b"." * len(ENDS))
        self.langs = langs
        self.ids, self.distinct, counts = T.words([b". " + x.lower().translate(end).replace(b".", b" . ") + b" ." for x in texts])
        self.owner = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
        own = T.hashed(x.encode() for x in langs)
        self.codes = T.mixed(T.hashed(self.distinct)[self.ids] ^ T.mixed(own)[self.owner])

    def phrases(self, longest: int, wanted: Wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length the starts and codes of the wanted phrases, whose shorter ones were all wanted."""
        codes, alive = self.codes.copy(), self.ids != 0
        for length in range(1, longest + 1):
            starts = np.flatnonzero(alive if length == 1 else alive[:-1] & alive[1:])
            here = codes[starts]
            if length > 1:
                here = T.mixed(here * np.uint64(0x9E3779B97F4A7C15) + self.codes[starts + length - 1])
            chosen = wanted(length, here)
            starts, here = starts[chosen], here[chosen]
            alive = np.zeros(len(codes), bool)
            alive[starts] = True
            codes[starts] = here
            yield length, starts, here

    def phrase(self, start: int, length: int) -> bytes:
        return b" ".join(self.distinct[i] for i in self.ids[start : start + length])


def marked(codes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test for codes in a table of distinct ones (code): true for all of them and, rarely, for others.

    The bitmap is built in Spark and has 32 MB at most, however many codes there are.
    """
    places = 1 << min(max((PLACES * codes.count()).bit_length(), FEWEST), MOST)
    # Spark's bitmap functions count from 1.
    place = F.col("code").bitwiseAND(F.lit(places - 1)) + 1
    buckets = codes.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(places // 8, np.uint8)
    for row in buckets.toLocalIterator():
        at = (row["bucket"] - 1) * BUCKET // 8
        bits[at : at + BUCKET // 8] = np.frombuffer(row["bits"], np.uint8)
    shared = codes.sparkSession.sparkContext.broadcast(bits)

    def test(some: np.ndarray) -> np.ndarray:
        at = some & np.uint64(places - 1)
        return (shared.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    return test


def frequent_in_a_shard(texts: DataFrame, lengths: range, wanted: Wanted, min_count: int) -> DataFrame:
    """Codes of the wanted phrases that reach their share of ``min_count`` in any shard."""

    def mine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId() % SHARDS
        for langs, some in parts(batches):
            for length, _, codes in Part(langs, some).phrases(lengths[-1], wanted):
                if length in lengths:
                    codes, counts = np.unique(codes, return_counts=True)
                    for i in range(0, len(codes), PART_ROWS):
                        yield pd.DataFrame({"shard": shard, "code": codes[i : i + PART_ROWS].view(np.int64), "n": counts[i : i + PART_ROWS]})

    found = texts.mapInPandas(mine, "shard int, code long, n long").groupBy("shard", "code").agg(F.sum("n").alias("n"))
    return found.filter(F.col("n") * SHARDS >= min_count).select("code").distinct()


def phrase_counts(texts: DataFrame, longest: int, min_count: int) -> DataFrame:
    """Exact counts of all phrases found ``min_count`` times: lang, length, phrase, n.

    A row of length 0 has the number of all words of its language.
    """
    pairs = stored(frequent_in_a_shard(texts, range(2, 3), lambda length, codes: slice(None), min_count), "frequent-pairs")
    is_pair = marked(pairs)
    longer = frequent_in_a_shard(texts, range(3, longest + 1), lambda length, codes: is_pair(codes) if length == 2 else slice(None), min_count)
    candidate = marked(stored(pairs.unionByName(longer).distinct(), "frequent-phrases"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for langs, some in parts(batches):
            part = Part(langs, some)
            for length, starts, codes in part.phrases(longest, lambda length, codes: slice(None) if length == 1 else candidate(codes)):
                if length == 1:
                    words = pd.Series(np.bincount(part.owner[starts], minlength=len(langs))).groupby(np.array(langs, object)).sum()
                    yield pd.DataFrame({"lang": words.index, "length": 0, "phrase": b"", "n": words.to_numpy()})
                _, first, counts = np.unique(codes, return_index=True, return_counts=True)
                for i in range(0, len(first), PART_ROWS):
                    at = starts[first[i : i + PART_ROWS]]
                    yield pd.DataFrame({"lang": [langs[j] for j in part.owner[at]], "length": length,
                                        "phrase": [part.phrase(j, length) for j in at], "n": counts[i : i + PART_ROWS]})

    found = texts.mapInPandas(count, "lang string, length int, phrase binary, n long")
    found = found.groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n")).filter((F.col("length") == 0) | (F.col("n") >= min_count))
    return found.select("lang", "length", F.col("phrase").cast("string").alias("phrase"), "n")


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with their weakest cut: lang, length, phrase, a, l, r, n, score."""
    totals = counts.filter("length = 0").select("lang", F.col("n").alias("words"))
    known = counts.filter("length > 0")
    cuts = known.filter("length > 1").select("lang", "length", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - length)"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(totals, "lang")

    def wide(name: str):
        return F.col(name).cast("decimal(19,0)")

    # Decimals of 38 digits hold these products; div keeps the whole part of the exact quotient.
    cuts = cuts.withColumn("over", (1000 * wide("a") * wide("words")).cast("decimal(38,0)")).withColumn("under", (wide("l") * wide("r")).cast("decimal(38,0)"))
    cuts = cuts.withColumn("score", F.expr("over div under"))
    weakest = F.min(F.struct("score", "k", "l", "r", "words")).alias("cut")
    return cuts.groupBy("lang", "length", "phrase", "a").agg(weakest).select(
        "lang", "length", "phrase", "a", "cut.l", "cut.r", F.col("cut.words").alias("n"), "cut.score")


def collocations(documents: DataFrame, longest: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of 2 to ``longest`` words that stand out most in each language.

    Texts are cut into pieces at punctuation and line ends, A-Z are lower-cased, and a phrase's score
    compares its count ``a`` with what those of its two parts, ``l`` and ``r``, suggest among ``n`` words:
    1000 a n / (l r), rounded down, at the cut where it is lowest.  A phrase that only occurs
    inside a longer one is left out.  Returns the ``top`` of each language: lang, rank, phrase, a, l, r, n,
    score.  A null language is ``und`` and a null text empty; repeated rows count each time; other
    columns don't matter; an empty table gives no rows.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), T.raw("text").alias("text"))
    found = stored(scored(stored(phrase_counts(texts, longest, min_count), "phrase-counts")), "scored-phrases")
    # A phrase one word longer has all occurrences if any longer one has.
    inner = F.expr("explode(array(substring_index(phrase, ' ', length - 1), substring_index(phrase, ' ', 1 - length)))")
    inside = found.filter("length > 2").select("lang", inner.alias("phrase"), "a").distinct()
    found = found.join(inside, ["lang", "phrase", "a"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's best are among the best of its parts.
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = found.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
