"""Mix sources to target weights by whole blocks of tokens.

Each source's documents are packed end to end into blocks of a fixed number of words.  Every
output shard draws how many blocks it takes of each source from a multinomial distribution over
what the sources still owe.  A source's slots run through its blocks in a pseudorandom order, as
often as its target asks, and blocks are joined to slots by their index.  Nothing is stored
but the order's seed, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm import text as T
from ordermart.llm.tables import row_key, stored

WEIGHTS = (5.0, 2.0, 1.0)
#: Words in a block, and blocks in an output shard.
BLOCK, SHARD = 256, 65536
#: Documents whose offsets one task adds up.
RUN = 20_000


def targets(sizes: dict[str | None, int], share: float, most: float, weights: tuple[float, ...] = WEIGHTS) -> dict[str | None, float]:
    """Words to take of each source: ``share`` of all words by weight, none above ``most`` times its size.

    Weights repeat over the sources in code point order, null last.  What a full source can't take
    goes to the others by their weights.
    """
    order = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: unit * weight[s] for s in open_}
        for s in full:
            out[s] = most * sizes[s]
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


@dataclass
class Source:
    number: int
    blocks: int
    tail: int  # words in the last block
    slots: int
    last_cut: int  # words that the last slot takes of its block


def source_of(number: int, size: int, target: int, block: int) -> Source:
    """How many slots a source needs for its target.  Each pass over a source opens with its last,
    shorter block, so the words that any number of slots takes are known."""
    blocks = -(-size // block)
    tail = size - (blocks - 1) * block
    passes, rest = divmod(target, size) if size else (0, 0)
    if not rest:
        return Source(number, blocks, tail, passes * blocks, block)
    if rest <= tail:
        return Source(number, blocks, tail, passes * blocks + 1, rest)
    more = -(-(rest - tail) // block)
    return Source(number, blocks, tail, passes * blocks + 1 + more, rest - tail - (more - 1) * block)


def drawn(sources: list[Source], shard: int, seed: int) -> Iterator[tuple[int, int, int, int]]:
    """(shard, source, its first slot, slots): multinomial counts over the slots still owed."""
    rng = np.random.default_rng(seed)
    owed = np.array([s.slots for s in sources], np.int64)
    given = np.zeros_like(owed)
    at = 0
    while owed.sum():
        want = min(shard, int(owed.sum()))
        counts = np.minimum(rng.multinomial(want, owed / owed.sum()), owed)
        while short := want - int(counts.sum()):  # a source ran out: the others fill its place
            spare = owed - counts
            counts += np.minimum(rng.multinomial(short, spare / spare.sum()), spare)
        yield from ((at, sources[i].number, int(given[i]), int(counts[i])) for i in np.flatnonzero(counts))
        given, owed, at = given + counts, owed - counts, at + 1


def shuffled(index: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Where a pseudorandom permutation of 0..n-1 puts each index: a four-round Feistel network on
    the next power of four, applied again to whatever lands at n or above."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            left, right = right, left ^ (T.mixed(right + np.uint64((seed * 4 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= np.uint64(n)]
    return out.astype(np.int64)


def slots_of(plan: pd.DataFrame, block: int, seed: int) -> Iterator[pd.DataFrame]:
    for row in plan.itertuples():
        number = np.arange(row.first, row.first + row.slots)
        turn, place = number // row.blocks, number % row.blocks
        index = np.full(len(number), row.blocks - 1)
        for t in np.unique(turn):
            own = (turn == t) & (place > 0)
            index[own] = shuffled(place[own] - 1, row.blocks - 1, seed + 1000 * row.source + int(t))
        take = np.where(number == row.all_slots - 1, row.last_cut, block)
        yield pd.DataFrame({"shard": row.shard, "slot": number, "source_no": row.source, "block": index, "take": take})


def size_of(text: str = "text") -> Column:
    """A text's number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(T.WORD)), F.lit(0)).cast("long")


def keyed(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """The columns with a key for each row: d1, d2, and a number that tells repeated rows apart."""
    rows = documents.select(*columns, *row_key())
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("d1", "d2").orderBy(F.lit(1))))


@dataclass
class Mix:
    documents: DataFrame  # d1, d2, copy, doc_id, size, source_size, target
    pieces: DataFrame  # shard, slot, source_no, block, start (in the block), d1, d2, copy, skip, length


def mixed(documents: DataFrame, share: float = 1.5, most: float = 2.0, block: int = BLOCK, shard: int = SHARD, seed: int = 11) -> Mix:
    """Draw the mix.  A piece is a run of ``length`` words of a document after its first ``skip``.

    No block, and so no document, is taken more than ``most`` times, rounded up.  Sources are
    few, a row each on the driver; documents without words give no pieces.
    """
    spark = documents.sparkSession
    rows = stored(keyed(documents, "doc_id", "source", size_of().alias("size")), "mix-sizes")
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in found}
    order = sorted(sizes, key=lambda x: (x is None, x or ""))
    goal = targets(sizes, share, most)
    sources = [source_of(i, sizes[s], round(goal[s]), block) for i, s in enumerate(order)]
    known = spark.createDataFrame([(s, i, sizes[s], float(goal[s])) for i, s in enumerate(order)], "name string, source_no int, source_size long, target double")
    rows = rows.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
    # Offsets are added up in runs of documents, then over the runs of a source.
    runs = max(1, sum(r["n"] for r in found) // RUN)
    rows = rows.withColumn("run", F.pmod(F.xxhash64("d1"), F.lit(runs)))
    within = Window.partitionBy("source_no", "run").orderBy("d1", "d2", "copy")
    before = rows.groupBy("source_no", "run").agg(F.sum("size").alias("words")).withColumn(
        "before", F.sum("words").over(Window.partitionBy("source_no").orderBy("run")) - F.col("words")).drop("words")
    placed = rows.withColumn("at", F.sum("size").over(within) - F.col("size")).join(before, ["source_no", "run"])
    placed = stored(placed.withColumn("at", F.col("at") + F.col("before")).drop("before", "run"), "mix-places")
    spans = placed.filter("size > 0").select("source_no", "d1", "d2", "copy", "at", "size", F.explode(F.sequence(
        F.floor(F.col("at") / block), F.floor((F.col("at") + F.col("size") - 1) / block))).alias("block"))
    skip = F.greatest(F.lit(0), F.col("block") * block - F.col("at"))
    spans = spans.withColumn("skip", skip).withColumn("start", F.col("at") + F.col("skip") - F.col("block") * block)
    spans = spans.withColumn("held", F.least(F.col("size") - F.col("skip"), block - F.col("start")))
    by = {s.number: s for s in sources}
    plan = [(a, s, f, n, by[s].slots, by[s].blocks, by[s].last_cut) for a, s, f, n in drawn(sources, shard, seed)]
    slots = spark.createDataFrame(plan, "shard int, source int, first long, slots long, all_slots long, blocks long, last_cut long")
    slots = slots.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInPandas(
        lambda frames: (x for frame in frames for x in slots_of(frame, block, seed)), "shard int, slot long, source_no int, block long, take long")
    # Slots grow with the corpus, though the plan they come from looks small enough to broadcast.
    pieces = spans.join(slots.hint("merge"), ["source_no", "block"]).withColumn("length", F.least("held", F.col("take") - F.col("start"))).filter("length > 0")
    return Mix(placed.drop("source_no", "at"), pieces.select("shard", "slot", "source_no", "block", "start", "d1", "d2", "copy", "skip", "length"))


def taken(mix: Mix) -> DataFrame:
    """Per document: doc_id, size, source_size, target of its source, and the words the mix takes."""
    sums = mix.pieces.groupBy("d1", "d2", "copy").agg(F.sum("length").alias("taken"))
    return mix.documents.join(sums, ["d1", "d2", "copy"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def texts(mix: Mix, documents: DataFrame) -> DataFrame:
    """The mixed corpus: the text of each piece, by output shard, slot and place in the block."""
    rows = keyed(documents, "doc_id", "source", "text")
    spoken = F.regexp_extract_all("text", F.lit(T.WORD), F.lit(0))
    # One row per document meets all its pieces, so the text is split once.
    own = mix.pieces.groupBy("d1", "d2", "copy").agg(F.collect_list(F.struct("shard", "slot", "start", "skip", "length")).alias("pieces"))
    rows = rows.join(own, ["d1", "d2", "copy"]).select("doc_id", "source", spoken.alias("words"), "pieces")
    piece = F.transform("pieces", lambda p: F.struct(p["shard"].alias("shard"), p["slot"].alias("slot"), p["start"].alias("start"),
                        F.array_join(F.slice(F.col("words"), (p["skip"] + 1).cast("int"), p["length"].cast("int")), " ").alias("text")))
    return rows.select("doc_id", "source", F.explode(piece).alias("piece")).select("piece.shard", "source", "piece.slot", "piece.start", "doc_id", "piece.text")
