"""Passages that occur more than once, from suffix trees partitioned by prefix.

Every suffix (the text from some word on) belongs to the subtree of a prefix.  Prefixes are as long
as it takes: common first words are split by the words after them until a subtree's suffixes fit
one task's memory.  A subtree is held as its leaves in order of their paths, each path cut at the
depth of interest and kept as a 64-bit fingerprint, so a run of equal paths is an internal node
that deep.  All its leaves start a passage that occurs elsewhere; neighbouring starts together
span the maximal repeats.

Suffixes travel by blocks of documents, each path once per block, and only a bit for each comes back.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import text as T

#: Suffixes in a subtree, unless more share their first four words.
SUBTREE = 1 << 22
#: Bytes of text in a block of documents.
BLOCK_BYTES = 6 << 20


def suffixes(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where suffixes of ``length`` words or more start, their prefix codes and paths, and the
    texts' word counts.  A prefix code has eight bits for each of the first four words."""
    ids, distinct, counts = T.words(texts)
    n = len(ids) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.uint64), counts
    codes = T.hashed(distinct)[ids]
    path = np.zeros(n, np.uint64)
    for j in range(length):
        path = path * np.uint64(0x9E3779B97F4A7C15) + codes[j : n + j]
    prefix = np.zeros(n, np.uint32)
    for j in range(4):
        prefix = prefix << np.uint32(8) | (codes[min(j, length - 1) : n + min(j, length - 1)] >> np.uint64(56)).astype(np.uint32)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(ids))
    start = np.flatnonzero(left[:n] >= length)
    return start, prefix[start], T.mixed(path[start]), counts


def subtrees(documents: DataFrame, length: int) -> np.ndarray:
    """The prefix codes at which subtrees begin, in order, from counts over all suffixes."""
    def counted(heavy: np.ndarray | None):
        def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total: dict[int, int] = {}
            for frame in frames:
                for some in T.slices(bytes(x) for x in frame["text"]):
                    prefix = suffixes(some, length)[1]
                    prefix = prefix >> np.uint32(16) if heavy is None else prefix[np.isin(prefix >> np.uint32(16), heavy)]
                    for key, n in zip(*(x.tolist() for x in np.unique(prefix, return_counts=True)), strict=True):
                        total[key] = total.get(key, 0) + n
            yield pd.DataFrame({"prefix": list(total), "n": list(total.values())}, dtype="int64")

        rows = documents.select(T.raw().alias("text")).mapInPandas(count, "prefix long, n long")
        return rows.groupBy("prefix").agg(F.sum("n").alias("n")).toPandas()

    short = counted(None)
    heavy = short["n"] > SUBTREE
    cells = pd.DataFrame({"prefix": short["prefix"][~heavy] * (1 << 16), "n": short["n"][~heavy]})
    if heavy.any():
        cells = pd.concat([cells, counted(short["prefix"][heavy].to_numpy(np.uint32))])
    cells = cells.sort_values("prefix")
    starts, held = [0], 0
    for prefix, n in zip(cells["prefix"], cells["n"], strict=True):
        if held and held + n > SUBTREE:
            starts.append(prefix)
            held = 0
        held += n
    return np.array(starts, np.int64)


def leaves(texts: list[bytes], length: int, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """By subtree: its number, the block's distinct paths in order, how often each occurs, and where
    the words are at which its suffixes start, with the place of their path."""
    start, prefix, path, _ = suffixes(texts, length)
    tree = np.searchsorted(starts, prefix.astype(np.int64), "right") - 1
    order = np.lexsort((path, tree))
    tree, path, start = tree[order], path[order], start[order]
    edges = np.flatnonzero(np.diff(tree, prepend=-1, append=-1)) if len(tree) else np.zeros(0, np.int64)
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        new = np.diff(path[a:b], prepend=~path[a]) != 0
        place = np.cumsum(new) - 1
        yield int(tree[a]), path[a:b][new], np.bincount(place), np.stack([start[a:b], place])


def packed(paths: np.ndarray) -> bytes:
    """Ordered numbers as differences, first all first bytes, then all second ones: most of the high
    bytes are zero and compress away."""
    return np.ascontiguousarray(np.diff(paths, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def deep_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """Join a subtree's leaves from all blocks and mark, for each block, the paths with several."""
    parts = [unpacked(x) for x in rows["paths"]]
    often = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(p)).astype(bool) for x, p in zip(rows["often"], parts, strict=True)]
    path = np.concatenate(parts)
    order = np.argsort(path, kind="stable")
    same = path[order[1:]] == path[order[:-1]]
    several = np.concatenate(often)
    # A path that repeats within one block only is marked there already.
    several[order[1:][same]] = True
    several[order[:-1][same]] = True
    ends = np.cumsum([len(p) for p in parts])
    return pd.DataFrame({"block": rows["block"], "tree": rows["tree"], "several": [np.packbits(x).tobytes() for x in np.split(several, ends[:-1])]})


def without_repeats(documents: DataFrame, length: int = 35) -> DataFrame:
    """Find all passages of ``length`` words or more that occur again, in the same document or another.

    Returns for each row doc_id, n_words, repeats (runs of words, start and length, that lie in such
    a passage) and kept_text (the other words, joined by spaces).  Occurrences are judged on the
    input, so no copy is spared, and repeated rows are copies of each other.  Null and empty texts
    have no words.
    """
    starts = subtrees(documents, length)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Ids travel without nulls, which would turn a block's ids into floats.
    rows = documents.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("no_id"), T.raw().alias("text"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // BLOCK_BYTES)).alias("block"))
    rows = rows.repartition("block")

    def grown(frame: pd.DataFrame) -> pd.DataFrame:
        texts = sorted(bytes(x) for x in frame["text"])
        found = [(frame["block"].iloc[0], tree, packed(paths), np.packbits(n > 1).tobytes()) for tree, paths, n, _ in leaves(texts, length, starts)]
        return pd.DataFrame(found, columns=["block", "tree", "paths", "often"])

    def removed(frame: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        frame = frame.assign(text=[bytes(x) for x in frame["text"]]).sort_values("text", kind="stable")
        texts, several = list(frame["text"]), dict(zip(marks["tree"], marks["several"], strict=True))
        words = [text.split() for text in texts]
        total = sum(map(len, words))
        edge = np.zeros(total + length + 1, np.int64)
        for tree, paths, _, (start, place) in leaves(texts, length, starts):
            again = start[np.unpackbits(np.frombuffer(several[tree], np.uint8), count=len(paths)).astype(bool)[place]]
            np.add.at(edge, again, 1)
            np.add.at(edge, again + length, -1)
        gone = np.cumsum(edge)[:total] > 0
        kept, runs, at = [], [], 0
        for own in words:
            mine = gone[at : at + len(own)]
            at += len(own)
            turn = np.flatnonzero(np.diff(mine.astype(np.int8), prepend=0, append=0))
            runs.append([{"start": int(a), "length": int(b - a)} for a, b in zip(turn[::2], turn[1::2], strict=True)])
            kept.append(b" ".join(compress(own, ~mine)) if len(turn) else b" ".join(own))
        return pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "no_id": frame["no_id"].to_numpy(), "n_words": [len(x) for x in words], "repeats": runs, "kept_text": kept})

    leaves_ = rows.groupBy("block").applyInPandas(grown, "block long, tree int, paths binary, often binary")
    marks = leaves_.groupBy("tree").applyInPandas(deep_nodes, "block long, tree int, several binary")
    found = rows.groupBy("block").cogroup(marks.groupBy("block")).applyInPandas(
        removed, "doc_id long, no_id boolean, n_words long, repeats array<struct<start: int, length: int>>, kept_text binary")
    return found.select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "n_words", "repeats", F.col("kept_text").cast("string").alias("kept_text"))
