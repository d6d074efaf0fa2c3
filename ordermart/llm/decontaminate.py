"""Benchmark passages in documents, found by spaced seeds that tolerate changed words.

A seed is a fixed mask over neighbouring words; the words it skips may differ.  The hashes of all
seeds of the benchmark are shipped to the tasks, the documents' own are looked up in them, and each
hit is verified word by word along its alignment.  A benchmark too large for one index is worked
off in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import text as T
from ordermart.llm.tables import stored

MASKS = ("111111", "11011011", "1110010011", "101100110001")
#: Items too short for the masks are looked up by these: whole up to five words, else in pieces of three.
SHORT_MASKS = ("1", "11", "111", "1111", "11111")
PUNCTUATION = b".,;:!?\"'()[]{}*_-"
#: An overlap has this many words in a row, or all of a shorter item, of which this share agree.
WINDOW, AGREE = 15, 0.8
#: Bytes of benchmark text in one index.
BLOCK_BYTES = 8 << 20
FILTER = 1 << 20


@dataclass
class Index:
    items: np.ndarray  # item ids
    codes: np.ndarray  # words of all items
    starts: np.ndarray  # where an item begins in codes, and the end
    seeds: np.ndarray  # sorted seed hashes
    places: np.ndarray  # where in codes each seed begins
    present: np.ndarray  # by the low bits of a hash: whether any seed has them
    masks: list[str]  # the masks that any item uses


def codes_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, lower-cased and without punctuation around it, and word counts."""
    ids, distinct, counts = T.words(texts, lower=True)
    codes = T.hashed(w.strip(PUNCTUATION) for w in distinct)
    return codes[ids] if len(ids) else np.zeros(0, np.uint64), counts


def seeded(codes: np.ndarray, masks: Iterable[str]) -> Iterator[tuple[str, np.ndarray]]:
    """For each mask the hash of the words it selects, from every start."""
    for mask in masks:
        n = len(codes) - len(mask) + 1
        if n > 0:
            value = np.full(n, int(mask, 2), np.uint64)
            for j, used in enumerate(mask):
                if used == "1":
                    value = value * np.uint64(0x9E3779B97F4A7C15) + codes[j : n + j]
            yield mask, value ^ (value >> np.uint64(29))


def inside(n: int, width: int, ends: np.ndarray) -> np.ndarray:
    """Which of the n starts have their whole width within one text."""
    edge = np.zeros(n + width, np.int64)
    edge[ends[ends < len(edge)]] = 1
    before = np.cumsum(edge)
    return before[width - 1 : n + width - 1] == before[:n]


def short_starts(width: int, ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Where short items are looked up by ``width`` neighbouring words.

    An item of up to five words has to be there as it is.  A longer one, shorter than the window, is cut
    into one piece of three words more than it may have changed words, so one piece is unchanged.
    """
    first = ends - counts
    starts = [first[counts == width]]
    if width == 3:
        changes = counts - np.ceil(AGREE * counts).astype(np.int64)
        longer = (counts > len(SHORT_MASKS)) & (counts < WINDOW)
        starts += [first[longer & (changes >= piece)] + 3 * piece for piece in range(WINDOW // 3)]
    return np.concatenate(starts)


def indexed(items: np.ndarray, texts: list[bytes]) -> Index:
    codes, counts = codes_of(texts)
    ends = np.cumsum(counts)
    seeds, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    masks = []
    for mask, value in seeded(codes, MASKS + SHORT_MASKS):
        at = np.flatnonzero(inside(len(value), len(mask), ends)) if mask in MASKS else short_starts(len(mask), ends, counts)
        if len(at):
            masks.append(mask)
            seeds.append(value[at])
            places.append(at)
    seed, place = np.concatenate(seeds), np.concatenate(places)
    order = np.argsort(seed, kind="stable")
    present = np.zeros(FILTER, bool)
    present[(seed % np.uint64(FILTER)).astype(np.int64)] = True
    return Index(items, codes, np.concatenate([[0], ends]), seed[order], place[order], present, masks)


def overlaps(index: Index, texts: list[bytes]) -> list[list[dict]]:
    """For each text the benchmark items it overlaps: item, first word, words and how many agree."""
    out: list[list[dict]] = []
    for some in T.slices(texts):
        codes, counts = codes_of(some)
        ends = np.cumsum(counts)
        found: set[tuple[int, int, int]] = set()
        for mask, value in seeded(codes, index.masks):
            at = np.flatnonzero(index.present[(value & np.uint64(FILTER - 1)).astype(np.int64)])
            low = np.searchsorted(index.seeds, value[at], "left")
            high = np.searchsorted(index.seeds, value[at], "right")
            for p, a, b in zip(at[high > low], low[high > low], high[high > low], strict=True):
                text = int(np.searchsorted(ends, p, "right"))
                if p + len(mask) <= ends[text]:
                    for q in index.places[a:b]:
                        found.add((text, int(np.searchsorted(index.starts, q, "right")) - 1, int(p - q)))
        rows: list[dict[int, dict]] = [{} for _ in some]
        for text, item, shift in found:
            hit = verified(index, item, codes, shift, int(ends[text] - counts[text]), int(ends[text]))
            if hit and hit["same"] > rows[text].get(hit["item_id"], {"same": 0})["same"]:
                rows[text][hit["item_id"]] = hit
        out += [[row[k] for k in sorted(row)] for row in rows]
    return out


def verified(index: Index, item: int, codes: np.ndarray, shift: int, first: int, last: int) -> dict | None:
    """The overlap of one item with one text along one alignment, or None where too few words agree."""
    a, b = int(index.starts[item]), int(index.starts[item + 1])
    need = min(WINDOW, b - a)
    low, high = max(a, first - shift), min(b, last - shift)
    if high - low < need:
        return None
    same = np.concatenate([[0], np.cumsum(index.codes[low:high] == codes[low + shift : high + shift])])
    good = np.flatnonzero(same[need:] - same[:-need] >= AGREE * need)
    if not len(good):
        return None
    start, end = int(good[0]), int(good[-1]) + need
    return {"item_id": int(index.items[item]), "start": low + shift + start - first, "words": end - start, "same": int(same[end] - same[start])}


def indexes(benchmark: DataFrame) -> Iterator[Index]:
    """Indexes over blocks of the benchmark; items without an id or words can't be matched."""
    items = benchmark.filter("item_id IS NOT NULL").select("item_id", T.raw().alias("text")).distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toPandas()
        yield indexed(own["item_id"].to_numpy(np.int64), [bytes(x) for x in own["text"]])


def found_in(index: Index, text: str = "text") -> Column:
    @F.pandas_udf("array<struct<item_id: long, start: int, words: int, same: int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series(overlaps(index, [bytes(x) for x in texts]), dtype=object)

    return find(T.raw(text))


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that overlap: doc_id, item_id, start, words, same.

    Items of up to five words are found as they are, longer ones also with a fifth of the words changed.
    Clean documents have no row; nor do null or empty texts.  Repeated rows each have their own.
    """
    parts = [documents.select("doc_id", F.explode(found_in(index)).alias("hit")) for index in indexes(benchmark)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("doc_id", "hit.*")


def clean(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that overlap no benchmark item."""
    for number, index in enumerate(indexes(benchmark)):
        documents = stored(documents, "decontaminated") if number else documents
        documents = documents.filter(F.size(found_in(index)) == 0)
    return documents
