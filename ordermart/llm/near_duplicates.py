"""Near duplicates by MinHash with tensored bands, confirmed on full shingle sets.

A band's table key joins two halves, each from its own small collection of hashes.  All pairs of
halves are keys, so 2 x HALVES halves serve HALVES squared tables, and the number of hashes is
about the square root of what separate bands need.

Texts with equal shingle sets are one class and count once from the start.  In each table a class is
compared with one partner of its key, not with all.  Where a key still holds several groups after
that, the classes outside its main group are compared with all that share one of their rarest
shingles.  Sets that are similar enough always do, so no link between groups is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm import text as T
from ordermart.llm.tables import FREQUENT_SHARE, row_key, stored

HALVES, HASHES = 8, 2


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit codes of each text's distinct shingles, one text after another, and their numbers.

    A text with fewer words than ``width`` has one shingle of all of them, one without words none.
    """
    ids, distinct, counts = T.words(texts, lower=True)
    codes = T.mixed(T.hashed(distinct))[ids] if len(ids) else np.zeros(0, np.uint64)
    n = max(len(codes) - width + 1, 0)
    joined = np.full(n, width, np.uint64)
    for j in range(width if n else 0):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + codes[j : n + j]
    joined = T.mixed(joined)
    sets, start = [], 0
    for count in counts:
        if count >= width:
            sets.append(np.unique(joined[start : start + count - width + 1]))
        else:
            short = np.uint64(count)
            for code in codes[start : start + count]:
                short = np.uint64((int(short) * 0x9E3779B97F4A7C15 + int(code)) % 2**64)
            sets.append(T.mixed(np.array([short]))[: min(count, 1)])
        start += count
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.array([len(x) for x in sets], np.int64)


def halves_of(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Both collections' halves of each set that isn't empty, HASHES minima joined in each."""
    starts = np.cumsum(counts) - counts
    odd = np.random.default_rng(3).integers(1, 2**63, 2 * HALVES * HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros((len(counts), 2 * HALVES), np.uint64)
    for k, factor in enumerate(odd):
        low = np.minimum.reduceat(codes * factor, starts)
        out[:, k // HASHES] = T.mixed(out[:, k // HASHES] * np.uint64(3) + low)
    return out


def signature(width: int, text: str = "text") -> Column:
    """Struct of a text's number of shingles, two digests of their set, and the halves of its keys."""

    @F.pandas_udf("n long, s1 long, s2 long, halves array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        out = []
        for some in T.slices(bytes(x) for x in texts):
            codes, counts = shingle_sets(some, width)
            full = counts > 0
            sums = np.zeros((len(counts), 2), np.uint64)
            halves = np.zeros((len(counts), 2 * HALVES), np.uint64)
            if full.any():
                starts = (np.cumsum(counts) - counts)[full]
                sums[full] = np.stack([np.add.reduceat(codes, starts), np.add.reduceat(T.mixed(codes + np.uint64(1)), starts)], axis=1)
                halves[full] = halves_of(codes, counts[full])
            out.append(pd.DataFrame({"n": counts, "s1": sums[:, 0].astype(np.int64), "s2": sums[:, 1].astype(np.int64), "halves": list(halves.astype(np.int64))}))
        return pd.concat(out, ignore_index=True)

    return sign(T.raw(text))


def shingles(width: int, text: str = "text") -> Column:
    """A text's distinct shingles as codes."""

    @F.pandas_udf("array<long>")
    def shingle(texts: pd.Series) -> pd.Series:
        out: list[np.ndarray] = []
        for some in T.slices(bytes(x) for x in texts):
            codes, counts = shingle_sets(some, width)
            out += np.split(codes.astype(np.int64), np.cumsum(counts)[:-1])
        return pd.Series(out, dtype=object)

    return shingle(T.raw(text))


def alike(a: Column, b: Column, both: Column, percent: int) -> Column:
    return 100 * both >= percent * (a + b - both)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    own = sets.select(F.col("node").alias("a"), F.col("codes").alias("codes_a"))
    other = sets.select(F.col("node").alias("b"), F.col("codes").alias("codes_b"))
    both = F.size(F.array_intersect("codes_a", "codes_b"))
    # Merge joins throughout: the many joins of a run would else all leave tables in the driver.
    return pairs.join(own.hint("merge"), "a").join(other.hint("merge"), "b").filter(alike(F.size("codes_a"), F.size("codes_b"), both, percent)).select("a", "b")


def only_stars(edges: DataFrame) -> bool:
    """Whether every node of edges (a, b) either hangs on one other node or has others hang on it."""
    ends = F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                   F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = edges.select(F.inline(ends)).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.filter("up > 1 OR up + down > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): node and root, its smallest node.

    Each turn hangs every node's larger neighbours on its smallest one, then each node and its
    smaller neighbours on the smallest of these, until only stars are left.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    while not only_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest.hint("merge"), "a")
        small = small.select("a", F.col("low").alias("b")).unionByName(small.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = stored(small.distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Inner join of rows with keys (key, held, ...), where ``held`` says how many rows hold a key.

    The most frequent keys, FREQUENT_SHARE of them at most, are broadcast, so none fills a task.
    """
    total = keys.agg(F.sum("held")).first()[0] or 0
    frequent = [r["key"] for r in keys.filter(F.col("held") * FREQUENT_SHARE > total).select("key").collect()]
    if not frequent:
        return rows.join(keys.hint("merge"), "key")
    few = F.col("key").isin(frequent)
    return rows.filter(few).join(F.broadcast(keys.filter(few)), "key").unionByName(
        rows.filter(~few).join(keys.filter(~few).hint("merge"), "key"))


def grouped(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members (key, node) of keys that hold several groups, with each one's root, whether it's
    outside the key's main group, and the key's number of members."""
    rooted = members.join(roots.hint("merge"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = rooted.groupBy("key", "root").agg(F.count("*").alias("part"))
    keys = parts.groupBy("key").agg(F.max_by("root", F.struct("part", "root")).alias("main"), F.sum("part").alias("held"), F.count("*").alias("parts"))
    # A key of two has had its one pair compared.
    keys = stored(keys.filter("parts > 1 AND held > 2").drop("parts"), "open-keys")
    return with_keys(rooted, keys).withColumn("outside", F.col("root") != F.col("main"))


def rarest(classes: DataFrame, percent: int) -> DataFrame:
    """Each class's rarest shingles that another class has too: node, root, outside, n, key and place.

    ``place`` counts the class's rarer shingles.  Two sets that are similar enough have their rarest
    common shingle among the first of both, so the others are left out.
    """
    held = classes.select(F.explode("codes").alias("key")).groupBy("key").agg(F.count("*").alias("held")).filter("held > 1")
    shared = with_keys(classes.select("node", "root", "outside", F.size("codes").cast("long").alias("n"), F.explode("codes").alias("key")), stored(held, "shingle-counts"))
    own = Window.partitionBy("node")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("held", "key")) - 1
    return shared.withColumn("place", place).filter(100 * F.col("place") <= (100 - percent) * F.col("n")).drop("held")


def possible(classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of classes (node, root, outside, codes) of different groups that may be similar
    enough, one of them outside its key's main group.

    The smaller set of a pair shares more of its shingles than the larger one has to, so fewer of its
    rarest ones need looking up; a text with many words of its own has none to look up.
    """
    rare = stored(rarest(classes, percent), "rarest-shingles")
    larger = rare.select("key", *(F.col(c).alias(f"{c}_a") for c in ("node", "root", "outside", "n", "place")))
    smaller = rare.filter((100 + percent) * F.col("place") <= (100 - percent) * F.col("n"))
    both = F.least(F.col("n_a") - F.col("place_a"), F.col("n") - F.col("place"))
    near = (100 + percent) * both >= percent * (F.col("n_a") + F.col("n"))
    ordered = F.struct("n_a", "node_a") > F.struct("n", "node")
    apart = (F.col("root_a") != F.col("root")) & (F.col("outside_a") | F.col("outside"))
    return larger.join(smaller.hint("merge"), "key").filter(apart & ordered & near).select(F.col("node_a").alias("a"), F.col("node").alias("b")).distinct()


def duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent``.

    Returns for each row d1 and d2 (see row_key), root (a mark of its component, null for texts
    without words), doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (whether that's its own).  Null, empty and blank texts
    are linked with nothing; rows that repeat an id are one document.  A null id has no order: its
    component takes the smallest other id, or none.
    """
    rows = stored(documents.select("doc_id", *row_key(), signature(width).alias("s")).select(
        "doc_id", "d1", "d2", F.col("s.n").alias("n"), F.xxhash64("s.s1", "s.s2", "s.n").alias("node"), "s.halves"), "signatures")
    classes = rows.filter("n > 0").groupBy("node").agg(F.min(F.struct("n", "d1", "d2", "halves")).alias("c")).select("node", "c.*")
    classes = stored(classes, "shingle-classes")
    tables = F.array(*(F.xxhash64(F.lit(i * HALVES + j), F.col("halves")[i], F.col("halves")[HALVES + j]) for i in range(HALVES) for j in range(HALVES)))
    members = classes.select("node", "n", F.explode(tables).alias("key"))
    keys = stored(members.groupBy("key").agg(F.count("*").alias("held"), F.min(F.struct("node", "n")).alias("first")).filter("held > 1"), "shared-keys")
    members = stored(with_keys(members, keys), "key-members")
    near = 100 * F.least("n", "first.n") >= percent * F.greatest("n", "first.n")
    pairs = stored(members.filter((F.col("node") != F.col("first.node")) & near).select(F.col("node").alias("a"), F.col("first.node").alias("b")).distinct(), "pairs")
    needed = classes.join(members.select("node").distinct(), "node", "left_semi").select("node", "d1", "d2")
    texts = documents.select("text", *row_key()).join(needed, ["d1", "d2"]).dropDuplicates(["d1", "d2"])
    sets = stored(texts.select("node", shingles(width).alias("codes")), "shingle-sets")
    links = stored(confirmed(pairs, sets, percent), "confirmed")
    members = members.select("key", "node")
    # Classes that missed their key's first partner meet another, a different one in each table.
    rest = stored(grouped(members, components(links)), "rest")
    partner = rest.groupBy("key").agg(F.min_by("node", F.xxhash64("node", "key")).alias("b"))
    more = rest.filter("outside").join(partner, "key").filter("node != b").select(F.col("node").alias("a"), "b").distinct()
    links = stored(links.unionByName(confirmed(more, sets, percent)), "confirmed")
    # What is still outside is compared with every class that shares one of its rarest shingles.
    rest = grouped(members, components(links)).groupBy("node", "root").agg(F.max("outside").alias("outside"))
    open_ = rest.join(sets.hint("merge"), "node")
    links = links.unionByName(confirmed(stored(possible(open_, percent), "pairs"), sets, percent))
    roots = stored(components(links), "roots")
    found = rows.select("doc_id", "d1", "d2", "n", "node").join(roots, "node", "left")
    root = F.when(F.col("n") > 0, F.coalesce("root", "node"))
    found = found.select("doc_id", "d1", "d2", F.col("n").alias("n_shingles"), root.alias("root"))
    first = found.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return found.join(first, "root", "left").withColumn("component_id", F.coalesce("component_id", "doc_id")).select(
        "d1", "d2", "root", "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns, with one left of each component: the one with the smallest id.

    Texts without words all stay, but for repeated rows, of which one stays.
    """
    found = duplicates(documents, width, percent)
    first = found.filter("root IS NOT NULL").groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "d1", "d2")).alias("one"))
    stay = first.select("one.d1", "one.d2").unionByName(found.filter("root IS NULL").select("d1", "d2")).distinct()
    rows = documents.select(F.struct("*").alias("document"), *row_key()).join(stay, ["d1", "d2"])
    return rows.dropDuplicates(["d1", "d2"]).select("document.*")
