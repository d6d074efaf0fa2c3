"""Corpus operators against brute force on small tables, odd rows included.

All texts are made up for these tests.
"""

import math
import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermart.llm import (
    byte_model,
    decontaminate,
    licences,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    repeats,
    site_quality,
    text,
    toxicity,
)

ODD = [(900, None, None), (901, "", "a"), (902, " \n\t ", "a"), (None, "no id here", "b"), (903, "é" * 3000 + " x" * 3000, "b")]


def prose(seed, n, of=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(of)}" for _ in range(n))


def empty(documents):
    return documents([(1, "x", "a")]).filter("false")


def test_line_dedup_against_counting(documents):
    rows = [(i, f"Shared line \nown {i}\n\n\tshared LINE\n", "a") for i in range(10)] + [(50, "own 3\nshared lines", "a")] + ODD
    rows += [(3, rows[3][1], "a")]
    got = {r["doc_id"]: r for r in line_dedup.deduplicated(documents(rows)).select("row.doc_id", "n_lines", "keep", "kept_text").collect()}
    assert got[3]["kept_text"] == "own 3\n\n" and [tuple(x) for x in got[3]["keep"]] == [(1, 2), (4, 1)]
    assert got[50]["kept_text"] == "own 3\nshared lines"
    assert got[900]["kept_text"] == "" and got[900]["n_lines"] == 1 and got[902]["kept_text"] == " \n\t "
    assert line_dedup.deduplicated(empty(documents)).count() == 0


def test_repeats_against_counting(documents):
    passage = prose(1, 40)
    rows = [(1, f"a b {passage} c", "a"), (2, passage, "a"), (3, prose(2, 100), "a"), (4, f"{prose(3, 50)}\n{prose(3, 50)}", "a"), *ODD]
    rows += [(5, prose(4, 60), "a")] * 2
    count = Counter(tuple(w[i : i + 35]) for _, t, _ in rows for w in [(t or "").split()] for i in range(len(w) - 34))
    want = Counter()
    for doc_id, text, _ in rows:
        w = (text or "").split()
        gone = {j for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want[doc_id, len(w), " ".join(x for j, x in enumerate(w) if j not in gone)] += 1
    found = repeats.without_repeats(documents(rows))
    assert Counter((r["doc_id"], r["n_words"], r["kept_text"]) for r in found.collect()) == want
    assert repeats.without_repeats(empty(documents)).count() == 0


def test_prefixes_split_a_subtree_that_is_too_large(documents, monkeypatch):
    monkeypatch.setattr(repeats, "SUBTREE", 50)
    starts = repeats.subtrees(documents([(i, "the " + prose(i, 60), "a") for i in range(20)]), 35)
    assert len(starts) > 5 and (np.diff(starts) > 0).all()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_against_all_pairs(documents, width):
    rng = random.Random(width)
    rows = []
    for base in range(6):
        words = prose(base, 120).split()
        for copy in range(8):
            changed = [f"n{rng.randrange(10**6)}" if rng.random() < 0.015 * copy else w for w in words]
            rows.append((len(rows), " ".join(changed), "a"))
    # One letter with a passage of each sender's own: too different from each other, but for the last two.
    letter = prose(50, 100)
    rows += [(200 + i, f"{letter} {' '.join(f'own{i}x{j}' for j in range(16 if i < 30 else 4))}", "a") for i in range(32)]
    rows += [(100, "One", "a"), (101, "one", "a"), *ODD]
    sets = {}
    for doc_id, text, _ in rows:
        w = (text or "").lower().split()
        sets[doc_id] = {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    root = {i: i for i in sets if i is not None}
    for _ in root:
        for a in root:
            for b in root:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: r for r in near_duplicates.duplicates(documents(rows), width).collect()}
    assert {i: got[i]["component_id"] for i in root} == root
    assert all(got[i]["n_shingles"] == len(sets[i]) for i in root)
    stay = near_duplicates.one_of_each(documents(rows + rows[:3]), width)
    assert sorted(r["doc_id"] for r in stay.collect() if r["doc_id"] is not None) == sorted({*root.values()})
    assert near_duplicates.duplicates(empty(documents), width).count() == 0


def test_components_stop_once_only_stars_are_left(spark, monkeypatch):
    written, stored = [], near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", lambda rows, name: written.append(name) or stored(rows, name))

    def roots(links):
        return {tuple(r) for r in near_duplicates.components(spark.createDataFrame(links, "a long, b long")).collect()}

    assert roots([(1, 2), (3, 1), (5, 4), (4, 4)]) == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)}
    assert len(written) == 1
    assert roots([(i, i + 1) for i in range(9)] + [(20, 22), (21, 22)]) == {(i, 0) for i in range(10)} | {(20, 20), (21, 20), (22, 20)}


def test_rarest_shingles_lose_no_pair(spark):
    """Every pair of sets that is similar enough is a candidate, whatever the sets' sizes."""
    rng = random.Random(8)
    sets = []
    for base in range(5):
        whole = [rng.randrange(200) for _ in range(60)]
        sets += [sorted({x if rng.random() > 0.04 else rng.randrange(10**6) for x in whole[: rng.randrange(35, 60)]}) for _ in range(16)]
    classes = spark.createDataFrame([(i, i, True, codes) for i, codes in enumerate(sets)], "node long, root long, outside boolean, codes array<long>")
    found = {frozenset(r) for r in near_duplicates.possible(classes, 80).collect()}
    want = {frozenset((a, b)) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if 100 * len({*x} & {*y}) >= 80 * len({*x} | {*y})}
    assert len(want) > 20 and want <= found and len(found) < 5 * len(want)


def test_mix_meets_targets_and_limits(documents):
    rows = [(i, prose(i, 5 + 37 * (i % 9)), f"s{i % 4}" if i % 5 else None) for i in range(120)] + ODD
    table = documents(rows)
    mix = mixing.mixed(table, block=64, shard=20)
    got = mixing.taken(mix).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 2 * got["size"]).all()
    by = got.groupby(["source_size", "target"])["taken"].sum()
    assert all(abs(target - taken) <= 1 for (_, target), taken in by.items())
    assert got.sort_values("doc_id")["taken"].tolist() == mixing.taken(mixing.mixed(table, block=64, shard=20)).toPandas().sort_values("doc_id")["taken"].tolist()
    words = Counter()
    for r in mixing.texts(mix, table).collect():
        words[r["doc_id"]] += len(r["text"].split())
    assert all(words[r.doc_id] == r.taken for r in got.itertuples() if r.doc_id == r.doc_id)
    assert mixing.taken(mixing.mixed(empty(documents))).count() == 0


def test_targets_share_what_full_sources_leave():
    assert mixing.targets({"b": 100, "a": 10, None: 100}, 1.0, 2.0) == {"a": 20, "b": pytest.approx(190 * 2 / 3), None: pytest.approx(190 / 3)}


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_shuffled_is_a_permutation(n):
    assert sorted(mixing.shuffled(np.arange(n), n, 5)) == list(range(n))


def test_benchmark_passages_with_changed_words(spark, documents):
    items = [(1, prose(1, 40)), (2, prose(2, 20)), (3, None), (None, "x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = items[0][1].split()
    changed = " ".join("other" if i % 9 == 4 else w for i, w in enumerate(words))
    rows = [(1, f"before {items[0][1].upper()} after", "a"), (2, f"x y {changed}", "a"), (3, prose(9, 500), "a"),
            (4, " ".join(words[:10]), "a"), (5, f"{items[1][1]}, {items[0][1]}", "a"), *ODD]
    found = decontaminate.contaminated(documents(rows), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 1), (2, 1), (5, 1), (5, 2)}
    table = documents(rows)
    left = decontaminate.clean(table, benchmark)
    assert left.columns == table.columns and left.count() == len(rows) - 3
    assert decontaminate.clean(table, benchmark.filter("false")).count() == len(rows)


@pytest.mark.parametrize("n", range(1, 15))
def test_short_benchmark_items(n):
    """Up to five words as they are; longer items with every choice of changed words that leaves four fifths."""
    item = [f"w{i}" for i in range(n)]
    index = decontaminate.indexed(np.array([7]), [" ".join(item).encode()])
    changes = n - math.ceil(0.8 * n) if n > 5 else 0
    texts = []
    for places in combinations(range(n), changes):
        own = ["other" if i in places else w for i, w in enumerate(item)]
        texts.append(" ".join(["before", *own, "after"]).encode())
    assert all([x["item_id"] for x in found] == [7] for found in decontaminate.overlaps(index, texts))
    assert decontaminate.overlaps(index, [b"before after", b"", " ".join(["a", *item[1:], "b"] if n < 6 else item[: n // 2]).encode()]) == [[], [], []]


def test_repeated_words_of_a_text_with_millions_of_different_ones():
    many = (1 << 21) + 8
    text = " ".join(map(str, range(many))) + f" x 0 {(1 << 21) + 5} x 1 5"
    found = quality.counted([text.encode()]).iloc[0]
    assert (found["n_words"], found["n_repeat_words"]) == (many + 6, 0)
    assert quality.counted([f"{text} 7 8 9".encode()]).iloc[0]["n_repeat_words"] == 6


def test_repeats_keep_ids_and_bytes(spark):
    """Ids above 2**53 beside a null one, and a text whose bytes (made up here) aren't valid UTF-8."""
    rows = spark.createDataFrame([(2**60 + 1, b"a \xff b"), (None, b"c")], "doc_id long, text binary").withColumn("text", F.col("text").cast("string"))
    found = repeats.without_repeats(rows.coalesce(1)).select("doc_id", F.col("kept_text").cast("binary").alias("kept")).collect()
    assert {(r["doc_id"], bytes(r["kept"])) for r in found} == {(2**60 + 1, b"a \xff b"), (None, b"c")}


def test_licence_notices(documents):
    rows = [(1, "text\nLicensed under CC BY-NC 4.0.\nmore", "a"), (2, licences.NOTICES["ISC"].replace(",", ",\n"), "a"),
            (3, "We were licensed to fish under the old bridge of the city.", "a"), *ODD]
    assert {(r["doc_id"], r["licence"]) for r in licences.notices(documents(rows)).collect()} == {(1, "CC-BY-NC-4.0"), (2, "ISC")}


def test_licence_beside_bytes_that_are_not_utf8(spark):
    """The odd byte is made up for this test."""
    text = b"\xff\n" + licences.NOTICES["ISC"].encode()
    rows = spark.createDataFrame([(1, text)], "doc_id long, text binary").withColumn("text", F.col("text").cast("string"))
    assert [r["licence"] for r in licences.notices(rows).collect()] == ["ISC"]


def test_every_template_is_found_as_its_own_licence():
    scanner = licences.Scanner(licences.templates(), 0.8)
    for name, text in licences.templates():
        assert [(x["licence"], x["dice"]) for x in scanner.scan(text)] == [(name, 1.0)], text[:80]


def test_licence_texts_and_headers_within_other_text():
    scanner = licences.Scanner(licences.templates(), 0.8)
    known = [text for name, text in licences.templates() if name in ("BSD-3-Clause", "Apache-2.0", "GPL-2.0", "MPL-2.0", "MIT")]
    for text in known:
        (alone,) = scanner.scan(text)
        comment = "\n".join(f" * {line}" for line in text.replace(". ", ".\n").split("\n"))
        (hit,) = scanner.scan(f"{prose(1, 300)}\n/*\n{comment}\n */\n{prose(2, 300)}")
        assert hit["licence"] == alone["licence"] and hit["dice"] > 0.97
    (hit,) = scanner.scan("It reads and writes tables. Released under the MIT License. Questions are welcome at any time.")
    assert hit["licence"] == "MIT" and hit["dice"] == 1.0


def test_licence_below_many_copyright_lines():
    holders = "\n".join(f"Copyright (c) {1980 + i} Invented Holder {i} and others" for i in range(45))
    notice = licences.NOTICES["MIT"].replace(", ", ",\n")
    (hit,) = licences.Scanner(licences.templates(), 0.8).scan(f"{holders}\n{notice}")
    assert (hit["licence"], hit["dice"], hit["line"]) == ("MIT", 1.0, 45)


def test_unigram_scores_and_a_proper_byte_model(documents):
    rows = [(i, prose(i, 30, of=60), "a") for i in range(60)] + ODD
    corpus = byte_model.learned(documents(rows[:40]))
    count = Counter(w for _, t, _ in rows[:40] for w in [*t.split(), "\n"])
    total = sum(count.values())
    got = {r["doc_id"]: r for r in byte_model.scores(documents(rows).select("doc_id", "text"), corpus).collect()}
    for doc_id, text, _ in rows:
        tokens = [*(text or "").lower().split(), "\n"]
        assert got[doc_id]["base_score"] == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in tokens))
        assert (got[doc_id]["n_tokens"], got[doc_id]["n_known"]) == (len(tokens), sum(w in count for w in tokens))
    context = int.from_bytes(b" w1", "big") << 8
    keys = corpus.nodes.sparkSession.range(256).select((F.col("id") + context + (4 << 56)).alias("key"))
    logs = np.array([r["log"] for r in byte_model.logs_of(keys, corpus).collect()])
    assert len(logs) == 256 and (10**logs).sum() == pytest.approx(1, abs=1e-6)


def test_numbering_words_costs_no_object_for_each_occurrence():
    tracemalloc.start()
    try:
        ids, distinct, counts = text.words([b" one\ttwo " * 500_000, b"", b" \n", b"two\x0bThree\xff"], lower=True)
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()
    assert distinct == [b"one", b"two", b"three\xff"] and counts.tolist() == [1_000_000, 0, 0, 2]
    assert ids[:3].tolist() == [0, 1, 0] and ids[-2:].tolist() == [1, 2]


def test_counting_bytes_takes_bounded_memory():
    """24 MB of made-up words, most of them new: two tasks that count them have to fit one executor."""
    numbers = np.random.default_rng(3).integers(0, 1 << 20, (600, 5000))
    frames = (pd.DataFrame({"text": [" ".join(map(hex, row)).encode() for row in some]}) for some in np.split(numbers, 60))
    tokens = 0
    tracemalloc.start()
    try:
        for out in byte_model.counts_of(frames):
            tokens += int(out["n"][out["size"] == 0].sum())
        assert tracemalloc.get_traced_memory()[1] < 250 << 20
    finally:
        tracemalloc.stop()
    assert tokens == numbers.size + len(numbers)


@pytest.mark.parametrize("share", [20, 1 << 22])
def test_byte_model_uses_every_string_however_rare(documents, monkeypatch, share):
    monkeypatch.setattr(byte_model, "SHARE", share)
    rows = [(i, prose(i, 30, of=60), "a") for i in range(50)] + [(60, "rarely seen wordings", "a"), (61, "w1 rarely seen workings ~", "a"), (62, "", "a")]

    def strings(text):
        tokens = [b"\n", *(w.encode() for w in text.split()), b"\n"]
        for before, own in zip(tokens, tokens[1:], strict=False):
            head = (b" " + before + b" ")[-4:] if before != b"\n" else b"\n"
            word = own + b" " if own != b"\n" else own
            for i in range(len(word)):
                yield (head.rjust(4, b"\0") + word[: i + 1] if i < 3 else (b" " + word[: i + 1])[-7:])

    train = rows[:51]
    count = Counter(x[-k:] for _, t, _ in train for x in strings(t) for k in range(1, len(x) + 1))
    after = {}
    for x in count:
        after.setdefault((len(x), x[:-1]), []).append(x)
    size = sum(count[x] for x in after[1, b""])

    def p(x):
        if len(x) == 1:
            return (count[x] + 1) / (size + 256)
        seen = after.get((len(x), x[:-1]), [])
        total = sum(count[y] for y in seen)
        if x in count:
            return (count[x] - 0.5) / total
        return p(x[1:]) * (0.5 * len(seen) / total / (1 - sum(p(y[1:]) for y in seen)) if seen else 1)

    corpus = byte_model.learned(documents(train))
    got = {r["doc_id"]: r["score"] for r in byte_model.scores(documents(rows).select("doc_id", "text"), corpus).collect()}
    for doc_id, text, _ in rows[45:]:
        assert got[doc_id] == pytest.approx(sum(math.log10(p(x)) for x in strings(text)))


def test_toxicity_on_held_out_texts(documents):
    bad = ["vorg", "zelch", "mukk"]
    texts, toxic = [], []
    for i in range(500):
        words = prose(i, 60).split()
        if i % 4 == 0:
            words[i % 50] = bad[i % 3]
        texts.append(" ".join(words).encode())
        toxic.append(int(i % 4 == 0))
    net = toxicity.trained(texts[:350], np.array(toxic[:350]), ["en"] * 350)
    assert ((toxicity.scores(net, texts[350:]) >= 0.7) == np.array(toxic[350:])).mean() > 0.95
    got = documents(ODD).select("lang", toxicity.score(net).alias("p")).select(toxicity.rejected(net, F.col("p")).alias("r"), "p").collect()
    assert all(0 <= r["p"] <= 1 and not r["r"] for r in got)


def test_quality_rules_and_sites(documents):
    good = [prose(i, 80) for i in range(120)]
    bad = [" ".join(f"{w}###" for w in prose(i, 80).split()) for i in range(120)]
    model = quality.trained([x.encode() for x in good[:80] + bad[:80]], np.repeat([1, 0], 80))
    rows = [(i, t, "good") for i, t in enumerate(good[80:])] + [(100 + i, t, "bad") for i, t in enumerate(bad[80:])]
    rows += [(300, "a b c a b c\nx\n\nx\n" + prose(1, 60), "good"), *ODD]
    got = {r["doc_id"]: r for r in quality.rules(documents(rows), model).collect()}
    assert np.mean([got[i]["kept"] == (i < 100) for i, _, s in rows[:80]]) > 0.95
    assert (got[300]["n_repeat_words"], got[300]["n_dup_lines"], got[100]["n_symbols"]) == (6, 1, 240)
    assert got[903]["word_chars"] == 6000 and got[900]["n_words"] == 0 and got[900]["base_failed"]
    scored = documents(rows).select("doc_id", "source", "lang", quality.good_probability(model).alias("own_quality"))
    sites = site_quality.judged(scored, "source", "lang").collect()
    assert len(sites) == len(rows)
    rate = {r["doc_id"]: r["path_rate"] for r in sites}
    assert rate[0] > rate[900] > rate[100]
