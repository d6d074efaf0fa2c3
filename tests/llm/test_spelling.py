"""Spelling variants against comparing all pairs.  All words are made up for these tests."""

import random
import re
from collections import Counter

from ordermart.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts, min_length=5, min_count=3):
    found = Counter()
    for text in texts:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found.update(re.findall("[A-Za-zÀ-ÿ]+", lower))
    n = {w: c for w, c in found.items() if len(w) >= min_length and c >= min_count}
    form, out = {}, {}
    for w in n:
        others = sorted((-n[v], v) for v in n if near(w, v))
        form[w] = others[0][1] if others and -others[0][0] >= 2 * n[w] else None
        out[w] = len(others)
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], out[w], n.get(form[w])))
    return rows


def test_variants_against_all_pairs(documents):
    rng = random.Random(1)
    words = ["aabbb", "hello", "letter", "Éclair", "commit", "aaaaaa"]
    rows = []
    for i in range(300):
        word = rng.choice(words)
        for _ in range(rng.choice([0, 0, 1, 2])):
            at, letter = rng.randrange(len(word)), rng.choice("abelÿ")
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
        rows.append((i, f"{word} {word.upper()}, {word}1{rng.choice(words)}", "a"))
    long = "x" * 90
    rows += [(400, f"{long} {long}y {long} {long} {long}y {long}y " + "z\n" * 3000, "a"), (400, "hello", "a"), (400, "hello", "b")]
    rows += [(500, "chain " * 12 + "chait " * 6 + "chatt " * 3, "a")]
    rows += [(900, None, None), (901, "", "a"), (None, "hello letter", "b")]
    got = {tuple(r) for r in spelling.variants(documents(rows)).collect()}
    assert got == expected([text for _, text, _ in rows])
    assert ("chatt", "chait", "chain", 3, 1, 6) in got


def test_long_texts_are_cut_between_words(documents, monkeypatch):
    monkeypatch.setattr(spelling, "PART", 7)
    text = "hello, letter hello;commit " * 3
    assert [w for part in spelling.words_in(text) for w in part] == re.findall("[a-z]+", text)


def test_no_words(documents):
    assert spelling.variants(documents([(1, "x", "a")]).filter("false")).count() == 0
