"""Licence notices in documents, by the Dice coefficient of word bigrams.

A text is cut at line breaks and at ends of sentences.  Every run of neighbouring pieces is a
passage, so lines, sentences, paragraphs and the whole text are; passages are compared with
published licence texts, file headers and one-sentence declarations.  A passage can reach a
coefficient of t only if it holds at least t / (2 - t) of a template's bigrams, so most templates
are passed over after one look at the document.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import text as T

MATCH_AT = 0.8
#: Full names and short names of licences that are declared in one sentence.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "MIT": ("MIT License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL v3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL v3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL v3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL 2.0"),
}
SENTENCES = ("Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.", "This software is distributed under the {}.")
#: What follows the first sentence in the file headers of the GNU licences.
NO_WARRANTY = "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details. You should have received a copy of the {0} along with this program. If not, see <https://www.gnu.org/licenses/>."
#: Notices and file headers of one sentence or more, in their published wording.
NOTICES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-2.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "LGPL-2.1": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
    "LGPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "AGPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}
#: The second half of the Apache file header.
APACHE_REST = "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."
CREATIVE_COMMONS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
#: A line that names the holder of a copyright, unlike one of a licence's own text that begins with the word.
HOLDER = re.compile(r"(?m)^[^\w\n]*(?:copyright(?!\s+(?:holder|owner|notice|law|licen[sc]e|statement|disclaimer|interest))|\(c\)|©).*$")
CUT = re.compile(r"\n|[.!?][\"')\]]*\s")
WORD = re.compile(r"[^\W_]+")


def templates() -> Iterator[tuple[str, str]]:
    """Licence names with the wordings they are known by."""
    for name, called in NAMES.items():
        for words in called:
            yield from ((name, sentence.format(words)) for sentence in SENTENCES)
    for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        full = "-".join(CREATIVE_COMMONS[x] for x in terms.split("-"))
        for version, scope in (("2.0", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            for short in (f"CC {terms} {version}", f"CC-{terms}-{version}"):
                yield f"CC-{terms}-{version}", f"Licensed under {short}."
                yield f"CC-{terms}-{version}", f"This work is licensed under {short}."
            yield f"CC-{terms}-{version}", f"This work is licensed under a Creative Commons {full} {version} {scope} License."
    yield from NOTICES.items()
    yield "Apache-2.0", f"{NOTICES['Apache-2.0']} {APACHE_REST}"
    for name, notice in NOTICES.items():
        if "GPL" in name:
            called = re.search("GNU .*? License", notice)[0]
            yield name, f"{notice} {NO_WARRANTY.format(called)}"
    for path in sorted((files("ordermart.llm") / "licence_texts").iterdir(), key=lambda x: x.name):
        yield path.name.removesuffix(".txt"), path.read_text("utf-8")


def plain(text: str) -> str:
    """Lower-cased, with copyright lines emptied."""
    text = text.lower()
    return HOLDER.sub("", text) if "copyright" in text or "(c)" in text or "©" in text else text


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    """Pairs of neighbouring words, lower-cased and without punctuation or copyright lines."""
    words = WORD.findall(plain(text))
    return frozenset(zip(words, words[1:], strict=False))


class Pairs:
    """A text's bigrams by place, each with the places where it occurred before and occurs again."""

    def __init__(self, text: str):
        found = list(WORD.finditer(text))
        words = [m[0] for m in found]
        self.names = list(zip(words, words[1:], strict=False))
        size = len(self.names)
        self.before, self.again = np.full(size, -1), np.full(size, size)
        last: dict[tuple[str, str], int] = {}
        for i, pair in enumerate(self.names):
            if pair in last:
                self.before[i] = last[pair]
                self.again[last[pair]] = i
            last[pair] = i
        at = np.array([m.start() for m in found])
        #: Places of the words that begin a piece, and the number of words at the end.
        self.cuts = np.unique(np.searchsorted(at, [0, *(m.end() for m in CUT.finditer(text)), len(text)]))
        self.lines = np.searchsorted([m.start() for m in re.finditer("\n", text)], at[self.cuts[:-1]])


class Scanner:
    """Templates by bigram."""

    def __init__(self, known: Iterator[tuple[str, str]], match_at: float):
        self.match_at, self.least = match_at, match_at / (2 - match_at)
        self.sets = sorted({(name, bigrams(text)) for name, text in known}, key=lambda x: (x[0], len(x[1]), sorted(x[1])))
        self.by_bigram = defaultdict(list)
        for number, (_, own) in enumerate(self.sets):
            for pair in own:
                self.by_bigram[pair].append(number)
        self.known = frozenset(self.by_bigram)

    def passages(self, pairs: Pairs, number: int) -> Iterator[tuple[float, int, int, int, float]]:
        """For each piece the most similar passage that begins there, if it matches the template: how far
        it is above the limit (negated), template, first piece, the piece after the last, coefficient.

        A passage that stays as similar without its first piece is left to the later start.
        """
        own = self.sets[number][1]
        hit = np.fromiter((x in own for x in pairs.names), bool, len(pairs.names))
        hits = np.concatenate([[0], np.cumsum(hit)])
        for piece in np.flatnonzero(hits[np.minimum(pairs.cuts[1:], len(hit))] > hits[pairs.cuts[:-1]]):
            start, end = pairs.cuts[piece], pairs.cuts[piece + 1]
            # Beyond this place all of the first piece's bigrams have come again.
            stop = pairs.again[start:end].max()
            reach = 2 * len(own)
            while True:
                upto = min(start + reach, stop)
                new = pairs.before[start:upto] < start
                sizes = np.cumsum(new)
                if upto == stop or sizes[-1] * self.least > len(own):
                    break
                reach *= 2
            ends = np.arange(piece + 1, np.searchsorted(pairs.cuts, upto + 1, "right"))
            last = pairs.cuts[ends] - start - 2
            ends, last = ends[last >= 0], last[last >= 0]
            if len(ends):
                dice = 2 * np.cumsum(new & hit[start:upto])[last] / (sizes[last] + len(own))
                best = int(dice.argmax())
                if dice[best] >= self.match_at:
                    above = (dice[best] - self.match_at) * (sizes[last[best]] + len(own))
                    yield -round(float(above), 6), number, int(piece), int(ends[best]), float(dice[best])

    def scan(self, text: str) -> list[dict]:
        """Each licence found, with its best coefficient and the first line of the passage that has it.

        Where passages of several licences overlap, the one counts that is furthest above the limit in
        bigrams, so a long text isn't taken for a relative of it that its notices leave room for.
        """
        text = plain(text)
        words = WORD.findall(text)
        shared = Counter(n for pair in self.known.intersection(zip(words, words[1:], strict=False)) for n in self.by_bigram[pair])
        near = [n for n, times in shared.items() if times >= self.least * len(self.sets[n][1])]
        if not near:
            return []
        pairs = Pairs(text)
        owners = np.full(len(pairs.cuts), "", object)
        found: dict[str, dict] = {}
        for _, number, start, end, dice in sorted(x for n in near for x in self.passages(pairs, n)):
            name = self.sets[number][0]
            inside = set(owners[start:end])
            if inside <= {"", name}:
                if name not in inside:
                    owners[start:end] = name
                if dice > found.get(name, {"dice": 0})["dice"]:
                    found[name] = {"licence": name, "dice": dice, "line": int(pairs.lines[start])}
        return [found[k] for k in sorted(found)]


def scanned(text: str = "text", match_at: float = MATCH_AT) -> Column:
    scanner = Scanner(templates(), match_at)

    @F.pandas_udf("array<struct<licence: string, dice: double, line: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([scanner.scan(bytes(x).decode("utf-8", "replace")) for x in texts], dtype=object)

    return scan(T.raw(text))


def notices(documents: DataFrame) -> DataFrame:
    """One row for each document and licence it names: doc_id, licence, dice, line.

    Documents without a notice, null and empty ones included, have no row; repeated rows each have
    their own.
    """
    return documents.select("doc_id", F.explode(scanned()).alias("hit")).select("doc_id", "hit.*")
