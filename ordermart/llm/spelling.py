"""Words that differ by one character, found with permuterm rotations.

A word of m characters, marked with a terminator, has m + 1 rotations.  Put the edited character last:
words that differ in it share the rest of the rotation, and the word without it is that rest.  So
sorting all rotations brings a word's replacements, insertions and deletions together in groups
that share a prefix, and a scan of each group finds them.  A group has one word for each letter
of the alphabet and one without, so none grows with the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm import text as T
from ordermart.llm.tables import stored

LETTERS = "A-Za-zÀ-ÿ"
TERMINATOR = "$"
#: Characters of a text that are looked at together, and distinct words held before they are passed on.
PART, HELD = 1_000_000, 300_000
#: Prefixes longer than this are told apart by their MD5, so rows stay small for endless words.
LONG = 64


def words_in(text: str) -> Iterator[list[str]]:
    """The text's runs of letters, in lists; a list ends at the first other character after PART more."""
    run, other, start = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]"), 0
    while start < len(text):
        gap = other.search(text, start + PART)
        end = gap.start() if gap else len(text)
        yield run.findall(text, start, end)
        start = end


def word_counts(documents: DataFrame, min_length: int, min_count: int, text: str = "text") -> DataFrame:
    """Words of at least so many characters and occurrences: word, n.  Only A-Z are lower-cased."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()

        def passed_on() -> pd.DataFrame:
            rows = [(word, n) for word, n in held.items() if len(word) >= min_length]
            held.clear()
            return pd.DataFrame(rows, columns=["word", "n"]).astype({"n": "int64"})

        for batch in batches:
            for one in batch["text"]:
                for words in words_in(bytes(one).lower().decode("utf-8", "replace")):
                    held.update(words)
                if len(held) > HELD:
                    yield passed_on()
        yield passed_on()

    found = documents.select(T.raw(text).alias("text")).mapInPandas(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """Rotations of the marked words by their prefix.

    ``whole`` rotations are words without an edited character, which stand for the shorter word.  For
    the others, ``again`` says that the character left out equals the one before it: taking out either
    gives the same word, which must count once.
    """
    i = F.col("i")
    at = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("i"))
    front = F.substring("word", F.lit(1), i)
    short = at.select("word", "n", F.concat(F.substring("word", i + 1, F.length("word")), F.lit(TERMINATOR), front).alias("prefix"),
                      F.lit(True).alias("whole"), F.lit(False).alias("again"))
    edited = at.filter(i < F.length("word")).select(
        "word", "n", F.concat(F.substring("word", i + 2, F.length("word")), F.lit(TERMINATOR), front).alias("prefix"), F.lit(False).alias("whole"),
        ((i > 0) & (F.substring("word", i, F.lit(1)) == F.substring("word", i + 1, F.lit(1)))).alias("again"))
    both = short.unionByName(edited)
    return both.withColumn("prefix", F.when(F.length("prefix") > LONG, F.md5("prefix")).otherwise(F.col("prefix")))


def neighbours(words: DataFrame) -> DataFrame:
    """For words with any word one character away: word, n_near (how many) and best (the one with the
    largest n, then the smallest word, as a struct of n and word)."""
    group = Window.partitionBy("prefix")
    scan = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def at(k: int) -> Column:
        return F.nth_value(F.struct("n", "word"), k).over(scan)

    shorter, longer = F.count_if("whole").over(group), F.count_if(~F.col("whole")).over(group)
    once = F.count_if(~F.col("whole") & ~F.col("again")).over(group)
    seen = rotations(words).select(
        "word", F.when(F.col("whole"), once).otherwise(longer - 1 + F.when(F.col("again"), 0).otherwise(shorter)).alias("near"),
        at(1).alias("first"), at(2).alias("second")).filter("second IS NOT NULL")
    other = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    best = F.min(F.struct((-other["n"]).alias("n"), other["word"].alias("word")))
    found = seen.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.struct((-F.col("best.n")).alias("n"), F.col("best.word").alias("word")).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: word, root, for words with a form.

    Each turn doubles the steps taken.  A form has more occurrences than its word, so there is an end.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        following = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if steps.filter("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def variants(documents: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2, text: str = "text") -> DataFrame:
    """Group words with their likely spelling.

    Words are runs of Latin letters of at least ``min_length`` characters and ``min_count`` occurrences
    in all documents.  Returns word, form (the most frequent word one character away, if it
    occurs at least ``times`` as often; ties go to the smallest), root (where following forms ends), n,
    n_near (words one character away) and form_n.  Null and empty texts have no words; repeated rows count
    each time; other columns don't matter; an empty table gives no rows.
    """
    words = stored(word_counts(documents, min_length, min_count, text), "words")
    near = words.join(neighbours(words), "word", "left")
    taken = F.col("best.n") >= times * F.col("n")
    near = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                              F.when(taken, F.col("best.word")).alias("form"), F.when(taken, F.col("best.n")).alias("form_n")), "word-forms")
    found = near.join(roots(near.filter("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
