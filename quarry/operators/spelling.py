"""Spelling correction by a dictionary.

An edit deletes, inserts or replaces one character, or swaps two neighbours.
Words that are n edits apart have a text in common that each of them becomes
by losing at most n characters.  Joining on those texts finds every candidate
without comparing all words with the whole dictionary; an exact test follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(word: Column, deletions: int) -> Column:
    """The word and every text that it becomes by losing up to ``deletions`` characters."""
    texts = F.array(word)
    for _ in range(deletions):
        # position 0 deletes nothing
        texts = F.array_distinct(F.flatten(F.transform(texts, lambda t: F.transform(
            F.sequence(F.lit(0), F.length(t)), lambda i: F.concat(F.substr(t, F.lit(1), i - 1), F.substr(t, i + 1))))))
    return texts


def swapped(word: Column) -> Column:
    """Every text that the word becomes when two neighbouring characters change places."""
    n = F.length(word)
    firsts = F.slice(F.sequence(F.lit(0), n - 1), F.lit(2), n)
    return F.transform(firsts, lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1, F.lit(1)),
                                                  F.substr(word, i, F.lit(1)), F.substr(word, i + 2)))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether one edit, or two successive ones, turn ``a`` into ``b``."""
    near = lambda x, y, n: F.levenshtein(x, y, n) >= 0
    if edits == 1:
        return near(a, b, 1) | F.array_contains(swapped(a), b)
    return (near(a, b, 2) | F.exists(swapped(a), lambda s: near(s, b, 1)) | F.exists(swapped(b), lambda s: near(a, s, 1))
            | F.arrays_overlap(swapped(a), swapped(b)))


def _best(words: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """(word, correction, edits): the most frequent known word that is near enough, ties to the smallest."""
    given = words.select("word", F.explode(shortened(F.col("word"), edits)).alias("shared"))
    listed = known.select(F.col("word").alias("candidate"), "frequency", F.explode(shortened(F.col("word"), edits)).alias("shared"))
    pairs = (given.join(listed, "shared").where(F.abs(F.length("word") - F.length("candidate")) <= edits)
             .where(within_edits(F.col("word"), F.col("candidate"), edits)))
    return pairs.groupBy("word").agg(F.min(F.struct((-F.col("frequency")).alias("rarity"), "candidate")).alias("best")).select(
        "word", F.col("best.candidate").alias("correction"), F.lit(edits).alias("edits"))


def corrections(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``words`` (word, ...; each once, none of them in the dictionary) with ``correction`` and ``edits``.

    The dictionary has the columns word and frequency.  Words two edits away
    count only if none is one edit away; without either, both columns are null.
    """
    known = dictionary.where("word <> ''").groupBy("word").agg(F.max("frequency").alias("frequency"))
    longest = known.agg(F.max(F.length("word"))).first()[0] or 0
    # a longer word has no candidate, and its shortened texts would be many
    short = words.where(F.length("word") <= longest + 2)
    one = _best(short, known, 1)
    two = _best(short.join(one, "word", "left_anti"), known, 2)
    return words.join(one.unionByName(two), "word", "left")
