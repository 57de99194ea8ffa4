"""Clean-up of typed reviews: spelling corrected by a dictionary, stop words dropped, words reduced to their lemmas."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as X
from ..operators.spelling import corrections
from ..session import scratch_path
from ..sources.catalog import keep_table
from ..sources.delimited import through_text
from ..sources.tables import read_table
from .reviews import HYPHENATED_SQL


def typed_words() -> Column:
    """Words of review_text in order: split at spaces and hyphens, other punctuation deleted."""
    return F.filter(F.split(X.hyphenated(X.plain_review(F.col("review_text"))), "[ -]"), lambda w: w != "")


def correct_spelling(texts: DataFrame, dictionary: DataFrame, work: str) -> DataFrame:
    """Corrections of all words of ``texts`` (review_text) that the dictionary lacks, with their occurrences.

    Single characters and plain numbers are left alone.  The unknown words are kept under ``work``.
    """
    words = texts.select(F.explode(typed_words()).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    unknown = words.where((F.length("word") > 1) & ~F.col("word").rlike("^[0-9]+$")).join(dictionary, "word", "left_anti")
    return corrections(keep_table(unknown, work), dictionary).select("word", "correction", "edits", "occurrences")


def spelling_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The best dictionary word for every misspelled word of the typed reviews."""
    return correct_spelling(read_table(spark, folder, "typed_reviews"), read_table(spark, folder, "english_words"), scratch_path(spark, "unknown-words"))


def clean_typed_reviews(texts: DataFrame, dictionary: DataFrame, corrected: DataFrame) -> DataFrame:
    """(review_id, clean_text, corrected) of ``texts``, whose review_id identifies a row.

    Stop words drop out before the correction, so misspelled ones stay in.
    Missing text stays missing; text without words left is empty.
    """
    lemma = F.coalesce("lemma", "word")
    listed = dictionary.select("word", F.when(~F.col("is_stop"), lemma).alias("value"), F.lit(0).alias("corrected"))
    mended = corrected.where(F.col("correction").isNotNull()).select(F.col("word").alias("typed"), F.col("correction").alias("word")).join(
        dictionary, "word").select(F.col("typed").alias("word"), lemma.alias("value"), F.lit(1).alias("corrected"))
    meaning = listed.unionByName(mended)
    words = texts.select("review_id", F.col("review_text").isNull().alias("missing"), F.posexplode_outer(typed_words()).alias("at", "word"))
    known = words.join(meaning, "word", "left").withColumn("value", F.when(F.col("corrected").isNull(), F.col("word")).otherwise(F.col("value")))
    rebuilt = known.groupBy("review_id", "missing").agg(
        F.array_sort(F.collect_list(F.when(F.col("value").isNotNull(), F.struct("at", "value")))).alias("words"),
        F.coalesce(F.sum("corrected"), F.lit(0)).cast("int").alias("corrected"))
    return rebuilt.select("review_id", F.when(~F.col("missing"), F.array_join("words.value", " ")).alias("clean_text"), "corrected")


def correct_reviews_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean, correct and lemmatise all typed reviews.

    Saves the table ``corrections`` and the cleaned ``reviews``, delimited text with a header, under ``out``.
    """
    out = out or scratch_path(spark, "corrected-reviews")
    texts, dictionary = read_table(spark, folder, "typed_reviews"), read_table(spark, folder, "english_words")
    found = keep_table(correct_spelling(texts, dictionary, os.path.join(out, "unknown")), os.path.join(out, "corrections"))
    return through_text(clean_typed_reviews(texts, dictionary, found), os.path.join(out, "reviews"))


_WORDS_SQL = f"""
WITH typed AS (
  SELECT review_id, review_text IS NULL AS missing,
         list_filter(string_split(replace({HYPHENATED_SQL}, '-', ' '), ' '), lambda w: w <> '') AS words
  FROM typed_reviews
), placed AS (
  SELECT review_id, unnest(words) AS word, generate_subscripts(words, 1) AS at FROM typed
), unknown AS (
  SELECT word, COUNT(*) AS occurrences FROM placed
  WHERE length(word) > 1 AND NOT regexp_full_match(word, '[0-9]+') AND word NOT IN (SELECT word FROM english_words)
  GROUP BY word
), near AS (
  SELECT u.word, e.word AS correction, frequency, damerau_levenshtein(u.word, e.word) AS edits
  FROM unknown u JOIN english_words e ON e.word <> '' AND abs(length(u.word) - length(e.word)) <= 2
), best AS (
  SELECT * FROM near WHERE edits <= 2 QUALIFY ROW_NUMBER() OVER (PARTITION BY word ORDER BY edits, frequency DESC, correction) = 1
)
"""
SPELLING_CORRECTIONS_SQL = _WORDS_SQL + "SELECT u.word, b.correction, b.edits, u.occurrences FROM unknown u LEFT JOIN best b USING (word)"
CORRECT_REVIEWS_JOB_SQL = _WORDS_SQL + """, cleaned AS (
  SELECT p.review_id, string_agg(coalesce(l.lemma, b.correction, p.word), ' ' ORDER BY p.at) AS clean_text, COUNT(b.correction) AS corrected
  FROM placed p LEFT JOIN best b USING (word) LEFT JOIN english_words l ON l.word = coalesce(b.correction, p.word)
  WHERE p.word NOT IN (SELECT word FROM english_words WHERE is_stop)
  GROUP BY p.review_id
)
SELECT review_id, CASE WHEN NOT missing THEN coalesce(clean_text, '') END AS clean_text, coalesce(corrected, 0) AS corrected
FROM typed LEFT JOIN cleaned USING (review_id)
"""
