"""Spelling correction against a plain search over all edits, and the worked examples of the review clean-up."""

import random

from pyspark.sql import functions as F

from quarry.functions import text
from quarry.operators.spelling import corrections
from quarry.plans import typed_reviews

LETTERS = "abc"


def _one_edit(word):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in LETTERS}
    return out | {a + c + b[1:] for a, b in cuts if b for c in LETTERS} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}


def test_corrections_are_those_of_a_plain_search(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice(LETTERS) for _ in range(draw.randint(1, 8)))
    dictionary = {word(): draw.randint(1, 4) for _ in range(60)}
    words = sorted({*(word() for _ in range(300)), "ca", "c" * 40} - set(dictionary))
    found = corrections(spark.createDataFrame([(w,) for w in words], "word string"),
                        spark.createDataFrame([*dictionary.items(), ("", 99)], "word string, frequency long"))
    got = {r.word: (r.correction, r.edits) for r in found.collect()}
    for w in words:
        one = _one_edit(w)
        near = [(one & set(dictionary), 1), ({x for o in one for x in _one_edit(o)} & set(dictionary), 2)]
        wanted = next(((min(c, key=lambda x: (-dictionary[x], x)), n) for c, n in near if c), (None, None))
        assert got[w] == wanted, w
    assert len(got) == len(words)


def test_two_successive_edits_may_touch_the_same_letters(spark):
    row = corrections(spark.createDataFrame([("ca",)], "word string"), spark.createDataFrame([("abc", 1)], "word string, frequency long")).first()
    assert (row.correction, row.edits) == ("abc", 2)


def test_forms_of_cleaned_text(spark):
    rows = spark.createDataFrame([("Don't buy A-4 (café)!",), ("\u00a0a \nB\u212a ",), ("é!",), (None,)], "t string")
    t = F.col("t")
    assert [tuple(r) for r in rows.select(text.letters_only(t), text.hyphenated(t), text.joined(t)).collect()] == [
        ("don t buy a caf", "dont buy a-4 caf", "dont buy a4 caf"), ("a b", "a b", "a b"), ("", "", ""), (None, None, None)]


def test_reviews_are_corrected_and_lemmatised(spark, tmp_path):
    words = [("my", "my", 900, True), ("wives", "wife", 5, False), ("carried", "carry", 7, False), ("boxes", "box", 9, False), ("acme", None, 1, False)]
    spark.createDataFrame(words, "word string, lemma string, frequency long, is_stop boolean").write.parquet(str(tmp_path / "english_words.parquet"))
    # typing slips made up for the test
    texts = [(1, "My WIVES carreid boxes!"), (2, None), (3, "my, my"), (4, ""), (5, "acme-boxs boxs 12 x qqqqqqq")]
    spark.createDataFrame(texts, "review_id long, review_text string").write.parquet(str(tmp_path / "typed_reviews.parquet"))
    rows = typed_reviews.correct_reviews_job(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted(map(tuple, rows)) == [(1, "wife carry box", 1), (2, None, 0), (3, "", 0), (4, "", 0), (5, "acme box box 12 x qqqqqqq", 2)]
    kept = spark.read.parquet(str(tmp_path / "out" / "corrections")).collect()
    assert {r.word: (r.correction, r.occurrences) for r in kept} == {"carreid": ("carried", 1), "boxs": ("boxes", 2), "qqqqqqq": (None, 1)}
