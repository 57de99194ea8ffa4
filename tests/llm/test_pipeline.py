"""Stages of the corpus pipeline on small, odd tables.  All texts are made up for the tests."""

import os
import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, taken_id long, id long, label string, kept_key long"
WORDS = "alpha river stone cloud garden bridge winter music paper silver engine forest letter market window yellow".split()


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 0, 1, 2, "x", 3) for i, t, s in rows], SCHEMA)


@pytest.fixture()
def prose():
    r = random.Random(8)
    return lambda n=40: " ".join(r.choices(WORDS, k=n))


def test_near_copies_go_whatever_their_ids_are(spark, prose):
    text = prose(60)
    others = [prose() for _ in range(3)]
    rows = [(None, text, "a"), (None, text + " more", "a"), (4, text, "b"), (4, text + " yet", "b"), (5, others[0], "a"), (5, others[1], "a"),
            (6, others[2], "a"), (6, others[2], "a"), (7, None, "a"), (8, "", "a")]
    left = corpus_pipeline.drop_near_copies(spark, table(spark, rows), "").collect()
    assert sum((r.text or "").startswith(text) for r in left) == 1
    assert sorted((r.doc_id, r.text) for r in left if r.text and not r.text.startswith(text)) == sorted([(5, others[0]), (5, others[1]), (6, others[2])])
    assert {r.doc_id for r in left} >= {7, 8}


def test_mixture_keeps_columns_and_repeats_documents(spark, prose):
    rows = [(i, prose(20), "abc"[i % 3] if i else None) for i in range(60)]
    docs = table(spark, rows)
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    words = sum(len(r.text.split()) for r in mixed.collect())
    assert 0.9 * 1.5 * 1200 <= words <= 1.5 * 1200


def test_toxic_documents_go_and_others_stay(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    left = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, folder).select("doc_id").collect()}
    toxic = [i for i, t in labels.items() if t]
    clean = [i for i, t in labels.items() if t == 0]
    assert sum(i in left for i in toxic) <= 0.1 * len(toxic) and sum(i in left for i in clean) >= 0.98 * len(clean)


def test_every_stage_works_on_what_the_one_before_kept(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert packed.count() and packed.select("doc_id").distinct().join(docs, "doc_id", "left_anti").isEmpty()
