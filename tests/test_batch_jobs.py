"""Batch jobs at their edges: an hour without rows, reruns, published columns, empty texts and damaged records."""

import datetime as dt
import os
from quarry.plans import reviews
from quarry.sources.tables import read_table


def test_empty_review_texts_stay_empty(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    text = "review_cleaned_lemmatized"
    saved = {r["review_id"]: r[text] for r in reviews.prepare_reviews_job(spark, folder).collect()}
    given = {r["review_id"]: r["review_text"] for r in read_table(spark, folder, "product_reviews").collect()}
    assert all((t is None) == (given[i] is None) for i, t in saved.items())
    assert "" in saved.values()
