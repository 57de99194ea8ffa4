"""Round trips through text files, and what the strict readers set aside.  All records are made up for the tests."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import listings, reviews

SOUND = [
    ('{"reviewerID": "A1", "overall": 5, "helpful": [1, 2], "reviewText": "a \\u00e9 \\"quoted\\" \\\\ tab\\t"}', ("A1", 5.0, [1, 2], 'a é "quoted" \\ tab\t')),
    (' {"reviewText": "", "overall": 4.5, "images": ["x"], "helpful": [], "reviewerID": null} \r', (None, 4.5, [], "")),
    ("{}", (None, None, None, None)),
    ("{}", (None, None, None, None)),
]
UNFIT = ['{"reviewerID": "A1"', '{"overall": "5"}', '{"reviewerID": 7}', '{"helpful": [1, "2"]}', '{"helpful": [1, null]}', '{"unixReviewTime": 1.5}', "[1]", "5",
         '{"overall": 5} x', '{"overall": 5}{"overall": 4}', '{"overall": 5}, {"overall": 4}', '{"overall": 5}]', '{"overall": 5}}', "crawler: 503"]


def test_crawled_lines_are_typed_or_set_aside(spark, tmp_path):
    with gzip.open(tmp_path / "crawl.json.gz", "wt", encoding="utf-8", newline="\n") as f:
        f.write("\n".join([*(line for line, _ in SOUND), "", "  ", *UNFIT]) + "\n")
    rows = reviews.load_crawl(spark, str(tmp_path / "crawl.json.gz"), str(tmp_path / "unfit"))
    found = [(r.reviewer_code, r.overall, r.helpful, r.review_text) for r in rows.collect()]
    assert sorted(found, key=str) == sorted((v for _, v in SOUND), key=str)
    unfit = spark.read.parquet(str(tmp_path / "unfit")).collect()
    assert sorted(r.line for r in unfit) == sorted(UNFIT) and all(r.reason for r in unfit)


def test_word_families_hold_every_token_once(spark):
    texts = ["Carry, carried! <b>carries</b> it is", "carry carry", None, "", "Is it?"]
    families = {r.stem: r for r in reviews.crawl_word_families(spark.createDataFrame([(t,) for t in texts], "review_text string").repartition(3)).collect()}
    assert tuple(families["carri"]) == ("carri", ["carried", "carries", "carry"], 5, 2)
    assert {s: (r.occurrences, r.reviews) for s, r in families.items()} == {"carri": (5, 2), "it": (2, 2), "is": (2, 2)}


def test_reduced_tables_drop_what_training_rows_show(spark, tmp_path):
    rows = [(i, i, float(i % 7), 2.0 * (i % 7), None if i % 9 else 1.0, "same", "ab"[i % 2], "cd"[i % 2], float(i * i % 11)) for i in range(200)]
    df = spark.createDataFrame(rows, "listing_id long, host_id long, a double, price double, sparse double, constant string, m string, n string, b double")
    train, test = listings.reduce_columns(df.where("listing_id % 5 <> 0"), df.where("listing_id % 5 = 0"), str(tmp_path / "out"), ["constant", "m", "n"], ("listing_id", "host_id", "price"))
    assert train.columns == test.columns == ["listing_id", "host_id", "a", "price", "m", "b"]
    assert (train.count(), test.count()) == (160, 40)
    pairs = spark.read.parquet(str(tmp_path / "out" / "pairs")).collect()
    assert {(r.col_a, r.col_b) for r in pairs} == {("a", "price"), ("m", "n")}


def test_both_saved_sides_have_the_same_columns(spark, data_dir):
    rows = listings.listings_reduced_tables(spark, os.path.join(data_dir, "sf0.001"))
    sides = {r.split: r for r in rows.groupBy("split").agg(F.collect_list("column_name").alias("names"), F.max("row_count").alias("n"), F.max("position").alias("last")).collect()}
    assert sorted(sides["train"].names) == sorted(sides["test"].names) and sides["train"].last == len(sides["train"].names)
    assert sides["train"].n + sides["test"].n == listings.listings(spark, os.path.join(data_dir, "sf0.001")).count()
