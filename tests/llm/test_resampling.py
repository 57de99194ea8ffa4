"""Importance resampling against a plain computation, and the distributed sort against Python's."""

import hashlib
import math
import random
import re
import zlib

import pyarrow as pa
from pyspark.sql import functions as F
from quarry.llm import resampling
from quarry.llm.resampling import column_buckets, radix_sort, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = ["", None, "One two-three", "ÄÖ ä123 _x_", "a" * 70 + " " + "b" * 64, " end", "éclair", "\x7fx\x00y", "日本 語"]


def buckets(text: str | None) -> list[int]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [zlib.crc32(w.encode()) % resampling.BUCKETS for w in WORD.findall(lower)]


def test_words_fall_into_the_buckets_of_their_checksums(monkeypatch):
    for piece in (1 << 20, 8):
        monkeypatch.setattr(resampling, "PIECE", piece)
        found = []
        for values, bounds in column_buckets(pa.array(ODD)):
            found += [values[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        assert found == [buckets(t) for t in ODD]


def test_radix_sort_orders_by_both_keys_and_keeps_ties(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_BITS", 5)  # many small blocks
    r = random.Random(1)
    rows = [(r.choice([0, 1, 70_000, r.randrange(1 << 20)]), r.randrange(50)) for _ in range(700)]
    found = radix_sort(spark.createDataFrame(rows, "score long, id long").repartition(5), [("id", 49), ("score", 1 << 20)])
    assert [(x.score, x.id) for x in found.orderBy("place").collect()] == sorted(rows)
    assert found.agg(F.min("place"), F.max("place"), F.count_distinct("place")).first() == (0, 699, 700)


def test_draw_equals_a_plain_one(spark):
    r = random.Random(2)
    words = ["apple", "Tree", "river", "stone", "ünder", "42"]
    texts = [" ".join(r.choices(words, [9, 1, 5, 5, 1, 1] if i % 5 else [1, 9, 1, 1, 9, 1], k=r.choice([3, 20, 60]))) for i in range(300)]
    docs = [(i if i else None, t, i, "x") for i, t in enumerate(texts)] + [(5, None, 0, "x"), (7, texts[7], 0, "x")]
    target = ["tree ünder tree 42"] * 5 + [None]
    source, wanted = [0] * resampling.BUCKETS, [0] * resampling.BUCKETS
    for _, t, *_ in docs:
        for b in buckets(t):
            source[b] += 1
    for t in target:
        for b in buckets(t):
            wanted[b] += 1
    total = [sum(source) + len(source), sum(wanted) + len(wanted)]
    expected = []
    for i, t, *_ in docs:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * total[0] / ((source[b] + 1) * total[1]))) for b in buckets(t))
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        expected.append([i, len(buckets(t)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((e for e in expected if e[1] >= 20), key=lambda e: (-e[3], e[0] is None, e[0]))
    for place, e in enumerate(able[:10 * len(able) // 100]):
        e[4] = place + 1
    found = resample(spark.createDataFrame(docs, "doc_id long, text string, score long, rank string"), spark.createDataFrame([(t,) for t in target], "text string"),
                     "doc_id", "text", "text")
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(found.collect()) == order(expected)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resample(docs, docs, "doc_id", "text", "text").count() == 0
