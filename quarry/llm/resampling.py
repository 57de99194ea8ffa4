"""Importance resampling of documents towards a target distribution.

Words fall into hashed buckets.  A bucket gains what it is likelier in the
target texts than in the documents, and a document weighs the sum of its words'
gains, looked up in one array.  Seeded Gumbel noise turns the order of weights
into a draw without replacement.

Drawn documents are ranked by a distributed radix sort.  Each pass takes one
digit of the composite key (score, then id), counts the digit's values in every
block of rows, and turns the counts into the rows' places; equal digits keep
their order.  No task ever holds more than one block, however often a digit recurs.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .mixing import keep
from .shingles import column_bytes

BUCKETS = 10_000
DIGIT_BITS = 12
BLOCK_BITS = 17
LONG_WORD = 64
PIECE = 1 << 20

#: Bytes of words: digits, letters with A-Z as a-z, and all bytes of other characters; 0 parts words.
_WORD = np.zeros(256, np.uint8)
for _kept in (range(48, 58), range(97, 123), range(128, 256)):
    _WORD[_kept] = _kept
_WORD[65:91] = np.arange(97, 123)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def word_buckets(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, by the CRC-32 of its bytes, and for each row the index of its first word, plus the end."""
    data = _WORD[data]
    inside = data != 0
    before = np.concatenate(([False], inside[:-1]))
    heads = rows[:-1][rows[:-1] < len(data)]
    before[heads] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False]))
    after[heads[heads > 0] - 1] = False
    lengths = np.flatnonzero(inside & ~after) + 1 - starts
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    left = np.flatnonzero(lengths <= LONG_WORD)
    for at in range(LONG_WORD):
        left = left[lengths[left] > at]
        if not len(left):
            break
        crc[left] = _CRC[(crc[left] ^ data[starts[left] + at]) & 0xFF] ^ (crc[left] >> 8)
    crc = ~crc
    for i in np.flatnonzero(lengths > LONG_WORD):
        crc[i] = zlib.crc32(data[starts[i]:starts[i] + lengths[i]].tobytes())
    return (crc % BUCKETS).astype(np.int64), np.searchsorted(starts, rows)


def column_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``word_buckets`` of a column, in runs of rows of about a megabyte."""
    data, rows = column_bytes(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(rows, rows[at] + PIECE, "right")) - 1)
        yield word_buckets(data[rows[at]:rows[to]], rows[at:to + 1] - rows[at])
        at = to


def bucket_counts(texts: DataFrame, text_col: str) -> np.ndarray:
    """How many words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets, _ in column_buckets(batch.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "words"])

    found = np.zeros(BUCKETS, np.int64)
    for bucket, words in texts.select(text_col).mapInArrow(count, "bucket long, words long").groupBy("bucket").agg(F.sum("words")).collect():
        found[bucket] = words
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, one word added to every bucket, rounded down."""
    s, t = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(source.tolist(), target.tolist())], np.int64)


def gumbel(id: int | None, seed: int) -> int:
    """A thousand times a draw from the standard Gumbel distribution, the same for the same id and seed, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{'' if id is None else id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_texts(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """(id, n_features, weight, score) of ``docs`` (id, text)."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for buckets, bounds in column_buckets(batch.column("text")):
                through = np.concatenate(([0], np.cumsum(gains[buckets])))
                sizes.append(np.diff(bounds))
                weights.append(np.diff(through[bounds]))
            weight = np.concatenate(weights)
            noise = np.fromiter((gumbel(i, seed) for i in batch.column("id").to_pylist()), np.int64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.concatenate(sizes)), pa.array(weight), pa.array(weight + noise)],
                                             ["id", "n_features", "weight", "score"])

    return docs.mapInArrow(scores, "id long, n_features long, weight long, score long")


def radix_sort(rows: DataFrame, digits: list[tuple[str, int]]) -> DataFrame:
    """``rows`` with their ``place`` from 0 in ascending order of non-negative columns, the last one deciding first.

    ``digits`` names the columns, least significant first, with their greatest values.
    """
    rows = keep(rows.withColumn("place", F.monotonically_increasing_id()), "radix")
    for column, most in digits:
        for shift in range(0, max(1, int(most).bit_length()), DIGIT_BITS):
            cut = rows.withColumn("block", F.shiftright("place", BLOCK_BITS)).withColumn(
                "digit", F.shiftright(column, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)))
            counts = keep(cut.groupBy("digit", "block").count(), "radix-counts")
            before = lambda window: F.coalesce(F.sum("count").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
            smaller = (counts.groupBy("digit").agg(F.sum("count").alias("count"))  # at most 4,096 rows
                       .select("digit", before(Window.orderBy("digit")).alias("smaller")))
            offsets = (counts.withColumn("earlier", before(Window.partitionBy("digit").orderBy("block"))).join(smaller, "digit")
                       .select("digit", "block", (F.col("smaller") + F.col("earlier")).alias("offset")))
            nth = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place"))
            rows = keep(cut.withColumn("nth", nth).join(offsets, ["digit", "block"])
                        .withColumn("place", F.col("offset") + F.col("nth") - 1).drop("digit", "block", "offset", "nth"), "radix")
    return rows


def resample(docs: DataFrame, target: DataFrame, id_col: str, text_col: str, target_text_col: str, percent: int = 10,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """(id, n_features, weight, score, rank): how well every document fits the target, and its rank if it is drawn.

    Of the documents with at least ``least_words`` words, ``percent`` per cent
    are drawn (rounded down), those with the highest scores; equal scores go by
    the smaller id, and a null id comes last.  Words are runs of digits,
    letters and non-ASCII characters, with A-Z as a-z.  A null or empty text has no
    words and weighs 0.  Repeated rows are drawn each for itself.  Without target
    texts every bucket counts as equally likely there.  Other columns are not
    read; an empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(docs, "text"), bucket_counts(target, target_text_col))
    scored = keep(score_texts(docs, gains, seed), "scored")
    able = scored.where(F.col("n_features") >= least_words)
    n, low, high, first, last = able.agg(F.count(F.lit(1)), F.min("score"), F.max("score"), F.min("id"), F.max("id")).first()
    drawn = percent * n // 100
    if drawn:
        first, last = (0, -1) if first is None else (first, last)
        # Distances to the best score and to the least id are never negative; a null id is one beyond the greatest.
        keyed = able.withColumn("below", F.lit(high) - F.col("score")).withColumn("beyond", F.coalesce(F.col("id") - F.lit(first), F.lit(last - first + 1)))
        ranked = radix_sort(keyed, [("beyond", last - first + 1), ("below", high - low)])
        rank = F.when(F.col("place") < drawn, F.col("place") + 1)
        scored = (ranked.withColumn("rank", rank).select(*scored.columns, "rank")
                  .unionByName(scored.where(F.col("n_features") < least_words).withColumn("rank", F.lit(None).cast("long"))))
    else:
        scored = scored.withColumn("rank", F.lit(None).cast("long"))
    return scored.withColumnRenamed("id", id_col)
