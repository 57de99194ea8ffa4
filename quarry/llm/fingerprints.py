"""Bottom-k sketches of documents' word shingles.

A sketch keeps the ``k`` smallest hashes of a document's distinct five-word
shingles.  Sketches of parts merge into the sketch of the whole, and two
sketches estimate resemblance, containment and the number of distinct
shingles.  As text a sketch is the base64 form of its 48-bit hashes, ascending.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import shingle_sets

SKETCH_SIZE = 128
BITS = 48


def sketch(shingles: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of ascending distinct 64-bit shingle hashes."""
    return np.unique(shingles[:k] >> np.uint64(64 - BITS))


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of two parts together."""
    return np.union1d(a, b)[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated shared part of the union; exact if both have fewer than ``k`` shingles; 1 for two empty ones."""
    if not len(a) and not len(b):
        return 1.0
    both = np.sort(np.concatenate([a, b]))
    again = both[1:] == both[:-1]
    distinct = np.concatenate(([True], ~again))
    union = min(k, int(distinct.sum()))
    last = both[distinct][union - 1]
    return float((again & (both[1:] <= last)).sum() / union)


def distinct_count(a: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``k``."""
    return float(len(a)) if len(a) < k else (k - 1) * 2.0**BITS / (float(a[k - 1]) + 1)


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of the first document's shingles that the second holds; 1 for an empty first one."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, k) * distinct_count(merge(a, b, k), k)
    return min(1.0, shared / distinct_count(a, k))


def to_text(a: np.ndarray) -> str:
    return base64.b64encode(a.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - BITS // 8:].tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, BITS // 8)
    return np.hstack([np.zeros((len(raw), 8 - BITS // 8), np.uint8), raw]).view(">u8").ravel().astype(np.uint64)


def in_order_with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows (part, id, text, extra), so that every part also holds, marked extra, the row after its last one.

    Parts are ranges of ids of about equal size; the first part follows the
    last.  Only the ids' percentiles and each part's first id reach the driver.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63))
    ids = docs.select(place.alias("place"))
    cuts = ids.agg(F.percentile_approx("place", [i / parts for i in range(1, parts)] or [0.5], 20_000)).first()[0] or []
    cuts = F.array(*(F.lit(int(x)) for x in sorted(set(cuts)))).cast("array<long>")
    part = F.size(F.filter(cuts, lambda x: x <= F.col("place")))
    starts = sorted((r[0], r[1]) for r in ids.groupBy(part.alias("part")).agg(F.min("place")).collect())
    before = {first: starts[i - 1][0] for i, (_, first) in enumerate(starts)}
    if not before:
        before = {0: 0}
    earlier = F.element_at(F.create_map(*(F.lit(x) for pair in before.items() for x in pair)), F.col("place"))
    copies = F.array(F.struct(part.alias("part"), F.lit(False).alias("extra")),
                     F.struct(earlier.alias("part"), F.lit(True).alias("extra")))
    return (
        docs.select(F.col(id_col).cast("long").alias("id"), place.alias("place"), F.coalesce(text_col, F.lit("")).alias("text"))
        .select("id", "place", "text", F.explode(F.filter(copies, lambda x: x["part"].isNotNull())).alias("copy"))
        .select("copy.part", "copy.extra", "place", "id", "text")
        .repartition(parts, "part")
        .sortWithinPartitions("part", "extra", "place", "text")
    )


def fingerprints(docs: DataFrame, id_col: str, text_col: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One row per document: its sketch, and how it stands to an edited text and to the next document.

    The edited text has the last half of the code points, rounded down,
    replaced by as many first ones of the next document by ascending id (after
    the last comes the first), or by all if that has fewer.  A null text is
    empty; an empty text has an empty sketch, equal only to another empty one.
    Documents with equal ids follow one another by text; null ids come first.
    Other columns are not read; an empty table gives no rows.
    """

    def one_part(rows: list[tuple], following: tuple) -> pa.RecordBatch:
        ids, texts, _ = zip(*rows)
        nexts = [*(r[1] for r in rows[1:]), following[1]]
        edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, nexts)]
        own = [r[2] for r in rows] + [following[2]]
        changed = [sketch(s, k) for s in shingle_sets(pa.array(edited, pa.large_string()))]
        return pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array([to_text(s) for s in own[:-1]]), pa.array([to_text(s) for s in changed]),
            pa.array([resemblance(a, b, k) for a, b in zip(own, changed)]),
            pa.array([resemblance(a, b, k) for a, b in zip(own, own[1:])]),
            pa.array([distinct_count(s, k) for s in own[:-1]]),
        ], ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "n_shingles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, done = None, [], True
        for batch in batches:
            sketches = [sketch(s, k) for s in shingle_sets(batch.column("text"))]
            for p, extra, *row in zip(*(batch.column(c).to_pylist() for c in ("part", "extra", "id", "text")), sketches):
                if p != part:
                    part, waiting, done = p, [], False
                if extra and not done:
                    done = True
                    yield one_part(waiting, tuple(row))
                    waiting = []
                elif not extra:
                    waiting.append(tuple(row))
                    if len(waiting) > 2000:
                        yield one_part(waiting[:-1], waiting[-1])
                        waiting = waiting[-1:]

    return in_order_with_next(docs, id_col, text_col).mapInArrow(
        run, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double, n_shingles double").withColumnRenamed("id", id_col)
