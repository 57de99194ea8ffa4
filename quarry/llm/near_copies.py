"""Groups of near copies: documents linked by the Jaccard similarity of their word shingles.

Documents with the same shingles count as one set.  Two sets can only be
similar enough if they share one of their first shingles in any fixed order;
rare ones come first, so passages that many documents share are no meeting
points.  A tile holds the sets of one size band that meet at one shingle.
Within tiles, 512-bit signatures bound from above how many shingles two sets
share, and profiles, which count shingles by part of the hash range, bound it
more closely for each pair that is left.  Only pairs that pass both are checked
exactly, by intersecting sorted arrays: whole sets are large, and few are moved.

Every set is first compared with one other of its tile.  Later tiles only pair
sets that are not yet connected, so a large group of copies costs in proportion
to its size, and yet no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from .mixing import keep
from .shingles import mix, shingle_sets

SIGNATURE_WORDS = 8
SIGNED_SET = 800  # the bits of larger sets are nearly all set and tell nothing
PROFILE_PARTS = 512
FILTER_BITS = 22
SMALL_SET = 150
MOST_COMMON = 1 << 17


def new_sets(batches: Iterator[pa.RecordBatch], size: int = 2 << 20) -> Iterator[dict[int, np.ndarray]]:
    """The sets of texts by key, about ``size`` bytes of text at a time, so that a task holds few of them; copies within a batch come once."""
    for batch in batches:
        seen: set[int] = set()
        rows = max(1, len(batch) * size // max(1, batch.nbytes))
        for at in range(0, len(batch), rows):
            sets = {key: s for s in shingle_sets(batch.column("text").slice(at, rows)) if len(s) and (key := set_id(s)) not in seen}
            seen.update(sets)
            yield sets


def recurring(sets: list[np.ndarray], least: int = 4, parts: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Ascending shingles that ``least`` of the sets hold, and how many do; counted one part of the hash range at a time."""
    ends = np.array([i * ((1 << 64) // parts) for i in range(1, parts)], np.uint64)
    cuts = [[0, *np.searchsorted(s, ends).tolist(), len(s)] for s in sets]
    found, often = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for i in range(parts if sets else 0):
        every, counts = np.unique(np.concatenate([s[c[i]:c[i + 1]] for s, c in zip(sets, cuts)]), return_counts=True)
        found.append(every[counts >= least])
        often.append(counts[counts >= least])
    return np.concatenate(found), np.concatenate(often)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    return int((mix(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles))).astype(np.int64))


def signature(shingles: np.ndarray) -> list[int]:
    bits = np.zeros(64 * SIGNATURE_WORDS, np.uint8)
    bits[(shingles & np.uint64(len(bits) - 1)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64).tolist()


def profile(shingles: np.ndarray) -> bytes:
    """How many shingles lie in each part of the hash range, modulo 256."""
    return np.bincount((shingles & np.uint64(PROFILE_PARTS - 1)).astype(np.int64), minlength=PROFILE_PARTS).astype(np.uint8).tobytes()


def prefix_length(size: int, percent: int) -> int:
    """How many first shingles of a set must meet one of any set that is similar enough."""
    return size - -(-size * percent // 100) + 1


def describe_sets(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) as (common false, id, key, size, bits, profile), and shingles that recur as (common true, null, key, count, null, null)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"))
            common, counts = recurring(sets)
            n, m = len(sets), len(common)
            yield pa.RecordBatch.from_arrays([
                pa.array([False] * n + [True] * m), pa.array(batch.column("id").to_pylist() + [None] * m, pa.int64()),
                pa.array([set_id(s) for s in sets] + common.view(np.int64).tolist(), pa.int64()),
                pa.array([len(s) for s in sets] + counts.tolist(), pa.int64()),
                pa.array([signature(s) if len(s) <= SIGNED_SET else None for s in sets] + [None] * m, pa.list_(pa.int64())),
                pa.array([profile(s) for s in sets] + [None] * m, pa.binary()),
            ], ["common", "id", "key", "size", "bits", "profile"])

    return docs.mapInArrow(describe, "common boolean, id long, key long, size long, bits array<long>, profile binary")


def meeting_points(docs: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """(shingle, key, place, early) for the first shingles of every set, those in ``common`` last; early: all of a small set, the common ones and an eighth of a large one."""

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in new_sets(batches):
            shingles, keys, places, early = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, bool)]
            for key, s in sets.items():
                rare = len(s)
                if len(common):
                    late = common[np.minimum(np.searchsorted(common, s), len(common) - 1)] == s
                    s = np.concatenate([s[~late], s[late]])
                    rare -= int(late.sum())
                first = s[:prefix_length(len(s), percent)]
                shingles.append(first)
                keys.append(np.full(len(first), key))
                places.append(np.arange(len(first), dtype=np.int32))
                early.append((first & np.uint64(7) == 0) | (len(s) < SMALL_SET) | (places[-1] >= rare))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingles).view(np.int64)), pa.array(np.concatenate(keys)),
                                              pa.array(np.concatenate(places)), pa.array(np.concatenate(early))], ["shingle", "key", "place", "early"])

    return docs.mapInArrow(points, "shingle long, key long, place int, early boolean")


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether a pair that meets in a tile can be similar enough, and for the first time there.

    At their first common shingle, two sets share at most what follows it in
    both.  Each bit that only one signature has stands for a shingle that the
    other set lacks.
    """
    lacks = lambda x, y: F.aggregate(F.zip_with(f"{x}_bits", f"{y}_bits", lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))),
                                     F.lit(0), lambda total, n: total + n)
    enough = lambda shared: (100 + percent) * shared >= percent * (F.col(f"{a}_size") + F.col(f"{b}_size"))
    return (enough(F.least(F.col(f"{a}_size") - F.col(f"{a}_place"), F.col(f"{b}_size") - F.col(f"{b}_place")))
            & enough(F.least(F.col(f"{a}_size") - F.coalesce(lacks(a, b), F.lit(0)), F.col(f"{b}_size") - F.coalesce(lacks(b, a), F.lit(0)))))


def filter_words(pairs: DataFrame) -> DataFrame:
    """(word, bits): a bitmap of fixed size with a bit for every set in ``pairs``, in words of 64 bits."""
    return (pairs.select(F.explode(F.array("a", "b")).alias("key")).select(word_of("key").alias("word"), bit_of("key").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")))


def word_of(key: str) -> Column:
    return F.expr(f"cast(({key} & {(1 << FILTER_BITS) - 1}) >> 6 AS int)")


def bit_of(key: str) -> Column:
    return F.expr(f"shiftleft(1L, cast({key} & 63 AS int))")


def ends_filter(pairs: DataFrame) -> np.ndarray:
    """The bitmap of ``filter_words`` as an array."""
    bitmap = np.zeros(1 << FILTER_BITS - 6, np.int64)
    for word, bits in filter_words(pairs).collect():
        bitmap[word] = bits
    return bitmap


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (bitmap[(keys & ((1 << FILTER_BITS) - 1)) >> 6] >> (keys & 63)) & 1 == 1


def ends_of(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``rows`` whose key is in ``pairs``, and a few others, found without a shuffle.

    What follows works in Python.  This step does not, or its tasks would hold two Python workers at once.
    """
    found = (word_of("key") == F.col("word")) & (F.col("bits").bitwiseAND(bit_of("key")) != 0)
    return rows.join(F.broadcast(filter_words(pairs)), found, "left_semi")


def shingles_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """(key, shingles) of every set in ``pairs``, from a second look at the texts.

    A filter of fixed size, which lets a few others through, picks the sets without a shuffle of texts.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    bitmap = ends_filter(pairs)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for every in new_sets(batches):
            keys = np.array(list(every), np.int64)
            found = {key: every[key] for key in keys[passes(bitmap, keys)].tolist()}
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array([s.tobytes() for s in found.values()], pa.binary())],
                                             ["key", "shingles"])

    return keep(docs.mapInArrow(sets, "key long, shingles binary").join(wanted, "key", "left_semi").dropDuplicates(["key"]), "sets")


def close_profiles(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose profiles allow that they are similar enough.

    Where two profiles differ, at least as many shingles are in only one of the sets.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, PROFILE_PARTS) for c in ("x", "y"))
            apart = np.minimum(x - y, y - x).sum(axis=1, dtype=np.int64)
            sizes = batch.column("sizes").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * (sizes - apart) >= 2 * percent * sizes))

    profiles = keep(ends_of(nodes.select("key", "size", "profile"), pairs).dropDuplicates(["key"]), "profiles")
    of = lambda end, name: profiles.select(F.col("key").alias(end), F.col("size").alias(f"{name}_size"), F.col("profile").alias(name))
    return (pairs.join(of("a", "x"), "a").join(of("b", "y"), "b").select("a", "b", "x", "y", (F.col("x_size") + F.col("y_size")).alias("sizes"))
            .mapInArrow(check, "a long, b long"))


def exact_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets, arrays of ascending hashes, are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                both = np.sort(np.concatenate([np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y)]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    of = lambda end, name: sets.select(F.col("key").alias(end), F.col("shingles").alias(name))
    return pairs.select("a", "b").join(of("a", "x"), "a").join(of("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def link_all(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, roots: DataFrame | None, percent: int) -> DataFrame | None:
    """``roots`` (node, root), the components so far, after linking all of ``pairs`` that are similar enough.

    Each round checks a few pairs of every set and drops those whose sets are
    connected by then; later rounds check many more.
    """
    if pairs.isEmpty():
        return roots
    pairs = keep(close_profiles(pairs, nodes, percent), "pairs")
    if pairs.isEmpty():
        return roots
    sets, most = shingles_of(docs, pairs), 1
    while True:
        chosen = keep(pairs.withColumn("place", F.row_number().over(Window.partitionBy("a").orderBy(F.xxhash64("a", "b")))).where(F.col("place") <= most), "chosen")
        links = exact_links(chosen, ends_of(sets, chosen), percent)
        if roots is not None:
            links = links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
        roots = components(links)
        pairs = keep(outside(pairs.join(chosen.select("a", "b"), ["a", "b"], "left_anti"), roots), "pairs")
        if pairs.isEmpty():
            return roots
        most *= 16


def outside(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs whose ends lie in different components."""
    of = lambda end: roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
    return (pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
            .where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b"))


def near_copies(docs: DataFrame, id_col: str, text_col: str, percent: int = 80) -> DataFrame:
    """Each document's number of shingles and the least id of those it is linked with, directly or through others.

    Documents are linked if they share at least ``percent`` per cent of the
    distinct shingles that either has.  Null and empty texts have no shingle
    and stay alone.  Repeated rows are copies of each other; a document with a
    null id takes part, but never names a group, unless nobody else can.
    Other columns are not read; an empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = keep(describe_sets(docs), "described")
    common = (described.where("common").groupBy("key").agg(F.sum("size").alias("size")).where("size > 15")
              .orderBy(F.desc("size"), "key").limit(MOST_COMMON).collect())
    nodes = described.where("NOT common").drop("common")
    points = keep(meeting_points(docs, np.sort(np.array([r[0] for r in common], np.int64).view(np.uint64)), percent), "points")
    shared = keep(points.groupBy("shingle").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most"), "shared")
    crowded = keep(points.join(shared.select("shingle"), "shingle").dropDuplicates(["shingle", "key"]), "crowded")
    sets = nodes.where("size > 0").groupBy("key").agg(F.first("size").alias("size"), F.first("bits").alias("bits"))
    # A set of one band can be similar to sets of its own band and the next.
    band = F.floor(F.log("size") / F.log(F.lit(100 / percent))).cast("int")
    sets = keep(sets.withColumn("band", band), "signatures")
    # Large sets that are similar meet in many tiles; an eighth of them is enough to connect most, all others come later.
    members = keep(crowded.where("early").join(sets, "key"), "members")
    side = lambda end, *more: [F.col("key").alias(end), F.col("size").alias(f"{end}_size"), F.col("bits").alias(f"{end}_bits"),
                               F.col("place").alias(f"{end}_place"), *more]

    # Two sets of each tile are compared with all others: one drawn in one of four ways, and the one with the fewest rarer shingles, which is the least altered copy.
    # A large group that fills many tiles so has few such sets, and each other set few pairs.
    draw = F.xxhash64(F.shiftrightunsigned("shingle", 62), "key").alias("draw")
    first = members.groupBy("shingle", "band").agg(F.array_distinct(F.array(
        F.min(F.struct(draw, "key", "size", "bits", "place")), F.min_by(F.struct(draw, "key", "size", "bits", "place"), F.struct("place", draw)))).alias("firsts"))
    lower = first.select("shingle", F.explode(F.array(F.col("band"), F.col("band") + 1)).alias("band"), "firsts").select("shingle", "band", F.inline("firsts"))
    pairs = (members.select("shingle", "band", *side("a")).join(keep(lower, "firsts").select("shingle", "band", *side("b")), ["shingle", "band"])
             .where((F.col("a") != F.col("b")) & may_link("a", "b", percent)))
    roots = link_all(docs, nodes, keep(ordered(pairs), "pairs"), None, percent)
    if roots is not None:
        crowded = crowded.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    else:
        crowded = crowded.withColumn("root", F.col("key"))
    open_tiles = crowded.groupBy("shingle").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y").select("shingle")
    # Places grow in the same order in all sets, so two sets that share one of their last few meeting points have met before and need not meet again.
    before = F.collect_list("shingle").over(Window.partitionBy("key").orderBy("place").rowsBetween(-3, -1))
    apart = keep(crowded.join(keep(open_tiles, "open"), "shingle").join(sets, "key").withColumn("before", before), "apart")
    upper = apart.select("shingle", "band", *side("a", F.col("root").alias("a_root"), F.col("before").alias("a_before")))
    lower = (apart.withColumn("band", F.explode(F.array(F.col("band"), F.col("band") + 1)))
             .select("shingle", "band", *side("b", F.col("root").alias("b_root"), F.col("before").alias("b_before"))))
    pairs = upper.join(lower, ["shingle", "band"]).where((F.col("a_root") != F.col("b_root")) & ~F.arrays_overlap("a_before", "b_before")
                                                         & may_link("a", "b", percent))
    roots = link_all(docs, nodes, keep(ordered(pairs), "pairs"), roots, percent)

    if roots is not None:
        nodes = nodes.join(roots.withColumnRenamed("node", "key"), "key", "left")
    else:
        nodes = nodes.withColumn("root", F.lit(None).cast("long"))
    nodes = nodes.withColumn("root", F.coalesce("root", "key"))
    names = keep(nodes.where("size > 0").groupBy("root").agg(F.min("id").alias("component_id")), "names")
    return (nodes.join(names, "root", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
